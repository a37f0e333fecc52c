"""Generate synthetic training data, without manual labelling, from random keys and identifiers made of real words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tillworks.llm.sampling import bounded_sample
from tillworks.llm.secrets.markov import ALPHABET

# Words that are common in variable names, config keys and paths but may be missing from a prose corpus.
_PROGRAMMING_WORDS = """
    abstract access account adapter address application array async attribute authentication background backup block
    body buffer builder cache callback change check class client column command component config connection context
    controller copy count create customer database debug default delete description display document download element
    empty enable environment error event exception execute export factory field file filter format function get global
    group handler header http image import index input instance interface item java job json key layout length library
    limit list load local manager mapping maximum message method module name network next number object offset option
    output package parameter password path pixel policy pool private process project property provider proxy public
    query queue reader request resource response result retry row schema security server service session setting size
    source sql status storage stream string system table template test text thread timeout transaction type update url
    user utils validate value version view widget window worker wrapper write xml zone
""".split()
_THREE_WORDS_PATTERN = r"(?<![0-9A-Za-z])[A-Za-z]+ [A-Za-z]+ [A-Za-z]+(?![0-9A-Za-z])"


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 200, num_generated: int = 12_000
) -> DataFrame:
    """Build a training set with ``token`` and ``is_random`` columns.

    Positive samples are ``num_generated`` random keys in common encodings. Negative samples are phrases formatted with
    common naming conventions: ``num_generated`` phrases of programming words, plus phrases from the ``text`` of at most
    ``max_documents`` documents, which adapt the model to the languages of the corpus.
    """
    spark = docs.sparkSession
    sampled_df = bounded_sample(
        docs.select("doc_id", "text"), struct("doc_id", "text"), max_documents
    )
    corpus_phrases_df = sampled_df.select(
        explode(regexp_extract_all("text", lit(_THREE_WORDS_PATTERN), 0)).alias(
            "phrase"
        )
    )
    phrases_df = corpus_phrases_df.union(
        _generate_programming_phrases(spark, num_generated)
    )
    negatives_df = phrases_df.select(
        _format_as_identifier(lower("phrase")).alias("token"),
        lit(False).alias("is_random"),
    )
    return negatives_df.union(
        spark.range(num_generated).select(_generate_random_key(col("id")), lit(True))
    )


def _generate_programming_phrases(spark: SparkSession, num_phrases: int) -> DataFrame:
    words = split(lit(" ".join(_PROGRAMMING_WORDS)), " ")
    sampled_words = [
        _pick_element(words, xxhash64("id", lit(position))) for position in range(3)
    ]
    return spark.range(num_phrases).select(concat_ws(" ", *sampled_words))


def _format_as_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str = "") -> Column:
        return replace(words, lit(" "), lit(separator))

    digits = crc32(phrase).cast("string")
    pascal_case = join_words(initcap(phrase))
    variants = array(
        join_words(phrase),
        initcap(join_words(phrase)),
        pascal_case,
        concat(substring(phrase, 1, 1), substr(pascal_case, lit(2))),
        concat(
            pascal_case,
            substring(digits, -2, 2),
            initcap(substring_index(phrase, " ", 1)),
        ),
        join_words(phrase, "_"),
        join_words(upper(phrase), "_"),
        concat_ws("-", join_words(phrase, "-"), substring(digits, -4, 4)),
        concat_ws(
            "/",
            join_words(phrase, "/"),
            substring(digits, -4, 4),
            substring_index(phrase, " ", 1),
        ),
        concat_ws("-", substring(digits, 2, 4), substring(digits, -4, 4)),
        repeat(_pick_element(split(lit(ALPHABET), ""), crc32(phrase)), 6),
    )
    return _pick_element(variants, xxhash64(phrase))


def _generate_random_key(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = rtrim(F.base64(unhex(hex_digest)), lit("="))
    base62 = translate(base64, "+/", "")
    short_hex = substring(hex_digest, 1, 32)
    url_safe = translate(base64, "+/", "-_")
    return _pick_element(
        array(
            base64,
            url_safe,
            base62,
            lower(base62),
            upper(base62),
            short_hex,
            upper(short_hex),
        ),
        seed,
    )


def _pick_element(choices: Column, index: Column) -> Column:
    return choices[pmod(index, size(choices)).cast("int")]
