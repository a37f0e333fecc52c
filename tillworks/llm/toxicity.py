"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, ACL 2012)."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    udf,
)

from tillworks.llm.batches import (
    code_points,
    iter_slices,
    concat_bytes,
    to_list_array,
    lengths_to_offsets,
    map_column_in_arrow,
    run_offsets,
    sanitize_utf8,
)
from tillworks.llm.sampling import bounded_sample
from tillworks.session import checkpoint_reliably

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 7
# Each n-gram is identified by a 32-bit hash whose high bits are its bucket. Long texts cause many bucket collisions,
# so buckets serve only as a prefilter and never carry model weights.
_BUCKET_BITS = 22
# Fibonacci hashing constant (the 32-bit golden ratio): an odd multiplier that mixes its input into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Word separators. Other symbols are kept because they are used to obfuscate insults.
_SEPARATORS = b'\t\n\v\f\r ",.:;?()'
_SLICE_BYTES = 1 << 18
# G-test threshold that about one n-gram in 100,000 reaches by chance.
_SIGNIFICANCE_THRESHOLD = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary n-gram features: the sorted n-gram hashes, their weights and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the bias alone."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_mask = _build_bucket_mask(_bucket_index(self.grams))
            for texts in batches:
                margins = []
                for chunk in iter_slices(texts, _SLICE_BYTES):
                    rows, ngrams = _extract_ngrams(chunk, bucket_mask)
                    in_vocabulary, feature_indices = _lookup_ngrams(self.grams, ngrams)
                    margins.append(
                        self.bias
                        + np.bincount(
                            rows[in_vocabulary],
                            self.weights[feature_indices],
                            len(chunk),
                        )
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

        return toxicity(sanitize_utf8(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity ``score`` of each ``text`` and ``predicted``, which is 1 if ``score >= threshold`` and else 0.

    Scores depend only on the text and require no shuffle. All rows, including duplicates, and all columns are
    preserved, except that existing columns with the two output names are overwritten. Empty input returns no rows.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5000,
    max_ngrams: int = 4000,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``examples_per_class`` ids per class are sampled by hash. An n-gram's log-count ratio compares its document
    frequency in toxic and clean examples. Up to ``max_ngrams`` n-grams that are significantly more frequent in toxic
    examples become binary features, scaled by their ratios, for a logistic regression regularized by ``l2_penalty``.
    All other n-grams are ignored, so long texts do not accumulate noise that could mask an insult.

    Labels with a null id or any other value are ignored. Examples are deduplicated by id, keeping the minimum text,
    and then by text; in both steps an example is toxic if any of its labels is. If either class has no examples, the
    model predicts the smoothed toxic class prior for every text.
    """
    examples = _sample_training_examples(docs, labels, examples_per_class)
    num_toxic, num_clean = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    vocabulary = ratios = np.zeros(0, np.int64)
    if num_toxic and num_clean:
        buckets, _ = _select_top_features(
            _count_buckets(examples), num_toxic, num_clean, max_ngrams
        )
        examples = checkpoint_reliably(_with_ngram_features(examples, buckets))
        by_feature = examples.select(
            "toxic", explode("grams").alias("feature")
        ).groupBy("feature")
        counts = by_feature.agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
        vocabulary, ratios = _select_top_features(
            counts, num_toxic, num_clean, max_ngrams
        )
    if not len(vocabulary):
        return ToxicityModel(
            vocabulary, ratios, math.log((num_toxic + 0.5) / (num_clean + 1))
        )

    @udf(returnType=VectorUDT(), useArrow=False)
    def vectorize(ngrams: list[int]) -> SparseVector:
        _, feature_indices = _lookup_ngrams(vocabulary, np.array(ngrams, np.int64))
        return SparseVector(len(vocabulary), feature_indices, ratios[feature_indices])

    train_df = examples.select(
        "doc_id",
        col("toxic").cast("double").alias("label"),
        vectorize("grams").alias("features"),
    )
    regression = LogisticRegression(
        regParam=l2_penalty / (num_toxic + num_clean), standardization=False, maxIter=30
    )
    # The training set is bounded, so use one sorted partition to make floating-point summation deterministic.
    lr_model = regression.fit(train_df.repartition(1).sortWithinPartitions("doc_id"))
    return ToxicityModel(
        vocabulary, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    toxic_df, clean_df = (
        bounded_sample(
            doc_labels.filter(col("toxic") == label),
            col("doc_id"),
            examples_per_class,
            class_sizes.get(label, 0),
        )
        for label in (True, False)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.min(sanitize_utf8("text")).alias("text")
    )
    return checkpoint_reliably(
        texts.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _count_buckets(examples: DataFrame) -> DataFrame:
    """Count the examples of each class per hash bucket. Each task pre-aggregates into a fixed-size array."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for label in (False, True):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], label)), _SLICE_BYTES
                ):
                    np.add.at(
                        bucket_counts[int(label)],
                        _bucket_index(_extract_ngrams(texts)[1]),
                        np.int32(1),
                    )
        nonempty_buckets = np.flatnonzero(bucket_counts[0] | bucket_counts[1])
        yield pa.record_batch(
            [nonempty_buckets, *bucket_counts[:, nonempty_buckets]],
            ["feature", "in_clean", "in_toxic"],
        )

    counts = examples.select("toxic", "text").mapInArrow(
        count_partition, "feature long, in_clean int, in_toxic int"
    )
    return counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("in_toxic", "in_clean"))
    )


def _select_top_features(
    counts: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that are significantly more frequent in toxic examples, and their log-count ratios."""
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    total = num_toxic + num_clean

    def g_test_term(observed: Column, class_size: int) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / class_size / ((in_toxic + in_clean) / total)
        )

    # Additive smoothing: one pseudo-example, split in proportion to class size, shrinks the ratios of rare features.
    ratio = log((in_toxic / num_toxic + 1 / total) / (in_clean / num_clean + 1 / total))
    scored_df = counts.withColumns(
        {
            "ratio": ratio,
            "g": 2
            * (g_test_term(in_toxic, num_toxic) + g_test_term(in_clean, num_clean)),
        }
    )
    scored_df = scored_df.filter(col("ratio") > 0)

    # Without the threshold, the final top-k task would receive the spurious top features of every partition.
    def collect_top_features(min_g: float) -> pa.Table:
        return (
            scored_df.filter(col("g") >= min_g)
            .orderBy(desc("g"), "feature")
            .limit(max_features)
            .toArrow()
            .sort_by("feature")
        )

    top_features = collect_top_features(_SIGNIFICANCE_THRESHOLD)
    if top_features["g"].to_numpy().max(initial=0) < 3 * _SIGNIFICANCE_THRESHOLD:
        # With very few examples nothing is significant, so fall back to a threshold relative to the best feature.
        (max_g,) = scored_df.agg(F.max("g")).first()
        top_features = collect_top_features((max_g or 0) / 3)
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()


def _with_ngram_features(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        rows, ngrams = _extract_ngrams(texts, _build_bucket_mask(buckets))
        return [
            to_list_array(
                lengths_to_offsets(np.bincount(rows, minlength=len(texts))), ngrams
            )
        ]

    return map_column_in_arrow(
        examples,
        "text",
        col("text"),
        extract_features,
        "grams array<long>",
        _SLICE_BYTES,
    )


def _bucket_index(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> (32 - _BUCKET_BITS)


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    bucket_mask = np.zeros(1 << _BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    return bucket_mask


def _lookup_ngrams(
    vocabulary: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``ngrams`` found in the sorted ``vocabulary``, and the vocabulary indices of those found."""
    indices = np.searchsorted(vocabulary, ngrams)
    in_vocabulary = np.append(vocabulary, -1)[indices] == ngrams
    return in_vocabulary, indices[in_vocabulary]


def _extract_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram hash) pairs as two arrays, filtered by ``bucket_mask`` if given."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    chars = code_points(
        concat_bytes(padded)[0].translate(
            bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
        )
    )

    pairs = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for length in range(1, _LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + chars[length - 1 :]) * _HASH_MULTIPLIER
        if length >= _SHORTEST_GRAM:
            starts = (
                np.arange(len(hashes))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(_bucket_index(hashes)))
            )
            rows = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
            )
            pairs.append(
                (rows << 32 | hashes[starts])[starts + length <= offsets[rows + 1]]
            )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF
