"""Read and write CSV exports: header row, comma delimiter, quotes escaped by doubling, ISO dates and a null marker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillworks.functions.dates import parse_date

NULL_MARKER = "null"

# A cast alone would also accept Java numeric literals such as 7.0f and 0x1p3.
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_FLOAT_PATTERN = (
    r"^ *(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN) *\z"
)


def write_csv(df: DataFrame, path: str, null_marker: str = NULL_MARKER) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip losslessly through :func:`read_csv`."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        nullValue=null_marker,
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Sequence[str] = (),
    null_marker: str = NULL_MARKER,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with strict schema enforcement.

    A mismatched header, a malformed record, an unescaped or unclosed quote, or a null in a required column fails
    the job. Only the null marker, quoted or not, is read as null. Spark's typed reader would also convert empty
    strings to null, so fields are read as strings and then cast to their declared types.

    Files with multiline fields are not splittable, so a large export must consist of many files. If there are no
    such fields, pass ``line_breaks=False`` to also parallelize reads within each file.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = spark.read.csv(
        path,
        StructType([StructField(name, StringType()) for name in target_schema.names]),
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=line_breaks,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    ).filter(_assert_balanced_quotes(spark, path))
    return raw_df.select(
        [
            _cast_field(field, null_marker, field.name in required)
            for field in target_schema
        ]
    )


def _assert_balanced_quotes(spark: SparkSession, path: str) -> Column:
    """True, or an error. The parser would take all that follows an unclosed quote for the rest of that field."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    counts_by_file = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count).alias("quotes"))
    )
    malformed_file = F.min(when(col("quotes") % 2 == 1, col("file_path")))
    error = raise_error(
        concat(lit("The CSV export has an unclosed quote in "), malformed_file)
    )
    return counts_by_file.agg(
        when(malformed_file.isNull(), True).otherwise(error)
    ).scalar()


def _cast_field(field: StructField, null_marker: str, is_required: bool) -> Column:
    text = coalesce(field.name, lit(""))
    value = (
        parse_date(text)
        if field.dataType == DateType()
        else text.try_cast(field.dataType)
    )
    if isinstance(field.dataType, IntegralType | FractionalType):
        value = when(
            text.rlike(
                _INTEGER_PATTERN
                if isinstance(field.dataType, IntegralType)
                else _FLOAT_PATTERN
            ),
            value,
        )
    cast_error = raise_error(
        concat(lit(f"A line of the CSV export has a bad {field.name}: "), text)
    )
    on_null = (
        raise_error(f"A line of the CSV export has no {field.name}")
        if is_required
        else None
    )
    return (
        when(text == null_marker, on_null)
        .otherwise(coalesce(value, cast_error))
        .alias(field.name)
    )
