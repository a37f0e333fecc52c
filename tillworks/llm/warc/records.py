"""Write WARC files and hash their records using Spark's text data source, so any storage Spark supports will work."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from tillworks.functions.uuids import deterministic_uuid
from tillworks.llm.columns import text_or_empty
from tillworks.sources.folders import HadoopDirectory

_VERSION_PREFIX = "WARC/1."
_RECORD_TRAILER = "\r\n\r\n"
# Files are split at lines starting with the version prefix. The delimiter consumes the last byte of one record and
# the first 7 bytes of the next.
_RECORD_DELIMITER = "\n" + _VERSION_PREFIX
_READ_OPTIONS = {
    "pathGlobFilter": "*.{warc,warc.gz}",
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": True,
    # Bypass Hadoop's checksum files on the local filesystem, which would reject the corrupt data we need to inspect.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def to_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Add or overwrite a ``record`` column with each page's WARC resource record, without the trailing blank lines.

    The record id is derived from ``page_id`` and ``url``. A null ``html`` becomes an empty content block, a null
    ``url`` becomes an empty target URI, and line breaks in the URI are percent-encoded. ``captured_at`` is in UTC.
    """
    content_block = text_or_empty("html")
    target_uri = replace(
        replace(text_or_empty("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    headers = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(
            lit("<urn:uuid:"), deterministic_uuid("page_id", "url"), lit(">")
        ),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(content_block).cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    return pages.withColumn(
        "record",
        concat_ws(
            "\r\n", lit(f"{_VERSION_PREFIX}1"), *header_lines, lit(""), content_block
        ),
    )


def write_archive(
    records: DataFrame, path: str, records_per_file: int = 20_000, gzip: bool = True
) -> None:
    """Write the ``record`` column to ``<partition>-<number>.warc[.gz]`` files in a new directory.

    Row order within each partition is preserved. Compression is per file, not per record. Empty input produces one
    file with no records.
    """
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.select("record").write.options(**options).text(
        path, "gzip" if gzip else "none", _RECORD_TRAILER
    )
    HadoopDirectory(records.sparkSession, path).rename_files(
        r"part-(\d+)-.*[-.]c(\d+)\.txt(.*)", r"\1-\2.warc\3"
    )


def hash_records(spark: SparkSession, path: str) -> DataFrame:
    """Compute the SHA-256 ``digest`` of every record in the ``*.warc`` and ``*.warc.gz`` files under ``path``.

    Each row has the ``file`` relative to ``path`` without ``.gz``, the record's ``offset`` and ``length`` in
    uncompressed bytes, and its ``record_id`` and ``target_uri``. Files are streamed one record at a time.

    Length headers are ignored because they may be corrupt. A record extends to the next line that starts with the
    version prefix, so the rows cover every byte of a file, and a content block containing such a line is hashed in two
    parts. A truncated gzip stream yields the records before the truncation, the last one without its final byte. Only
    digests and metadata are shuffled, partitioned by file.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    chunk = col("value")
    file_path = col("_metadata.file_path")
    lacks_version = ~chunk.startswith(_VERSION_PREFIX)
    record = when(lacks_version, concat(lit(_VERSION_PREFIX), chunk)).otherwise(chunk)
    has_trailer = chunk.endswith(_RECORD_TRAILER)
    base_depth = HadoopDirectory(spark, path).depth()
    chunks_df = reader.text(path, lineSep=_RECORD_DELIMITER).select(
        regexp_extract(
            file_path, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{base_depth}}}/(.*?)(\.gz)?$", 1
        ).alias("file"),
        when(~file_path.endswith(".gz"), col("_metadata.file_size")).alias("file_size"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        octet_length(chunk).cast("long").alias("bytes"),
        unhex(
            sha2(when(has_trailer, record).otherwise(concat(record, lit("\n"))), 256)
        ).alias("digest"),
        substring_index(chunk, _RECORD_TRAILER, 1).alias("header"),
    )
    chunks_df = chunks_df.withColumns(
        {
            "record_id": _extract_header_field("WARC-Record-ID"),
            "target_uri": _extract_header_field("WARC-Target-URI"),
        }
    )

    file_window = Window.partitionBy("file").orderBy("place")
    next_start = F.sum(col("bytes") + len(_RECORD_DELIMITER)).over(file_window) - len(
        _VERSION_PREFIX
    )
    is_last = lead("bytes").over(file_window).isNull()
    offsets_df = chunks_df.withColumns({"next_start": next_start, "is_last": is_last})
    offset = greatest(col("next_start") - col("bytes") - len(_RECORD_DELIMITER), lit(0))
    end = when(col("is_last"), coalesce("file_size", col("next_start") - 1)).otherwise(
        col("next_start")
    )
    return offsets_df.select(
        "file",
        offset.alias("offset"),
        (end - offset).alias("length"),
        "digest",
        "record_id",
        "target_uri",
    )


def _extract_header_field(name: str) -> Column:
    return get(regexp_extract_all("header", lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)")), 0)
