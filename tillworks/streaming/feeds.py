"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import scratch_folder
from tillworks.sources.folders import HadoopDirectory
from tillworks.sources.tables import SCHEMAS, read_table, table_path

# By default, Spark ignores files over a week older than the latest one seen. Late files must always be processed.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    if HadoopDirectory(spark, path).is_file():
        raise NotADirectoryError(
            f"A stream watches a folder for new files, but {path} is a single file"
        )
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of roughly ``batches`` micro-batches, for backfills.

    Files are streamed in place. A table with too few files is first repartitioned into a scratch directory.
    """
    df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        num_files = batches * math.ceil(max(df.rdd.getNumPartitions(), 1) / batches)
        path = scratch_folder(spark, f"{table}-feed")
        df.repartition(num_files).write.parquet(path)
    return read_file_stream(spark, path, table, math.ceil(num_files / batches))
