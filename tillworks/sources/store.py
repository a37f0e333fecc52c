"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes to new part directories, ``<table>/_part=<version>-...``, and then commits a small manifest,
``_versions/<version>.json``, that lists the parts of every table. Readers use the latest manifest, so they
never see partial output, and an interrupted job has no visible effect. The manifest also records completed
runs, which makes reruns idempotent. Files are never overwritten or deleted. The store supports any number
of concurrent readers but only one writer at a time.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr, lit
from pyspark.sql.types import StructType

from tillworks.operators.keys import assign_serial_keys, get_max_key
from tillworks.operators.ranking import top_n_per_group
from tillworks.session import checkpoint_reliably, scratch_folder
from tillworks.sources.folders import HadoopDirectory

_MAX_BACKGROUND_JOBS = 8

logger = logging.getLogger(__name__)


@dataclass
class TableLayout:
    """A table's schema and physical layout. If ``key`` is set, reads return only the latest row per key.

    If ``slice_by`` is set, each part is partitioned by that expression and ``slices`` lists its active partitions.
    ``folded`` maps each compacted part to the number of writes it contains.
    """

    schema: dict
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    slice_by: str | None = None
    key: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    slices: dict[str, list[int]] = field(default_factory=dict)
    folded: dict[str, int] = field(default_factory=dict)

    def forget(self, parts: Sequence[str]) -> None:
        """Remove parts from the table metadata. Their files are retained for readers of earlier versions."""
        for part in parts:
            self.parts.remove(part)
            self.slices.pop(part, None)
            self.folded.pop(part, None)


@dataclass
class Manifest:
    """Metadata for one store version: table layouts, the last serial key per table, and the last batch ID per run."""

    version: int = 0
    tables: dict[str, TableLayout] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version, unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table, self.manifest.tables[table].parts)

    def __contains__(self, table: object) -> bool:
        return table in self.manifest.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.manifest.tables)

    def __len__(self) -> int:
        return len(self.manifest.tables)

    def last_batch(self, run_id: str | None) -> int:
        """Return the ID of the last batch committed by a run, or -1 if there is none."""
        return self.manifest.runs.get(run_id, -1)

    def last_written(self, table: str) -> DataFrame:
        """Return only the rows from the most recent write to the table."""
        return self._read(table, self.manifest.tables[table].parts[-1:])

    def near(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the ``slice_by`` partitions that the rows of ``keys_df`` map to, pruning all others."""
        return self._read(
            table, self.manifest.tables[table].parts, self._slices_of(table, keys_df)
        )

    def lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of an upserted table that match the given keys, filtering before deduplication."""
        return self._read(
            table,
            self.manifest.tables[table].parts,
            self._slices_of(table, keys_df),
            keys_df,
        )

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Count the stored rows of each table, returning ``output`` (the table name) and ``row_count``."""
        counts = (
            self[table].select(
                lit(table).alias("output"), count("*").alias("row_count")
            )
            for table in tables
        )
        return reduce(DataFrame.unionByName, counts)

    def _slices_of(self, table: str, rows: DataFrame) -> set[int] | None:
        slice_by = self.manifest.tables[table].slice_by
        return (
            {slice_id for (slice_id,) in rows.selectExpr(slice_by).distinct().collect()}
            if slice_by
            else None
        )

    def _read(
        self,
        table: str,
        parts: Sequence[str],
        slices: set[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        layout = self.manifest.tables[table]
        schema = StructType.fromJson(layout.schema)
        paths = [path for part in parts for path in self._folders(table, part, slices)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/{table}")
            .parquet(*paths)
        )
        if keys_df is not None:
            df = df.join(keys_df.select(layout.key).distinct(), layout.key, "left_semi")
        if layout.key and len(parts) > 1:
            latest_first = [desc(column) for column in (*layout.newest_by, "_part")]
            df = top_n_per_group(df, layout.key, latest_first, place="_place")
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _folders(self, table: str, part: str, slices: set[int] | None) -> list[str]:
        path = self._part_path(table, part)
        active_slices = self.manifest.tables[table].slices.get(part)
        if active_slices is None:
            return [path]
        return [
            f"{path}/_slice={slice_id}"
            for slice_id in active_slices
            if slices is None or slice_id in slices
        ]

    def _part_path(self, table: str, part: str) -> str:
        return f"{self.root}/{table}/_part={part}"


class Transaction(Snapshot):
    """An uncommitted store version. A job can read its own writes, but other readers cannot see them until commit.

    Writes run in the background, so independent tables are written concurrently. Reading a table waits for its writes.
    Multiple threads may share a transaction as long as they write to different tables.
    """

    def __init__(self, base: Snapshot, pool: ThreadPoolExecutor):
        super().__init__(base.spark, base.root, deepcopy(base.manifest))
        self.manifest.version += 1
        self._pool = pool
        self._lock = threading.Lock()
        self._background: list[Future] = []
        self._writes: dict[str, Future] = {}

    def drop(self, *tables: str) -> None:
        """Drop tables from this version if they exist."""
        with self._lock:
            for table in tables:
                self.manifest.tables.pop(table, None)

    def replace(self, table: str, rows: DataFrame, **layout_options: object) -> None:
        """Overwrite the table with ``rows``."""
        self.drop(table)
        self.append(table, rows, **layout_options)

    def append(self, table: str, rows: DataFrame, **layout_options: object) -> None:
        """Append rows to the table. For a new table, ``layout_options`` sets its :class:`TableLayout` fields."""
        self._add_part(table, rows, **layout_options)

    def next_keys(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str] = (),
        after: int = 0,
    ) -> DataFrame:
        """Assign serial keys to rows, starting above both ``after`` and the table's last assigned key."""
        keyed = assign_serial_keys(
            rows, key, order_by, max(after, self.manifest.last_keys.get(table, after))
        )
        with self._lock:
            self.manifest.last_keys[table] = keyed.last_key
        return keyed.rows

    def append_keyed(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str] = (),
        after: int = 0,
    ) -> DataFrame:
        """Assign keys with :meth:`next_keys`, then append and return the keyed rows."""
        keyed_df = self.next_keys(table, rows, key, order_by, after)
        self.append(table, keyed_df)
        return keyed_df

    def last_key(self, table: str, key: str) -> int:
        """Return the table's last assigned serial key, or its maximum key if keys were supplied with the data."""
        if table in self.manifest.last_keys or table not in self:
            return self.manifest.last_keys.get(table, 0)
        return get_max_key(self[table], key)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        **layout_options: object,
    ) -> None:
        """Upsert ``rows``, which must be unique per key. A stored row is kept only if its ``newest_by`` is greater.

        This is merge-on-read: only the given rows are written, which suits keys spread across the table. Readers
        filter out superseded rows until :meth:`compact` removes them.
        """
        self._add_part(table, rows, **layout_options)
        self.manifest.tables[table].key, self.manifest.tables[table].newest_by = list(
            key
        ), list(newest_by)

    def merge(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        slice_by: str,
        newest_by: Sequence[str] = (),
    ) -> None:
        """Like :meth:`upsert`, but copy-on-write: affected partitions are rewritten, so reads need no deduplication.

        This suits keys concentrated in a few partitions, such as recent days. ``slice_by`` may use only key columns.
        """
        if table in self:
            rows = checkpoint_reliably(rows)
            layout = self.manifest.tables[table]
            affected_slices = self._slices_of(table, rows)
            existing_df = self._read(table, layout.parts, affected_slices).withColumn(
                "_is_new", lit(False)
            )
            union_df = existing_df.unionByName(rows.withColumn("_is_new", lit(True)))
            rows = top_n_per_group(
                union_df,
                key,
                [desc(column) for column in (*newest_by, "_is_new")],
                place="_place",
            )
            layout.slices = {
                part: sorted(set(slice_ids) - affected_slices)
                for part, slice_ids in layout.slices.items()
            }
            layout.forget(
                [part for part in layout.parts if not layout.slices.get(part)]
            )
        self._add_part(table, rows, slice_by=slice_by)

    def compact(self, table: str, num_parts: int | None = None) -> None:
        """Compact the table's latest ``num_parts`` parts, or all of them by default, into a single part."""
        layout = self.manifest.tables[table]
        parts = layout.parts[-(num_parts or 0) :]
        df = self._read(table, parts)
        write_count = sum(layout.folded.get(part, 1) for part in parts)
        layout.forget(parts)
        self._add_part(table, df)
        layout.folded[layout.parts[-1]] = write_count

    def check(self, validator: Callable[..., None], *args: object) -> None:
        """Call ``validator(snapshot, *args)`` on the tables written so far. If it raises, nothing is committed."""
        with self._lock:
            write_futures = list(self._writes.values())
            snapshot = Snapshot(self.spark, self.root, deepcopy(self.manifest))

        def validate_after_writes() -> None:
            for future in write_futures:
                future.result()
            validator(snapshot, *args)

        self._start(validate_after_writes)

    def wait(self) -> None:
        """Wait for all writes and checks to finish, propagating any failure."""
        for future in self._background:
            future.result()

    def _read(
        self,
        table: str,
        parts: Sequence[str],
        slices: set[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        for part in parts:
            if part in self._writes:
                self._writes[part].result()
        return super()._read(table, parts, slices, keys_df)

    def _add_part(self, table: str, rows: DataFrame, **layout_options: object) -> None:
        if table in self:
            layout = self.manifest.tables[table]
            rows = rows.to(StructType.fromJson(layout.schema))
        else:
            layout = TableLayout(rows.schema.toNullable().jsonValue(), **layout_options)
        with self._lock:
            # Part names sort in write order; the random suffix avoids collisions with an interrupted run's files.
            part = f"{self.manifest.version:010d}-{len(self._writes):04d}-{uuid.uuid4().hex[:12]}"
            self.manifest.tables[table] = layout
            layout.parts.append(part)
            self._writes[part] = self._start(
                lambda: self._write(rows, self._part_path(table, part), part, layout)
            )

    def _write(
        self, rows: DataFrame, path: str, part: str, layout: TableLayout
    ) -> None:
        partition_cols = layout.partition_by
        if layout.slice_by:
            partition_cols = ["_slice", *partition_cols]
            rows = rows.withColumn("_slice", expr(layout.slice_by)).hint(
                "rebalance", *partition_cols
            )
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *layout.sort_by)
        rows.write.partitionBy(partition_cols).parquet(path)
        if layout.slice_by:
            slice_ids = sorted(
                int(name.partition("=")[2])
                for name in HadoopDirectory(self.spark, path).names("_slice=*")
            )
            with self._lock:
                layout.slices[part] = slice_ids

    def _start(self, task: Callable[[], None]) -> Future:
        future = self._pool.submit(inheritable_thread_target(self.spark)(task))
        self._background.append(future)
        return future


class Store:
    """A versioned collection of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = HadoopDirectory(spark, f"{self.root}/_versions")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, label))

    def snapshot(self) -> Snapshot:
        """Return the latest committed version, or an empty snapshot if nothing has been committed."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, self.root, Manifest())
        fields = json.loads(self._versions.read(_manifest_filename(version)))
        fields["tables"] = {
            name: TableLayout(**layout) for name, layout in fields["tables"].items()
        }
        return Snapshot(self.spark, self.root, Manifest(**fields))

    def publish(
        self,
        run_id: str | None,
        job: Callable[..., object],
        *args: object,
        batch: int = 0,
    ) -> Snapshot:
        """Call ``job(txn, *args)`` and commit atomically. Nothing is committed if the job, a write or a check fails.

        The job is skipped if ``run_id`` has already committed this ``batch``, so a retried batch is applied
        exactly once. A job without a run ID is applied every time.
        """
        current = self.snapshot()
        if current.last_batch(run_id) >= batch:
            logger.warning(
                "Skipping batch %d of '%s', which %s already has",
                batch,
                run_id,
                self.root,
            )
            return current
        pool = ThreadPoolExecutor(_MAX_BACKGROUND_JOBS)
        try:
            txn = Transaction(current, pool)
            job(txn, *args)
            txn.wait()
        finally:
            pool.shutdown(cancel_futures=True)
        if run_id is not None:
            txn.manifest.runs[run_id] = batch
        self._versions.create(
            _manifest_filename(txn.manifest.version), json.dumps(asdict(txn.manifest))
        )
        logger.info("Published version %d of %s", txn.manifest.version, self.root)
        return Snapshot(self.spark, self.root, txn.manifest)

    def materialize(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a table and read it back. The table is unchanged until it is materialized again."""
        return self.publish(None, Transaction.replace, table, rows)[table]

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so there is no need to list them all."""

        def is_missing(version: int) -> bool:
            return not self._versions.exists(_manifest_filename(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"
