"""A streaming sink that writes to a store with exactly-once semantics."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.session import set_defaults
from tillworks.sources.store import Transaction, TableLayout, Snapshot, Store

# There is no watermark, so state is never evicted and must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and a function (``write``) that writes one micro-batch to a transaction.

    All writes for a micro-batch are committed atomically under its batch ID. On restart, Spark replays the
    in-flight batch; the store has either none of it and applies it, or all of it and skips it.
    """

    name: str
    rows: DataFrame
    write: Callable[[Transaction, DataFrame], None]
    # Compact the latest parts once a table, or one of its partitions, spans this many parts.
    most_parts: int = 32

    def start(self, output_folder: str, **trigger: object) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` options to ``DataStreamWriter.trigger``."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = Store(batch_df.sparkSession, output_folder)
            run_id = f"stream {self.name}"
            if store.snapshot().last_batch(run_id) >= batch_id:
                # Force evaluation: an aggregation commits state only when its batch is read, which may not have happened.
                batch_df.write.format("noop").mode("append").save()
            else:
                store.publish(run_id, self._apply, batch_df, batch=batch_id)

        set_defaults(self.rows.sparkSession, STATE_STORE_SETTINGS)
        writer = self.rows.writeStream.outputMode("update").foreachBatch(commit_batch)
        writer = writer.option(
            "checkpointLocation", f"{output_folder}/_streams/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, output_folder: str) -> Snapshot:
        """Process all available input, stop the stream, and return the latest snapshot."""
        self.start(output_folder, availableNow=True).awaitTermination()
        return Store(self.rows.sparkSession, output_folder).snapshot()

    def _apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        self.write(txn, batch_df)
        txn.wait()
        for table, layout in txn.manifest.tables.items():
            if _max_parts_per_partition(layout) >= self.most_parts:
                txn.compact(table, _count_parts_to_compact(layout))


def _max_parts_per_partition(layout: TableLayout) -> int:
    """Return the maximum number of parts in any ``slice_by`` partition. Parts with no partitions count toward all."""
    part_counts = Counter(
        slice_id for slice_ids in layout.slices.values() for slice_id in slice_ids
    )
    return max(part_counts.values(), default=0) + sum(
        not layout.slices.get(part) for part in layout.parts
    )


def _count_parts_to_compact(layout: TableLayout) -> int:
    """Count the two latest parts, plus older parts while each has no more writes than all newer parts combined.

    An older part's write count at least doubles with each compaction, so old data is rewritten less and less often.
    """
    write_counts = [layout.folded.get(part, 1) for part in reversed(layout.parts)]
    num_parts = 2
    while num_parts < len(write_counts) and write_counts[num_parts] <= sum(
        write_counts[:num_parts]
    ):
        num_parts += 1
    return num_parts
