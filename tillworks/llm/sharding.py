"""Deterministic shuffling of a table into shards, using an invertible mapping from row number to position."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.numeric import integer_divide
from tillworks.llm.columns import pack_columns, unpack_columns
from tillworks.operators.keys import assign_serial_keys

_FEISTEL_ROUNDS = 6
# Iteration limit for each of the two nested cycle-walking loops. Each step lands in range with probability >= 1/2.
_CYCLE_WALK_STEPS = 16


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0, ..., ``count - 1`` as a column expression, determined by ``seed``.

    A Feistel network permutes the integers with the bit width of ``count - 1``. Cycle walking reapplies the network
    to out-of-range results until they are in range, which yields a permutation of the range itself (Black and
    Rogaway, 2002).
    """

    count: int
    seed: int = 0

    def position_of(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(row_number, self._forward, range(_FEISTEL_ROUNDS))

    def number_at(self, position: Column) -> Column:
        """Return the row number at a shuffled position; the inverse of :meth:`position_of`."""
        return self._walk(position, self._backward, range(_FEISTEL_ROUNDS)[::-1])

    @property
    def _halves(self) -> tuple[int, int]:
        bits = max(2, (self.count - 1).bit_length())
        return bits - bits // 2, bits // 2

    def _forward(self, value: Column, round_index: Column) -> Column:
        high_bits, low_bits = self._halves
        high = shiftright(value, low_bits)
        low = value % (1 << low_bits)
        return shiftleft(low, high_bits) + high.bitwiseXOR(self._mask(low, round_index))

    def _backward(self, value: Column, round_index: Column) -> Column:
        high_bits, low_bits = self._halves
        low = shiftright(value, high_bits)
        masked = value % (1 << high_bits)
        return (
            shiftleft(masked.bitwiseXOR(self._mask(low, round_index)), low_bits) + low
        )

    def _mask(self, low: Column, round_index: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed).cast("long"), round_index, low),
            64 - self._halves[0],
        )

    def _walk(
        self,
        start: Column,
        apply_round: Callable[[Column, Column], Column],
        rounds: range,
    ) -> Column:
        def permute(value: Column) -> Column:
            return aggregate(lit(list(rounds)), value, apply_round)

        def repeat_until_in_range(
            value: Column, step: Callable[[Column], Column]
        ) -> Column:
            attempts = array_repeat(lit(0), _CYCLE_WALK_STEPS)
            return aggregate(
                attempts,
                value,
                lambda acc, _: when(acc >= self.count, step(acc)).otherwise(acc),
            )

        return repeat_until_in_range(
            permute(start.cast("long")),
            lambda value: repeat_until_in_range(value, permute),
        )


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within that shard.

    Rows are numbered from 0 by ``order_by``, nulls first, and the :class:`FeistelPermutation` of the row number equals
    ``slot * num_shards + shard``. Shard sizes therefore differ by at most one row, and a loader can locate any row
    without an index. The result is independent of the partitioning as long as ``order_by`` distinguishes unequal
    rows. Tied rows, such as duplicates, each get a unique position, in arbitrary order.

    Other columns are passed through without being inspected, so their nulls and lengths do not matter. Existing
    columns with the three output names are overwritten. Empty input returns no rows. Only one count per partition
    leaves the executors.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # Break ties by source partition so that a partition boundary can fall inside a long run of equal sort keys.
    keyed_df = pack_columns(df, order=struct(*order_by), origin=spark_partition_id())
    numbered_df, last_number = assign_serial_keys(
        keyed_df, "number", ["order", "origin"], after=-1
    )
    permuted_df = numbered_df.withColumn(
        "position", FeistelPermutation(last_number + 1, seed).position_of(col("number"))
    )
    return unpack_columns(
        permuted_df,
        row_number=col("number"),
        shard=(col("position") % num_shards).cast("int"),
        slot=integer_divide(col("position"), num_shards),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory with one ``shard=N`` partition per shard.

    Multiple tasks can write to the same shard. Reading its files in filename order yields the rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
