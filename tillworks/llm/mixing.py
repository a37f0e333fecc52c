"""Mix corpus sources to target weights using weighted sampling without replacement."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm.columns import indices, pack_columns, text_or_empty, unpack_columns
from tillworks.operators.keys import assign_serial_keys
from tillworks.session import checkpoint_reliably, get_shuffle_partitions

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
Weighting = Callable[[DataFrame], DataFrame]

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-9, 1e9
_FULL_LENGTH_CHARS = 300


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name. The key ``None`` matches documents with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def round_robin_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = assign_serial_keys(
            sources_df, "rank", [asc_nulls_last("source")], after=-1
        ).rows
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return assign_weights


def prose_quality(text: Column | str) -> Column:
    """Score text quality from 0.05 to 1, penalizing short texts and texts with many symbols or digits."""
    text = text_or_empty(text)
    length = greatest(F.length(text), lit(1))
    prose_ratio = 1 - regexp_count(text, lit(r"[^\p{L}\s]")) / length
    return greatest(
        F.pow(prose_ratio, 4) * least(length / _FULL_LENGTH_CHARS, lit(1.0)), lit(0.05)
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    id_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include so that every ``source`` meets its target size.

    The budget, ``budget_share`` times the sum of ``size``, is allocated by :func:`compute_source_targets`. Each
    document is included once per full epoch in its source's target. The remainder is sampled without replacement
    (Efraimidis and Spirakis, 2006): each document gets an exponentially distributed key divided by its ``quality``,
    and documents are selected in key order while their midpoint falls within the target. Texts are never truncated,
    so a source misses its target by at most half a document.

    Returns every row with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies),
    overwriting existing columns with those names. The random draw depends only on ``id_columns``, the size and
    ``seed``, so reruns are deterministic.

    A null source is treated as a separate source. A null or negative size counts as 0, and a source of size 0 gets no
    copies. Documents with a null, NaN or non-positive quality are sampled last. Duplicate rows and rows with a null ID
    count individually; those with equal ``id_columns`` and size are adjacent in the sampling order. Empty input
    returns no rows.

    No source is sorted in a single task. The log of the key has a density of at most 1/e regardless of the qualities,
    so equal-width buckets split each source into small slices, and the per-source prefix sum only has to scan the
    slice totals.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs cannot be negative")
    keyed_df = pack_columns(
        docs,
        source=col("source").cast("string"),
        size=greatest(size.cast("long"), lit(0)),
        quality=quality.cast("double"),
        draw=xxhash64(lit(seed), *id_columns),
    ).withColumn(
        "key", _weighted_sampling_key(xxhash64("draw", "size"), col("quality"))
    )
    key_bucket = floor(col("key") * 2 * get_shuffle_partitions(docs.sparkSession))
    keyed_df = keyed_df.select(
        "row", "size", "key", struct("source", key_bucket.alias("step")).alias("slice")
    )

    slices_df = checkpoint_reliably(
        keyed_df.groupBy("slice").agg(F.sum("size").alias("slice_size"))
    )
    sources_df = slices_df.groupBy("slice.source").agg(
        F.sum("slice_size").alias("source_size")
    )
    targets_df = compute_source_targets(weighting(sources_df), budget_share, max_epochs)
    cumulative_size = F.sum("slice_size").over(
        Window.partitionBy("slice.source").orderBy("slice.step")
    )
    slices_df = slices_df.withColumn(
        "before_slice", cumulative_size - col("slice_size")
    )
    slices_df = slices_df.join(
        targets_df, col("slice.source").eqNullSafe(col("source"))
    )

    slice_window = (
        Window.partitionBy("slice")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = keyed_df.withColumn(
        "through_row", F.sum("size").over(slice_window)
    ).join(slices_df, "slice")
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    midpoint = col("before_slice") + col("through_row") - col("size") / 2
    copies = full_epochs + (
        midpoint < col("target") - full_epochs * col("source_size")
    ).cast("long")
    size_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_columns(
        cumulative_df,
        **size_columns,
        taken=copies * col("size"),
        copies=copies.cast("int")
    )


def compute_source_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by allocating ``budget_share`` times the total ``source_size`` by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight until
    no target exceeds its cap. Sources without a positive weight get a target of 0. Each iteration runs one aggregation
    over the sources.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources_df = checkpoint_reliably(
        sources_df.select("source", "source_size", weight.alias("weight"))
    )
    max_target = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_target
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_size_per_weight = (
            (budget_share * total_size - max_epochs * (capped_size or 0))
            / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", least(col("weight") * size_per_weight, max_target)
            ).drop("weight")
        size_per_weight = next_size_per_weight


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed_df.withColumn("epoch", explode(indices(col("copies"))))


def _weighted_sampling_key(row_hash: Column, quality: Column) -> Column:
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / (1 << 52)
    weight = least(
        greatest(nanvl(quality, lit(0.0)), lit(_LEAST_QUALITY)), lit(_GREATEST_QUALITY)
    )
    return log(-log(uniform) / weight)
