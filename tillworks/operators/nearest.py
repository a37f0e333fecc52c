"""Exact geodesic nearest-neighbour joins that avoid an all-pairs comparison.

Points are deduplicated by location (``spot``). Locations are ranked along a Z-order curve and packed into a tree of
bounding boxes, where each node covers a run of consecutive nodes from the level below. All locations then descend
the tree together, one equi-join per level, pruning boxes that are further away than their best candidate so far.
Nodes hold the same number of locations regardless of density, so the cost per location is about the same for dense
areas, isolated points and data dominated by a single label.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullif,
    struct,
    when,
)

from tillworks.functions import geodesy
from tillworks.functions.numeric import integer_divide
from tillworks.operators.joins import join_skewed
from tillworks.operators.keys import assign_serial_keys
from tillworks.operators.ranking import top_n_per_group

FAN_OUT = 64
# Distances in metres that are equal to this many decimal places are ties; further digits are floating-point noise.
_DISTANCE_DECIMAL_PLACES = 6
# Shifts and masks that move bit n of a 32-bit number to bit 2n.
_MORTON_SHIFT_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def find_nearest_neighbours(
    points: DataFrame, group_col: str, label_col: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Add the ``neighbour`` label and ``distance`` of the nearest point in the same group with a different label.

    Points need ``longitude`` and ``latitude`` columns. The distance is geodesic, in metres, and ties are broken by
    the smallest label. Both columns are null for a point that has no such neighbour.
    """
    located_points = points.withColumn("spot", _normalized_location())
    nearest = _search_nearest(
        located_points, group_col, label_col, fan_out
    ).withColumnRenamed("group", group_col)
    # Each location is searched using its smallest label, which is itself the nearest neighbour of any other label there.
    neighbour = when(col(label_col) == col("own"), col("neighbour")).otherwise(
        col("own")
    )
    joined_df = join_skewed(located_points, nearest, [group_col, "spot"], "left")
    return joined_df.select(*points.columns, neighbour.alias("neighbour"), "distance")


def find_closest_pair(
    points: DataFrame, group_col: str, label_col: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return the single closest pair of points with the same group and different labels.

    The result has the columns ``first``, ``second``, the group column and ``distance``.
    """
    pairs = _search_nearest(
        points.withColumn("spot", _normalized_location()),
        group_col,
        label_col,
        fan_out,
        closest_only=True,
    ).select(
        least("own", "neighbour").alias("first"),
        greatest("own", "neighbour").alias("second"),
        col("group").alias(group_col),
        "distance",
    )
    return pairs.orderBy(
        F.round("distance", _DISTANCE_DECIMAL_PLACES), "first", "second", group_col
    ).limit(1)


def _search_nearest(
    points: DataFrame,
    group_col: str,
    label_col: str,
    fan_out: int,
    closest_only: bool = False,
) -> DataFrame:
    """For each ``group`` and ``spot``, return its smallest label (``own``), the nearest other label and the distance.

    With ``closest_only``, all searches start from the smallest initial chord bound, so most are pruned early.
    """
    ranked = assign_serial_keys(
        _with_z_order(_aggregate_locations(points, group_col, label_col)),
        "node",
        ["group", "curve", "spot"],
        after=-1,
    )
    levels = [_build_leaf_boxes(ranked.rows)]
    while fan_out ** len(levels) <= ranked.last_key:
        levels.append(_build_parent_boxes(levels[-1], fan_out))

    # Adjacent locations on the Z-order curve are usually close, which gives most searches a tight initial bound.
    z_order_window = Window.partitionBy(
        "group", integer_divide(col("node"), fan_out)
    ).orderBy("node")
    searches = levels[0].select(
        "group",
        col("node").alias("search"),
        col("witnesses.first").alias("own"),
        lag("witnesses").over(z_order_window).alias("before"),
        lead("witnesses").over(z_order_window).alias("after"),
        lit(0).cast("long").alias("node"),
    )
    searches = searches.withColumn(
        "best",
        least(
            _nearest_candidate_chord("before"),
            _nearest_candidate_chord("after"),
            lit(float("inf")),
        ),
    )
    if closest_only:
        searches = searches.withColumn("best", searches.agg(F.min("best")).scalar())
    for boxes in reversed(levels):
        searches = _descend_tree_level(searches, boxes, fan_out)

    candidates = searches.select(
        "search",
        "group",
        col("own.spot").alias("spot"),
        col("own.label").alias("own"),
        coalesce(
            nullif("witnesses.first.label", "own.label"), "witnesses.last.label"
        ).alias("neighbour"),
        geodesy.geodesic_metres(
            col("own.spot.longitude"),
            col("own.spot.latitude"),
            col("witnesses.first.spot.longitude"),
            col("witnesses.first.spot.latitude"),
        ).alias("distance"),
    )
    nearest = top_n_per_group(
        candidates,
        ["search"],
        [F.round("distance", _DISTANCE_DECIMAL_PLACES), "neighbour"],
    )
    return nearest.drop("search", "place")


def _normalized_location() -> Column:
    """Return a location struct with a canonical longitude at the poles and on the antimeridian."""
    longitude = col("longitude")
    latitude = col("latitude")
    normalized_longitude = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    return when(
        longitude.isNotNull() & latitude.isNotNull(),
        struct(normalized_longitude.alias("longitude"), latitude),
    )


def _aggregate_locations(
    points: DataFrame, group_col: str, label_col: str
) -> DataFrame:
    """Return the two smallest labels per group and location. No other label there can be a nearest neighbour."""
    labels = (
        points.select(
            col(group_col).alias("group"), "spot", col(label_col).alias("label")
        )
        .dropna()
        .distinct()
    )
    smallest_labels = top_n_per_group(labels, ["group", "spot"], ["label"], count=2)
    return smallest_labels.groupBy("group", "spot").agg(
        F.min("label").alias("first"), F.max("label").alias("last")
    )


def _with_z_order(locations: DataFrame) -> DataFrame:
    """Add each location's ECEF ``point`` and its Z-order index (``curve``), which interleaves the coordinate bits."""
    longitude = col("spot.longitude")
    latitude = col("spot.latitude")
    coordinates = {"east": longitude, "north": latitude}
    locations = locations.withColumns(
        {
            axis: floor((value + 180) * (2**30 / 360))
            for axis, value in coordinates.items()
        }
    )
    for shift, mask in _MORTON_SHIFT_MASKS:
        locations = locations.withColumns(
            {
                axis: expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}")
                for axis in coordinates
            }
        )
    spatial_columns = {
        "point": geodesy.to_ecef(longitude, latitude),
        "curve": col("east") * 2 + col("north"),
    }
    return locations.withColumns(spatial_columns).drop(*coordinates)


def _build_leaf_boxes(locations: DataFrame) -> DataFrame:
    """Build the leaf level of the tree, with one bounding box per location.

    Every box stores two representative points (``witnesses``), whose labels differ unless the box has only one label.
    """
    representatives = [
        struct(col(name).alias("label"), "spot", "point").alias(name)
        for name in ("first", "last")
    ]
    return locations.select(
        "group",
        "node",
        *geodesy.point_bounding_box("point", "box"),
        struct(*representatives).alias("witnesses"),
    )


def _build_parent_boxes(boxes: DataFrame, fan_out: int) -> DataFrame:
    representatives = struct(
        F.min("witnesses.first").alias("first"), F.max("witnesses.last").alias("last")
    )
    by_parent = boxes.groupBy(
        "group", integer_divide(col("node"), fan_out).alias("node")
    )
    return by_parent.agg(
        *geodesy.bounding_box("box"), representatives.alias("witnesses")
    )


def _nearest_candidate_chord(candidates_col: str) -> Column:
    """Return the chord distance to the nearer candidate whose label differs from the query's, or null if neither does."""
    chords = [
        when(
            expr(f"{candidate}.label != own.label"),
            geodesy.chord_distance("own.point", f"{candidate}.point"),
        )
        for candidate in (f"{candidates_col}.first", f"{candidates_col}.last")
    ]
    return least(*chords)


def _descend_tree_level(
    searches: DataFrame, boxes: DataFrame, fan_out: int
) -> DataFrame:
    """Advance each search to its child boxes, pruning those that cannot improve on its ``best`` chord distance."""
    origin_box = geodesy.point_bounding_box("own.point", "origin")
    parents = searches.select(
        "group", "search", "own", "best", *origin_box, col("node").alias("parent")
    )
    children = join_skewed(
        parents,
        boxes.withColumn("parent", integer_divide(col("node"), fan_out)),
        ["group", "parent"],
    )
    is_within_bound = geodesy.boxes_within_distance(
        "origin", "box", geodesy.max_candidate_chord(col("best"))
    )
    has_other_label = expr(
        "own.label != witnesses.first.label OR own.label != witnesses.last.label"
    )
    children = children.filter(is_within_bound & has_other_label)
    updated_bound = least(
        "best",
        F.min(_nearest_candidate_chord("witnesses")).over(Window.partitionBy("search")),
    )
    return children.withColumn("best", updated_bound).filter(is_within_bound)
