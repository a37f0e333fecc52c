"""Single-linkage clustering of points by a distance threshold, without an all-pairs comparison.

Space is divided into cubic grid cells small enough that all points in a cell are within the threshold of each
other, so only cells need to be linked, however dense they are. Two nearby cells are linked if their representative
points are within the threshold, and pruned if their points' bounding boxes are further apart than that. The few
unresolved pairs are subdivided into smaller cells and checked again.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, floor, sequence

from tillworks.functions import geodesy
from tillworks.operators.components import with_components
from tillworks.operators.joins import join_skewed
from tillworks.session import checkpoint_reliably

MAX_STEP_METRES = 10_000
# Slightly above sqrt(3), so the distance threshold is longer than a cell's diagonal but shorter than two cell sides.
_CELL_SIDES_PER_STEP = 1.75
_CELLS_PER_BLOCK_SIDE = 8
_SUBDIVISIONS_PER_SIDE = 4
# Precision limit of ECEF coordinates.
_MIN_CELL_SIDE_METRES = 1e-9


def with_proximity_clusters(points: DataFrame, step_metres: float) -> DataFrame:
    """Add a ``cluster`` id shared by points that are connected through hops of at most ``step_metres``.

    Every point must have a ``longitude`` and a ``latitude``.
    """
    if not 0 < step_metres <= MAX_STEP_METRES:
        raise ValueError(
            f"The step must be positive and at most {MAX_STEP_METRES} metres"
        )
    max_chord = geodesy.geodesic_to_chord(step_metres)
    cell_size = max_chord / _CELL_SIDES_PER_STEP
    ecef_points = points.withColumn(
        "_point", geodesy.to_ecef(col("longitude"), col("latitude"))
    )
    ecef_points = checkpoint_reliably(
        ecef_points.withColumn("_cube", _cell_id(cell_size))
    )
    clustered_df = with_components(
        ecef_points,
        "_cube",
        _find_connected_cells(
            ecef_points.select("_cube", "_point"), max_chord, cell_size
        ),
    )
    return clustered_df.select(*points.columns, col("component").alias("cluster"))


def _find_connected_cells(
    points: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) where some point in ``a`` is within ``max_chord`` of a point in ``b``."""
    pairs = _find_candidate_cell_pairs(points, max_chord, cell_size)
    edge_dfs = []
    while True:
        is_linked = geodesy.chord_distance("a_witness", "b_witness") <= max_chord
        nearby_pairs = pairs.filter(geodesy.boxes_within_distance("a", "b", max_chord))
        checked_pairs = checkpoint_reliably(
            nearby_pairs.select(
                "a", "b", "a_piece", "b_piece", is_linked.alias("linked")
            )
        )
        edge_dfs.append(checked_pairs.filter("linked").select("a", "b"))
        unresolved_pairs = checked_pairs.filter(~col("linked")).join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if cell_size < _MIN_CELL_SIDE_METRES or unresolved_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)

        unresolved_cells = unresolved_pairs.select(
            explode(array("a_piece", "b_piece")).alias("whole")
        )
        unresolved_points = join_skewed(
            points.withColumn("whole", _cell_id(cell_size)),
            unresolved_cells,
            "whole",
            "left_semi",
        )
        cell_size /= _SUBDIVISIONS_PER_SIDE
        pairs = unresolved_pairs.selectExpr(
            "a", "b", "a_piece AS a_whole", "b_piece AS b_whole"
        )
        for prefix, subcells in zip(
            "ab", _build_subcells(unresolved_points, cell_size)
        ):
            pairs = pairs.join(subcells, f"{prefix}_whole")


def _find_candidate_cell_pairs(
    points: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Pair each cell with the cells of every block within ``max_chord`` of it. A block has a fixed number of cells."""
    left_cells, right_cells = _build_subcells(
        points.withColumnRenamed("_cube", "whole"), cell_size
    )
    block_size = cell_size * _CELLS_PER_BLOCK_SIDE
    for axis in "xyz":
        low = col(f"a_low_{axis}") - max_chord
        high = col(f"a_high_{axis}") + max_chord
        left_cells = left_cells.withColumn(
            axis, explode(sequence(floor(low / block_size), floor(high / block_size)))
        )
        right_cells = right_cells.withColumn(
            axis, floor(col(f"b_low_{axis}") / block_size)
        )
    pairs = left_cells.join(right_cells, ["x", "y", "z"]).withColumnsRenamed(
        {"a_whole": "a", "b_whole": "b"}
    )
    return pairs.filter(col("a") < col("b"))


def _build_subcells(points: DataFrame, cell_size: float) -> list[DataFrame]:
    """Return the non-empty subcells of each parent cell (``whole``), with a bounding box and a representative point.

    Two copies are returned, with columns prefixed ``a_`` and ``b_`` for the two sides of a pair.
    """
    point_boxes = points.select(
        "whole",
        _cell_id(cell_size).alias("piece"),
        "_point",
        *geodesy.point_bounding_box("_point", "box"),
    )
    subcells = point_boxes.groupBy("whole", "piece").agg(
        F.min("_point"), *geodesy.bounding_box("box")
    )
    return [
        subcells.toDF(
            f"{prefix}_whole",
            f"{prefix}_piece",
            f"{prefix}_witness",
            *geodesy.box_column_names(prefix),
        )
        for prefix in "ab"
    ]


def _cell_id(cell_size: float) -> Column:
    return concat_ws(",", *(floor(col(f"_point.{axis}") / cell_size) for axis in "xyz"))
