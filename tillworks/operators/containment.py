"""Point-in-polygon join, implemented as an equi-join on map tiles.

Each polygon is split into a few dozen square tiles sized to its extent, and each tile keeps only the edges that an
eastward ray from inside it can intersect. Each point is joined to its tile at every size and tested by ray casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
)

from tillworks.operators.joins import join_skewed

_TILES_PER_SIDE = 8
# About a tenth of a metre.
_MIN_TILE_DEGREES = 2.0**-20


def join_points_in_polygons(
    points: DataFrame, polygons: DataFrame, geometry_col: str
) -> DataFrame:
    """Join each point to every polygon that contains it, keeping all columns of both except the geometry.

    Points need ``longitude`` and ``latitude`` columns, which are treated as planar coordinates. A geometry is an
    array of rings of ``lon`` and ``lat`` vertices, each closed back to its first vertex. Containment follows the
    even-odd rule, which handles holes and multipolygons, and excludes points on a boundary. A geometry that is
    null, or has a null or non-finite coordinate, matches no points.
    """
    prepared_polygons = _prepare_polygons(polygons, geometry_col)
    # Tile sizes are powers of two within fixed bounds, so there are fewer than thirty distinct values.
    tile_sizes = prepared_polygons.agg(collect_set("_side")).scalar()
    valid_points = points.filter(
        col("longitude").between(-180, 180) & col("latitude").between(-90, 90)
    )
    tiled_points = valid_points.withColumn("_side", explode(tile_sizes)).withColumns(
        {"_row": _tile_index(col("latitude")), "_column": _tile_index(col("longitude"))}
    )
    candidates = join_skewed(
        tiled_points,
        _explode_to_tiles(prepared_polygons, geometry_col),
        ["_side", "_row", "_column"],
    )
    is_inside = ~exists("_edges", _is_on_edge) & (
        size(F.filter("_edges", _ray_crosses_edge)) % 2 == 1
    )
    return candidates.filter(is_inside).select(
        *points.columns, *polygons.drop(geometry_col).columns
    )


def _prepare_polygons(polygons: DataFrame, geometry_col: str) -> DataFrame:
    """Drop invalid polygons and add latitude bounds and a tile size to the rest."""

    def is_finite(vertex: Column) -> Column:
        return coalesce(
            F.abs(vertex["lon"]) + F.abs(vertex["lat"]) < float("inf"), lit(False)
        )

    vertices = flatten(geometry_col)
    west, east = _clamped_bounds(vertices["lon"], 180)
    south, north = _clamped_bounds(vertices["lat"], 90)
    tile_size = greatest(
        greatest(east - west, north - south) / _TILES_PER_SIDE, lit(_MIN_TILE_DEGREES)
    )
    valid_polygons = polygons.filter(forall(vertices, is_finite))
    return valid_polygons.withColumns(
        {"_south": south, "_north": north, "_side": F.pow(2.0, ceil(log2(tile_size)))}
    )


def _explode_to_tiles(polygons: DataFrame, geometry_col: str) -> DataFrame:
    def build_ring_edges(ring: Column) -> Column:
        def build_edge(vertex: Column, index: Column) -> Column:
            next_vertex = ring[(index + 1) % size(ring)]
            endpoints = {
                "x1": vertex["lon"],
                "y1": vertex["lat"],
                "x2": next_vertex["lon"],
                "y2": next_vertex["lat"],
            }
            return struct(*(value.alias(name) for name, value in endpoints.items()))

        return transform(ring, build_edge)

    def intersects_tile_row(edge: Column) -> Column:
        bottom = col("_row") * col("_side")
        return (greatest(edge.y1, edge.y2) >= bottom) & (
            least(edge.y1, edge.y2) < bottom + col("_side")
        )

    def is_not_west_of_tile(edge: Column) -> Column:
        return greatest(edge.x1, edge.x2) >= col("_column") * col("_side")

    west, east = _clamped_bounds(concat("_edges.x1", "_edges.x2"), 180)
    return (
        polygons.withColumn(
            "_edges", flatten(transform(geometry_col, build_ring_edges))
        )
        .withColumn(
            "_row",
            explode(sequence(_tile_index(col("_south")), _tile_index(col("_north")))),
        )
        .withColumn("_edges", F.filter("_edges", intersects_tile_row))
        .withColumn("_column", explode(sequence(_tile_index(west), _tile_index(east))))
        .withColumn("_edges", F.filter("_edges", is_not_west_of_tile))
        .drop(geometry_col, "_south", "_north")
    )


def _clamped_bounds(degrees: Column, limit: int) -> tuple[Column, Column]:
    """Return the minimum and maximum of an array of coordinates, clamped to ``[-limit, limit]``."""
    low, high = (
        greatest(least(func(degrees), lit(limit)), lit(-limit))
        for func in (array_min, array_max)
    )
    return low, high


def _tile_index(degrees: Column) -> Column:
    return floor(degrees / col("_side"))


def _cross_product(edge: Column) -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if right, zero if collinear."""
    return (edge.x2 - edge.x1) * (col("latitude") - edge.y1) - (edge.y2 - edge.y1) * (
        col("longitude") - edge.x1
    )


def _is_on_edge(edge: Column) -> Column:
    return (
        col("latitude").between(least(edge.y1, edge.y2), greatest(edge.y1, edge.y2))
        & col("longitude").between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2))
        & (_cross_product(edge) == 0)
    )


def _ray_crosses_edge(edge: Column) -> Column:
    """Check whether the eastward ray from the point crosses the edge.

    An edge includes only its lower endpoint, so a crossing at a shared vertex is counted once.
    """
    ends_above = edge.y2 > col("latitude")
    return ((edge.y1 > col("latitude")) != ends_above) & (
        (_cross_product(edge) > 0) == ends_above
    )
