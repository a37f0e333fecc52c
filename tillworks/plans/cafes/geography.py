"""Geospatial analyses of restaurants: district lookup, nearest competitors and proximity clusters.

A site is a distinct (name, type, location). It maps to multiple restaurants if its name has multiple menus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, desc

from tillworks.operators.constraints import all_not_null
from tillworks.operators.containment import join_points_in_polygons
from tillworks.operators.joins import join_skewed
from tillworks.operators.nearest import find_closest_pair, find_nearest_neighbours
from tillworks.operators.proximity import with_proximity_clusters
from tillworks.plans.cafes.model import SITE_COLUMNS
from tillworks.session import checkpoint_reliably


def find_closest_restaurant_pair(restaurants: DataFrame) -> DataFrame:
    """Return the closest pair of restaurants with the same type and different names, with no distance limit."""
    return find_closest_pair(restaurants, "type", "name").toDF(
        "name1", "name2", "type", "distance"
    )


def find_nearest_competitors(restaurants: DataFrame) -> DataFrame:
    """For each site with coordinates, find the nearest same-type site with another name and its distance in metres."""
    competitors = find_nearest_neighbours(
        checkpoint_reliably(_sites_with_coordinates(restaurants)), "type", "name"
    )
    return competitors.withColumnRenamed("neighbour", "rival_name")


def cluster_restaurants(
    restaurants: DataFrame, max_distance_metres: float = 100
) -> DataFrame:
    """Cluster the sites with coordinates by proximity, adding each cluster's minimum name and size to its sites."""
    sites = with_proximity_clusters(
        _sites_with_coordinates(restaurants), max_distance_metres
    )
    clusters = sites.groupBy("cluster").agg(
        F.min("name").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return join_skewed(sites, clusters, "cluster").drop("cluster")


def with_districts(restaurants: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each restaurant's key and site columns, with one row per distinct name of a containing district."""
    return _join_districts(
        restaurants.select("restaurant_uuid", *SITE_COLUMNS), districts
    ).distinct()


def map_sites_to_districts(restaurants: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per site and distinct name of a containing district. Unmatched sites get a null district."""
    sites = checkpoint_reliably(restaurants.select(*SITE_COLUMNS).distinct())
    join_keys = ["longitude", "latitude"]
    site_districts = join_skewed(
        sites,
        _join_districts(sites.select(join_keys), districts).distinct(),
        join_keys,
        "left",
    )
    return site_districts.select(*SITE_COLUMNS, "district_name")


def district_extremes(restaurants: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the districts with the most and fewest restaurants, including ties. Empty districts are excluded."""
    matches = _join_districts(restaurants.select("longitude", "latitude"), districts)
    counts = checkpoint_reliably(
        matches.groupBy("district_name").agg(count("*").alias("restaurant_count"))
    )
    min_max_counts = counts.agg(
        array(F.min("restaurant_count"), F.max("restaurant_count"))
    ).scalar()
    extremes = counts.filter(array_contains(min_max_counts, col("restaurant_count")))
    return extremes.orderBy(desc("restaurant_count"), "district_name")


def _join_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    return join_points_in_polygons(
        points, districts.select("district_name", "district_geom"), "district_geom"
    )


def _sites_with_coordinates(restaurants: DataFrame) -> DataFrame:
    return (
        restaurants.filter(all_not_null("longitude", "latitude"))
        .select(*SITE_COLUMNS)
        .distinct()
    )
