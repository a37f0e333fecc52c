"""User segmentation and dish recommendations based on order history."""

import math
from datetime import date, datetime, time

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    when,
)

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.operators.constraints import all_not_null
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.plans.delivery.preferences import DISH_FLAGS, with_dish_flags
from tillworks.session import checkpoint_reliably, get_shuffle_partitions

_SEED = 7
_MIN_USERS_PER_TASK = 2000
# Dishes are hashed into this many features, so the model size is independent of the catalogue size.
_NUM_DISH_FEATURES = 2**13


def compute_taste_shares(
    orders: DataFrame, items: DataFrame, dishes: DataFrame
) -> DataFrame:
    """Return the fraction (0 to 1) of each user's portions that have each dish flag."""
    flag_totals = (
        F.sum(when(col(flag) == 1, col("quantity")).otherwise(0)).alias(flag)
        for flag in DISH_FLAGS
    )
    order_lines = with_dish_flags(items, dishes).filter(col("quantity") > 0)
    order_totals = order_lines.groupBy("order_id").agg(
        F.sum("quantity").alias("portions"), *flag_totals
    )
    orders_by_user = join_salted(
        orders.filter(all_not_null("user_id")), order_totals, "order_id"
    ).groupBy("user_id")
    return orders_by_user.agg(
        *((F.sum(flag) / F.sum("portions")).alias(flag) for flag in DISH_FLAGS)
    )


def assign_taste_segments(shares: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster users with k-means on their three taste shares and add the zero-based cluster ID as ``segment``."""
    user_features = VectorAssembler(
        inputCols=list(DISH_FLAGS), outputCol="features"
    ).transform(checkpoint_reliably(shares))
    return _fit_predict_kmeans(
        user_features,
        KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=1e-3),
    ).drop("features")


def collect_purchased_dishes(
    orders: DataFrame, items: DataFrame, dishes: DataFrame, cutoff_date: date
) -> DataFrame:
    """Collect the distinct catalogue dishes each user bought before ``cutoff_date`` into the array ``tried``.

    The array's length is bounded by the catalogue size.
    """
    prior_orders = orders.filter(
        all_not_null("user_id")
        & (
            col("order_dt")
            < timestamp_ntz_literal(datetime.combine(cutoff_date, time.min))
        )
    )
    valid_items = join_skewed(
        items.filter(col("count") > 0), _select_dish_ids(dishes), "item", "left_semi"
    )
    order_users = prior_orders.select("order_id", "user_id").distinct()
    order_lines = join_skewed(
        order_users, valid_items.select("order_id", "item").distinct(), "order_id"
    )
    return order_lines.groupBy("user_id").agg(collect_set("item").alias("tried"))


def recommend_dishes(
    user_dishes: DataFrame, dishes: DataFrame, top_n: int = 5, num_clusters: int = 12
) -> DataFrame:
    """Return each user's ``top_n`` unpurchased dishes, ranked by popularity among similar users.

    Users are assigned to ``cuisine`` clusters by the dishes they have purchased. The catalogue is ranked once per
    cluster, and each user is joined only to the top ranks they have not purchased, which avoids scoring every
    user-dish pair.
    """
    clustered_users = checkpoint_reliably(
        _assign_cuisine_clusters(checkpoint_reliably(user_dishes), num_clusters)
    )
    purchases = clustered_users.select(
        "user_id", "cuisine", explode("tried").alias("item")
    )
    rankings = checkpoint_reliably(_rank_dishes(purchases, dishes, num_clusters))

    purchased_ranks = join_skewed(purchases, rankings, ["cuisine", "item"]).groupBy(
        "user_id", "cuisine"
    )
    purchased_ranks = purchased_ranks.agg(collect_list("rank").alias("ranks"))
    top_unpurchased_ranks = F.slice(
        array_except(sequence(lit(1), size("ranks") + top_n), "ranks"), 1, top_n
    )
    candidates = purchased_ranks.select(
        "user_id", "cuisine", posexplode(top_unpurchased_ranks).alias("index", "rank")
    )
    recommendations = join_skewed(candidates, rankings, ["cuisine", "rank"])
    return recommendations.select("user_id", (col("index") + 1).alias("place"), "item")


def _assign_cuisine_clusters(user_dishes: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster users by cosine distance between their dish vectors, using IDF to down-weight popular dishes."""
    if user_dishes.isEmpty():
        return user_dishes.withColumn("cuisine", lit(0))
    hashed_features = HashingTF(
        inputCol="tried",
        outputCol="hashed",
        numFeatures=_NUM_DISH_FEATURES,
        binary=True,
    ).transform(user_dishes)
    idf_weights = IDF(inputCol="hashed", outputCol="features").fit(hashed_features).idf
    # Keep a small weight on dishes that every user bought (IDF 0): cosine distance is undefined for zero vectors.
    weighted_features = ElementwiseProduct(
        scalingVec=idf_weights + 0.01, inputCol="hashed", outputCol="features"
    ).transform(hashed_features)
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cuisine",
        distanceMeasure="cosine",
        initMode="random",
        maxIter=10,
    )
    return _fit_predict_kmeans(weighted_features, kmeans).select(
        *user_dishes.columns, "cuisine"
    )


def _fit_predict_kmeans(user_features: DataFrame, kmeans: KMeans) -> DataFrame:
    """Fit and apply k-means deterministically, so reruns produce the same cluster assignments.

    The initial centroids depend on partitioning and row order, so the input is repartitioned and sorted to make both
    independent of upstream stages.
    """
    num_partitions = min(
        math.ceil(user_features.count() / _MIN_USERS_PER_TASK),
        get_shuffle_partitions(user_features.sparkSession),
    )
    if num_partitions == 0:
        return user_features.withColumn(kmeans.getPredictionCol(), lit(0))
    model = kmeans.setSeed(_SEED).fit(
        user_features.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
    )
    return model.transform(user_features)


def _rank_dishes(
    purchases: DataFrame, dishes: DataFrame, num_clusters: int
) -> DataFrame:
    """Return the ``rank`` of every dish in every cluster, by buyer count in the cluster, then overall buyer count."""
    dish_cluster_pairs = _select_dish_ids(dishes).select(
        "item", explode(lit(list(range(num_clusters)))).alias("cuisine")
    )
    buyer_counts = purchases.unionByName(
        dish_cluster_pairs, allowMissingColumns=True
    ).groupBy("cuisine", "item")
    buyer_counts = buyer_counts.agg(count("user_id").alias("buyers"))
    buyer_counts = buyer_counts.withColumn(
        "all_buyers", F.sum("buyers").over(Window.partitionBy("item"))
    )
    rank_window = Window.partitionBy("cuisine").orderBy(
        desc("buyers"), desc("all_buyers"), "item"
    )
    return buyer_counts.select(
        "cuisine", "item", row_number().over(rank_window).alias("rank")
    )


def _select_dish_ids(dishes: DataFrame) -> DataFrame:
    return dishes.select(col("object_id").alias("item"))
