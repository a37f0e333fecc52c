"""Identity resolution for clients that can be conflated: the load joins on phone, while the reports group by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.operators.components import with_components
from tillworks.operators.joins import join_skewed
from tillworks.session import checkpoint_reliably


def resolve_client_identities(raw_df: DataFrame) -> DataFrame:
    """Group distinct (person, phone) pairs into connected components linked by shared names or phones.

    Each pair gets its component's minimum phone as ``group_phone`` and its pair count as ``group_size``.
    The graph's nodes are phones. Each phone has an edge to the minimum phone with the same name, so the edge count
    stays linear rather than quadratic, even when a placeholder name is shared by a million phones.
    """
    pairs_df = checkpoint_reliably(
        raw_df.select("person", "phone")
        .filter((col("person") != "") & (col("phone") != ""))
        .distinct()
    )
    name_stats_df = pairs_df.groupBy("person").agg(
        F.min("phone").alias("anchor"), count("*").alias("phones")
    )
    edges_df = join_skewed(
        pairs_df, name_stats_df.filter(col("phones") > 1), "person"
    ).select("phone", "anchor")
    labeled_df = with_components(pairs_df, "phone", edges_df)
    components_df = labeled_df.groupBy("component").agg(
        F.min("phone").alias("group_phone"), count("*").alias("group_size")
    )
    return join_skewed(labeled_df, components_df, "component").select(
        "person", "phone", "group_phone", "group_size"
    )
