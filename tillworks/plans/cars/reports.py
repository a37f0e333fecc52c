"""Car shop reports.

The sales reports take weighted rows, each representing ``copies`` fact rows. These come either from the stored fact
table (:func:`read_stored_sales`) or from staged purchases without running a load (:func:`derive_weighted_sales`).
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    month,
    repeat,
    sort_array,
    struct,
    transform,
)

from tillworks.functions.numeric import percentage, ratio
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.operators.ranking import max_by_with_tiebreak
from tillworks.plans.cars.model import (
    build_cars,
    build_clients,
    join_sales_to_clients,
    join_dimensions,
)


def read_stored_sales(
    tables: Mapping[str, DataFrame], with_clients: bool = False
) -> DataFrame:
    """Return the stored facts with each car's brand, model and country, and optionally the client's name."""
    sales_df = join_sales_to_clients(tables) if with_clients else tables["sales"]
    return join_dimensions(sales_df, tables, "cars", "brands", "countries").withColumn(
        "copies", lit(1)
    )


def derive_weighted_sales(
    purchases_df: DataFrame, with_clients: bool = False
) -> DataFrame:
    """Derive the facts a load would produce, recording join fan-out in ``copies`` instead of duplicating rows."""
    sales_df = purchases_df.drop("first_name", "last_name", "person")
    clients_df = build_clients(purchases_df)
    if with_clients:
        sales_df = join_salted(sales_df, clients_df, "phone").withColumn(
            "clients", lit(1)
        )
    else:
        shared_phones_df = (
            clients_df.groupBy("phone")
            .agg(count("*").alias("clients"))
            .filter(col("clients") > 1)
        )
        sales_df = join_salted(sales_df, shared_phones_df, "phone", "left").fillna(
            1, "clients"
        )
    # Join the models second: by then runtime statistics show they are small, so Spark does not reshuffle the sales.
    car_counts_df = (
        build_cars(purchases_df).groupBy("brand", "model").agg(count("*").alias("cars"))
    )
    sales_df = join_skewed(sales_df, car_counts_df, ["brand", "model"])
    return sales_df.withColumn("copies", col("clients") * col("cars")).drop(
        "clients", "cars"
    )


def count_null_consumption(raw_df: DataFrame) -> DataFrame:
    """Return the count and percentage of raw sales with null consumption. Despite its name, column one is the count."""
    null_count = count_if(isnull("gasoline_consumption"))
    return raw_df.agg(
        null_count.alias("nulls_percentage_gasoline_consumption"),
        percentage(null_count, count("*")).alias("null_percent"),
    )


def avg_price_by_brand_year(
    sales_df: DataFrame, start_year: int = 2015, end_year: int = 2022
) -> DataFrame:
    """Return the mean list price by brand and year, omitting years in which the brand had no sales."""
    by_brand_year = _filter_year_range(sales_df, start_year, end_year).groupBy(
        col("brand").alias("brand_name"), F.year("sale_date").alias("year")
    )
    return by_brand_year.agg(_mean_price()).orderBy("brand_name", "year")


def monthly_avg_price(sales_df: DataFrame, year: int = 2022) -> DataFrame:
    """Return the mean list price for all twelve months of ``year``, with 0.00 for months without sales."""
    monthly_avg_df = (
        _filter_year_range(sales_df, year, year)
        .groupBy(month("sale_date").alias("month"))
        .agg(_mean_price())
    )
    months_df = sales_df.sparkSession.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("month")
    )
    price_avg = coalesce("price_avg", lit(0).cast("decimal(9,2)")).alias("price_avg")
    return (
        months_df.join(monthly_avg_df, "month", "left")
        .select("month", lit(year).alias("year"), price_avg)
        .orderBy("month")
    )


def cars_per_client(sales_df: DataFrame) -> DataFrame:
    """Return a sorted list of every purchase's model and brand per full name. Clients with the same name are merged.

    Duplicate entries are pre-aggregated into counts and only expanded in the final string, so even a fleet buyer's
    group has at most one row per model in the catalogue.
    """
    person = concat("first_name", lit(" "), "last_name").alias("person")
    entry = concat_ws(", ", "model", "brand").alias("entry")
    entry_counts_df = sales_df.groupBy(person, entry).agg(
        F.sum("copies").cast("int").alias("times")
    )
    expanded_entries = transform(
        sort_array(collect_list(struct("entry", "times"))),
        lambda x: concat(x.entry, repeat(concat(lit(", "), x.entry), x.times - 1)),
    )
    return (
        entry_counts_df.groupBy("person")
        .agg(array_join(expanded_entries, ", ").alias("cars"))
        .orderBy("person")
    )


def price_range_by_country(sales_df: DataFrame) -> DataFrame:
    """Return the max and min list price by country, attributing all of a brand's sales to its most frequent origin."""
    min_max_aggs = F.max("price_max").alias("price_max"), F.min("price_min").alias(
        "price_min"
    )
    prices_df = sales_df.dropna(subset="country").withColumns(
        {"price_max": sales_df.car_price, "price_min": sales_df.car_price}
    )
    origin_stats_df = prices_df.groupBy("brand", "country").agg(
        count("*").alias("sales"), *min_max_aggs
    )
    brand_stats_df = origin_stats_df.groupBy("brand").agg(
        max_by_with_tiebreak("country", "sales"), *min_max_aggs
    )
    return brand_stats_df.groupBy(col("country").alias("brand_origin")).agg(
        *min_max_aggs
    )


def count_clients_with_phone_prefix(
    clients_df: DataFrame, prefix: str = "+1"
) -> DataFrame:
    """Count the distinct phone numbers that start with ``prefix``. Numbers are not normalised."""
    matching_df = clients_df.filter(col("phone").startswith(prefix))
    return matching_df.agg(count_distinct("phone").alias("persons_from_usa_count"))


def _filter_year_range(
    sales_df: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Filter to an inclusive year range. A date predicate is pushed down to Parquet, unlike one on ``year()``."""
    return sales_df.filter(
        col("sale_date").between(date(start_year, 1, 1), date(end_year, 12, 31))
    )


def _mean_price() -> Column:
    return ratio(F.sum(col("car_price") * col("copies")), F.sum("copies")).alias(
        "price_avg"
    )
