"""The shop's dimensional model: a sales fact table with client, country, brand, colour and car dimensions.

The ``build_*`` dimension functions deduplicate members by natural key. Surrogate keys are assigned when the
members are merged into a store.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, row_number, struct

from tillworks.functions.numeric import integer_divide
from tillworks.operators.constraints import ForeignKey, UniqueKey
from tillworks.operators.joins import join_salted, join_skewed
from tillworks.operators.ranking import max_by_with_tiebreak
from tillworks.plans.cars.staging import name_parts
from tillworks.session import checkpoint_reliably, get_shuffle_partitions

UNIQUE_KEYS = (
    UniqueKey("clients", ("client_id",), primary=True),
    UniqueKey("countries", ("country_id",), primary=True),
    UniqueKey("countries", ("country",)),
    UniqueKey("brands", ("brand_id",), primary=True),
    UniqueKey("brands", ("brand",)),
    UniqueKey("colors", ("color_id",), primary=True),
    UniqueKey("colors", ("color",)),
    UniqueKey("cars", ("car_id",), primary=True),
    UniqueKey("sales", ("sale_id",), primary=True),
)

FOREIGN_KEYS = (
    ForeignKey("brands", "country_id", "countries", "country_id", on_delete="set null"),
    ForeignKey("cars", "brand_id", "brands", "brand_id", on_delete="set null"),
    ForeignKey("sales", "client_id", "clients", "client_id"),
    ForeignKey("sales", "car_id", "cars", "car_id"),
    ForeignKey("sales", "color_id", "colors", "color_id"),
)

CLIENT_NATURAL_KEY = ("phone", "person")
CAR_NATURAL_KEY = ("brand", "model", "gasoline_consumption")
SALE_KEYS = ("client_id", "car_id", "color_id")
SALE_MEASURES = ("sale_date", "car_price", "discount", "discounted_price")

_PHONE_DATE_KEY = ["sale_date", "phone"]


def to_purchases(staged_df: DataFrame) -> DataFrame:
    """Rename the staged sales columns to match the shop's tables."""
    column_mapping = {
        "car_brand": "brand",
        "car_model": "model",
        "car_color": "color",
        "brand_origin": "country",
    }
    return staged_df.withColumnsRenamed({**column_mapping, "price": "car_price"})


def build_clients(purchases_df: DataFrame) -> DataFrame:
    """Deduplicate clients on raw person and phone. Names are split afterwards, so rows can look like duplicates."""
    return purchases_df.select(*CLIENT_NATURAL_KEY).distinct().withColumns(name_parts())


def count_variants(purchases_df: DataFrame) -> DataFrame:
    """Count ``purchases`` per car, colour and origin. All four small dimensions derive from this single pass."""
    grouped = purchases_df.groupBy(*CAR_NATURAL_KEY, "color", "country")
    return grouped.agg(count("*").alias("purchases"))


def build_countries(variants_df: DataFrame) -> DataFrame:
    """Return the distinct countries of origin, including those not assigned to any brand."""
    return variants_df.select("country").distinct()


def build_colors(variants_df: DataFrame) -> DataFrame:
    return variants_df.select("color").distinct()


def build_cars(variants_df: DataFrame) -> DataFrame:
    """Return one car per brand, model and consumption. A null consumption counts as a distinct value."""
    return variants_df.select(*CAR_NATURAL_KEY).distinct()


def build_brands(variants_df: DataFrame) -> DataFrame:
    """Return each brand with its most frequent country (ties broken alphabetically) and its number of ``origins``."""
    by_brand = origin_votes(variants_df).groupBy("brand")
    return by_brand.agg(
        max_by_with_tiebreak("country", "purchases"), count("*").alias("origins")
    )


def origin_votes(variants_df: DataFrame) -> DataFrame:
    """Sum ``purchases`` per ``brand`` and ``country``. The input may include totals from earlier batches."""
    return variants_df.groupBy("brand", "country").agg(
        F.sum("purchases").alias("purchases")
    )


def origin_conflicts(origin_counts_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Return the counts for brands with multiple origins, with each brand's assigned country as ``chosen_country``."""
    conflicts_df = origin_counts_df.groupBy("brand").count().filter(col("count") > 1)
    chosen_df = brands_df.selectExpr("brand", "country AS chosen_country").join(
        conflicts_df, "brand", "left_semi"
    )
    return origin_counts_df.join(chosen_df, "brand")


def build_sales_fact(
    purchases_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each purchase's natural keys with surrogate keys.

    Clients are joined on phone only, and cars on brand and model only, so the joins can fan out: a phone with two
    clients, or a model with two consumption values, duplicates the sale.
    """
    facts_df = join_salted(
        purchases_df, tables["clients"].select("phone", "client_id"), "phone"
    )
    facts_df = join_skewed(facts_df, tables["brands"], "brand")
    facts_df = join_skewed(
        facts_df, tables["cars"].drop("gasoline_consumption"), ["brand_id", "model"]
    )
    facts_df = join_skewed(facts_df, tables["colors"], "color")
    return facts_df.select(*SALE_KEYS, *SALE_MEASURES)


def join_sales_to_clients(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the stored sales to clients, the only dimension that grows with the fact table."""
    return join_salted(tables["sales"], tables["clients"], "client_id")


def join_dimensions(
    df: DataFrame, tables: Mapping[str, DataFrame], *dimensions: str
) -> DataFrame:
    """Left join the named dimensions in order. A null foreign key yields null dimension columns.

    Each stored table is joined directly rather than pre-joined to the others. This lets Spark estimate its size
    from its files and broadcast the small ones without shuffling ``df``.
    """
    join_keys = {
        foreign_key.parent: foreign_key.parent_column for foreign_key in FOREIGN_KEYS
    }
    for dimension in dimensions:
        df = join_skewed(df, tables[dimension], join_keys[dimension], "left")
    return df


def catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every car with its brand and the brand's country, which are null if they have been deleted."""
    cars_df = join_dimensions(tables["cars"], tables, "brands", "countries")
    return cars_df.select(
        "car_id", "brand_id", "country_id", *CAR_NATURAL_KEY, "country"
    )


def build_sale_details(tables: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Join the fact table to its dimensions. Any fact columns in ``extra_cols`` come first in the output."""
    details_df = join_dimensions(
        join_sales_to_clients(tables), tables, "cars", "brands", "colors"
    )
    dimension_cols = ("first_name", "last_name", "phone", *CAR_NATURAL_KEY, "color")
    return details_df.select(
        *extra_cols, "sale_id", *SALE_KEYS, *dimension_cols, *SALE_MEASURES
    )


def resolve_sale_skus(
    staged_df: DataFrame,
    tables: Mapping[str, DataFrame],
    stock_df: DataFrame,
    tile_side: int = 256,
) -> DataFrame:
    """Join each staged sale to its SKUs and to the stored sales with the same phone and date, ordered by date.

    ``stock_df`` has ``sku_id``, ``car_id``, ``color_id`` and ``price``. The car is not part of the sales join key,
    so a client's k purchases on one day fan out to k*k rows. Both sides are therefore chunked into arrays of up to
    ``tile_side`` rows, and the chunk pairs are repartitioned and sorted. They are exploded last, with no further
    shuffle.
    """
    skus_df = join_dimensions(stock_df, tables, "cars", "brands", "colors")
    skus_df = skus_df.select(
        "sku_id", "brand", "model", "color", col("price").alias("car_price")
    )
    sales_df = join_sales_to_clients(tables).select("sale_id", "phone", "sale_date")
    matched_df = join_skewed(
        to_purchases(staged_df), skus_df, ["brand", "model", "color", "car_price"]
    )
    matched_df = matched_df.withColumnRenamed("id", "raw_id").select(
        "sku_id", "raw_id", "phone", *SALE_MEASURES
    )
    chunk_pairs_df = checkpoint_reliably(
        _collect_in_chunks(matched_df, "staged", tile_side).join(
            _collect_in_chunks(sales_df, "sales", tile_side), _PHONE_DATE_KEY
        )
    )
    repartitioned_df = chunk_pairs_df.repartitionByRange(
        get_shuffle_partitions(staged_df.sparkSession),
        *_PHONE_DATE_KEY,
        "staged_list",
        "sales_list",
    )
    exploded_df = repartitioned_df.sortWithinPartitions("sale_date").select(
        "sale_date", "sales", inline("staged")
    )
    return exploded_df.select("*", inline("sales")).select(
        "sku_id", "sale_id", "raw_id", *SALE_MEASURES
    )


def _collect_in_chunks(df: DataFrame, array_col: str, chunk_size: int) -> DataFrame:
    """Collect the non-key columns per phone and date into ``array_col`` chunks, indexed by ``<array_col>_list``."""
    value_cols = df.drop(*_PHONE_DATE_KEY).columns
    row_num = row_number().over(Window.partitionBy(_PHONE_DATE_KEY).orderBy(value_cols))
    chunked_df = df.withColumn(
        f"{array_col}_list", integer_divide(row_num - 1, chunk_size)
    )
    return chunked_df.groupBy(*_PHONE_DATE_KEY, f"{array_col}_list").agg(
        collect_list(struct(value_cols)).alias(array_col)
    )
