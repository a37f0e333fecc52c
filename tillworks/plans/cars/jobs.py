"""Car shop jobs. Functions that take a ``draft`` transaction are steps that ``Store.publish`` commits atomically."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.operators.constraints import enforce_keys
from tillworks.operators.joins import anti_join_null_safe, join_skewed
from tillworks.plans.cars import model, reports
from tillworks.plans.cars.staging import repair_origins, split_raw_sales
from tillworks.plans.maintenance import purge
from tillworks.session import run_in_parallel, checkpoint_reliably
from tillworks.sources.csv_files import read_csv
from tillworks.sources.folders import HadoopDirectory
from tillworks.sources.store import Transaction, Snapshot, Store
from tillworks.sources.tables import SCHEMAS

TABLES = (
    "staged",
    "rejected",
    "clients",
    "countries",
    "brands",
    "colors",
    "cars",
    "sales",
)
REPORTS = (
    "car_null_consumption",
    "car_avg_price_by_brand_year",
    "car_monthly_avg_price",
    "cars_per_client",
    "car_price_range_by_country",
    "car_clients_with_phone_prefix",
)


def run_car_shop(spark: SparkSession, csv_folder: str, output_folder: str) -> Snapshot:
    """Import a CSV export, merge it into the shop's tables and overwrite the six reports.

    The job is idempotent: an export is identified by its folder and is merged only once. The import is committed
    separately from the load and reports, so a rerun resumes from the last committed step.
    """
    store = Store(spark, output_folder)
    run_name = f"import {HadoopDirectory(spark, csv_folder).uri()}"
    batch_by_run = store.snapshot().manifest.runs
    batch = batch_by_run.get(run_name, max(batch_by_run.values(), default=0) + 1)

    def load_and_report(draft: Transaction) -> None:
        pending_df = draft["raw"].filter(
            col("batch").between(draft.last_batch("load") + 1, batch)
        )
        load_sales(draft, pending_df.drop("batch"), batch)
        write_reports(draft)

    store.publish(run_name, import_export, csv_folder, batch, batch=batch)
    return store.publish("load", load_and_report, batch=batch)


def import_export(draft: Transaction, csv_folder: str, batch: int = 1) -> None:
    """Append a CSV export to the ``raw`` table, correcting known brand origins. Any malformed row fails the import."""
    export_df = read_csv(
        draft.spark,
        csv_folder,
        SCHEMAS["car_sales_raw"],
        required=("id", "auto", "price"),
    )
    draft.append("raw", repair_origins(export_df).withColumn("batch", lit(batch)))


def merge_export(store: Store, raw: DataFrame, batch: int = 1) -> Snapshot:
    """Run and commit :func:`load_sales` for one batch, unless that batch or a later one is already merged."""
    return store.publish("load", load_sales, raw, batch, batch=batch)


def load_sales(draft: Transaction, raw: DataFrame, batch: int = 1) -> None:
    """Stage raw sales and merge them into the shop's tables, creating the tables if needed.

    The load is insert-only: existing dimension rows, surrogate keys and facts never change.
    """
    validation_result = split_raw_sales(raw)
    draft.append("rejected", validation_result.rejected)
    draft.append("staged", validation_result.accepted)
    purchases_df = model.to_purchases(draft.last_written("staged"))
    variants_df = checkpoint_reliably(model.count_variants(purchases_df))
    new_clients_df, new_colors_df, _ = run_in_parallel(
        draft.spark,
        partial(
            _build_new_dimension_rows,
            draft,
            "clients",
            "client_id",
            model.build_clients(purchases_df),
            model.CLIENT_NATURAL_KEY,
        ),
        partial(
            _build_new_dimension_rows,
            draft,
            "colors",
            "color_id",
            model.build_colors(variants_df),
            ["color"],
        ),
        partial(load_catalog, draft, variants_df),
    )
    draft.append("clients", new_clients_df)
    draft.append("colors", new_colors_df)
    facts_df = model.build_sales_fact(purchases_df, draft).withColumn(
        "batch", lit(batch)
    )
    # Sort by date within each file so that date-range filters can skip most Parquet pages.
    draft.append_keyed(
        "sales",
        facts_df.sortWithinPartitions(*model.SALE_MEASURES, *model.SALE_KEYS),
        "sale_id",
    )
    draft.check(_enforce_load_constraints)


def load_catalog(draft: Transaction, variants: DataFrame) -> None:
    """Merge new countries, brands and cars into their tables, and report brands with conflicting origins."""
    combined_counts_df = (
        variants.unionByName(draft["origin_votes"], True)
        if "origin_votes" in draft
        else variants
    )
    origin_counts_df = model.origin_votes(combined_counts_df)
    draft.replace("origin_votes", origin_counts_df)
    cars_df = model.build_cars(variants)
    if "cars" in draft:
        cars_df = anti_join_null_safe(
            cars_df, model.catalog(draft), model.CAR_NATURAL_KEY
        )
    countries_df, brands_df, cars_df = run_in_parallel(
        draft.spark,
        partial(
            _build_new_dimension_rows,
            draft,
            "countries",
            "country_id",
            model.build_countries(variants),
            ["country"],
        ),
        partial(
            _build_new_dimension_rows,
            draft,
            "brands",
            "brand_id",
            model.build_brands(variants),
            ["brand"],
        ),
        partial(draft.next_keys, "cars", cars_df, "car_id", model.CAR_NATURAL_KEY),
    )
    countries_df = _append_to_table(draft, "countries", countries_df)
    brands_df = _append_to_table(
        draft,
        "brands",
        join_skewed(brands_df, countries_df, "country").select(
            "brand_id", "brand", "country_id"
        ),
    )
    draft.append(
        "cars",
        join_skewed(cars_df, brands_df, "brand").select(
            "car_id", "brand_id", "model", "gasoline_consumption"
        ),
    )
    _write_origin_conflicts(draft, origin_counts_df, brands_df, countries_df)


def write_reports(draft: Transaction) -> None:
    """Recompute the six reports from the stored tables and overwrite them."""
    sales_df = reports.read_stored_sales(draft)
    draft.replace("car_null_consumption", reports.count_null_consumption(draft["raw"]))
    draft.replace(
        "car_avg_price_by_brand_year", reports.avg_price_by_brand_year(sales_df)
    )
    draft.replace("car_monthly_avg_price", reports.monthly_avg_price(sales_df))
    draft.replace(
        "cars_per_client",
        reports.cars_per_client(reports.read_stored_sales(draft, with_clients=True)),
    )
    draft.replace(
        "car_price_range_by_country", reports.price_range_by_country(sales_df)
    )
    draft.replace(
        "car_clients_with_phone_prefix",
        reports.count_clients_with_phone_prefix(draft["clients"]),
    )


def delete_dimension_rows(draft: Transaction, conditions: Mapping[str, Column]) -> None:
    """Delete the rows that match each table's condition.

    Deleting a client, car or colour cascades to its sales. Deleting a country or brand sets the foreign key to null.
    """
    purge(draft, conditions, model.FOREIGN_KEYS)
    if conditions.keys() & {"brands", "countries"}:
        _write_origin_conflicts(
            draft, draft["origin_votes"], draft["brands"], draft["countries"]
        )


def _write_origin_conflicts(
    draft: Transaction,
    origin_counts_df: DataFrame,
    brands: DataFrame,
    countries: DataFrame,
) -> None:
    """Overwrite ``origin_conflicts``. Counts are cumulative, but a brand keeps the country from its first export."""
    draft.replace(
        "origin_conflicts",
        model.origin_conflicts(
            origin_counts_df, brands.join(countries, "country_id", "left")
        ),
    )


def _build_new_dimension_rows(
    draft: Transaction,
    table: str,
    key: str,
    members: DataFrame,
    natural_key: Sequence[str],
) -> DataFrame:
    """Return the members not yet in the dimension, with new surrogate keys assigned in natural key order."""
    new_rows_df = (
        anti_join_null_safe(members, draft[table], natural_key)
        if table in draft
        else members
    )
    return draft.next_keys(table, new_rows_df, key, natural_key)


def _append_to_table(
    draft: Transaction, table: str, new_rows_df: DataFrame
) -> DataFrame:
    """Append rows and return the full table without blocking on the write."""
    combined_df = (
        draft[table].unionByName(new_rows_df) if table in draft else new_rows_df
    )
    draft.append(table, new_rows_df)
    return combined_df


def _enforce_load_constraints(tables: Snapshot) -> None:
    """Enforce unique and foreign keys. Loads are append-only, so previously validated facts are not rescanned."""
    enforce_keys(
        ChainMap({"sales": tables.last_written("sales")}, tables),
        model.UNIQUE_KEYS + model.FOREIGN_KEYS,
    )
