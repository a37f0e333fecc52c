"""Car shop queries over a directory of input tables. Queries that run a job write to a new scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, isnull

from tillworks.operators.keys import assign_serial_keys
from tillworks.plans.cars import jobs, model, reports
from tillworks.plans.cars.identity import resolve_client_identities
from tillworks.plans.cars.pricing import predict_list_prices
from tillworks.plans.cars.staging import split_raw_sales
from tillworks.session import checkpoint_reliably, scratch_folder
from tillworks.sources.csv_files import write_csv
from tillworks.sources.store import Snapshot, Store
from tillworks.sources.tables import read_table

# Sales on or after this date form the second batch of the incremental load and the price model's prediction set.
PREDICTION_START_DATE = date(2022, 1, 1)


def car_shop_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a CSV export of the sales and return the row count of each table and report."""
    tables = jobs.run_car_shop(
        spark, _export_csv(spark, data_dir), scratch_folder(spark, "car-shop")
    )
    return tables.row_counts(jobs.TABLES + jobs.REPORTS)


def car_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales after a CSV round trip, with known brand origins corrected."""
    tables = Store.scratch(spark, "car-shop").publish(
        "import", jobs.import_export, _export_csv(spark, data_dir)
    )
    return tables["raw"].drop("batch")


def car_sales_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that pass validation, with parsed fields and the derived list price."""
    return _read_staged_sales(spark, data_dir).drop("person")


def car_sales_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw sale and violated validation rule."""
    return split_raw_sales(_read_raw_sales(spark, data_dir)).rejected.select(
        "id", explode("reasons").alias("rule")
    )


def car_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client dimension with the surrogate keys that an initial load would assign."""
    keyed_clients = assign_serial_keys(
        model.build_clients(_read_purchases(spark, data_dir)),
        "client_id",
        model.CLIENT_NATURAL_KEY,
    )
    return keyed_clients.rows.select("client_id", "first_name", "last_name", "phone")


def car_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load countries, brands and cars, and return each car with its brand and country."""
    return model.catalog(_load_catalog(Store.scratch(spark, "car-shop"), data_dir))


def brand_origin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands with multiple countries of origin, with the purchase count for each country."""
    origin_counts_df = checkpoint_reliably(
        model.origin_votes(model.count_variants(_read_purchases(spark, data_dir)))
    )
    return model.origin_conflicts(
        origin_counts_df, model.build_brands(origin_counts_df)
    )


def car_shop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of the shop's tables and return the stored sales joined to their dimensions."""
    return model.build_sale_details(
        jobs.merge_export(
            Store.scratch(spark, "car-shop"), _read_raw_sales(spark, data_dir)
        )
    )


def car_shop_incremental_load(
    spark: SparkSession, data_dir: str, cutoff_date: date = PREDICTION_START_DATE
) -> DataFrame:
    """Load the sales before ``cutoff_date``, merge the rest incrementally, and return all with their ``batch``."""
    raw_df = _read_raw_sales(spark, data_dir)
    store = Store.scratch(spark, "car-shop")
    jobs.merge_export(store, raw_df.filter(col("date") < cutoff_date), batch=1)
    tables = jobs.merge_export(
        store, raw_df.filter((col("date") >= cutoff_date) | isnull("date")), batch=2
    )
    return model.build_sale_details(tables, "batch")


def car_delete_cascade(
    spark: SparkSession,
    data_dir: str,
    phone_prefix: str = "+210",
    max_consumption: int = 15,
    color: str = " brown",
) -> DataFrame:
    """Load the shop, cascade-delete matching clients, high-consumption cars and a colour; return remaining sales."""
    store = Store.scratch(spark, "car-shop")
    jobs.merge_export(store, _read_raw_sales(spark, data_dir))
    delete_conditions = {
        "clients": col("phone").startswith(phone_prefix),
        "cars": col("gasoline_consumption") > max_consumption,
        "colors": col("color") == color,
    }
    return model.build_sale_details(
        store.publish("purge", jobs.delete_dimension_rows, delete_conditions)
    )


def car_delete_set_null(
    spark: SparkSession, data_dir: str, country: str = "Germany"
) -> DataFrame:
    """Load the catalogue, delete a country and the brand with the most cars, and return all cars (none are deleted)."""
    store = Store.scratch(spark, "car-shop")
    car_counts_df = (
        model.catalog(_load_catalog(store, data_dir)).groupBy("brand").count()
    )
    top_brands = [
        row.brand for row in car_counts_df.orderBy(desc("count"), "brand").take(1)
    ]
    delete_conditions = {
        "countries": col("country") == country,
        "brands": col("brand").isin(top_brands),
    }
    tables = store.publish("purge", jobs.delete_dimension_rows, delete_conditions)
    return model.catalog(tables).select(
        "car_id", "model", "gasoline_consumption", "brand", "country"
    )


def car_null_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of raw sales with a null fuel consumption."""
    return reports.count_null_consumption(_read_raw_sales(spark, data_dir))


def car_avg_price_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean list price by brand and year, from 2015 to 2022."""
    return reports.avg_price_by_brand_year(
        reports.derive_weighted_sales(_read_purchases(spark, data_dir))
    )


def car_monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean list price for each month of 2022."""
    return reports.monthly_avg_price(
        reports.derive_weighted_sales(_read_purchases(spark, data_dir))
    )


def cars_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchased cars, grouped by client name."""
    return reports.cars_per_client(
        reports.derive_weighted_sales(
            _read_purchases(spark, data_dir), with_clients=True
        )
    )


def car_price_range_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum list price for each country of origin."""
    return reports.price_range_by_country(_read_purchases(spark, data_dir))


def car_clients_with_phone_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct client phone numbers that start with +1."""
    return reports.count_clients_with_phone_prefix(_read_purchases(spark, data_dir))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of clients connected by shared phones or names."""
    return resolve_client_identities(_read_raw_sales(spark, data_dir))


def car_price_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict list prices for the sales on or after ``cutoff_date``, training on the earlier sales."""
    return predict_list_prices(_read_staged_sales(spark, data_dir), cutoff_date)


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_sales_raw")


def _read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_raw_sales(_read_raw_sales(spark, data_dir)).accepted


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.to_purchases(_read_staged_sales(spark, data_dir))


def _load_catalog(store: Store, data_dir: str) -> Snapshot:
    return store.publish(
        "catalog",
        jobs.load_catalog,
        checkpoint_reliably(
            model.count_variants(_read_purchases(store.spark, data_dir))
        ),
    )


def _export_csv(spark: SparkSession, data_dir: str) -> str:
    export_dir = scratch_folder(spark, "car-export")
    write_csv(_read_raw_sales(spark, data_dir), export_dir)
    return export_dir
