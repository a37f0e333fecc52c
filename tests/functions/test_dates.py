from datetime import date, datetime

from pyspark.sql.functions import col

from tests.support import make_df, collect_values
from tillworks.functions.dates import (
    age_yesterday,
    date_sql_literal,
    parse_date,
    parse_utc_time,
    timestamp_ntz_literal,
)


def parsed(spark, parse_fn, texts):
    return collect_values(
        make_df(spark, "text string", [(t,) for t in texts]).select(
            parse_fn(col("text")).alias("v")
        ),
        "v",
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2021-2-3",
        " 2021-02-03",
        "2021-02-03\n",
        "2021-02-03 10:00",
        "0000-01-01",
        "2021",
        "",
        None,
    ]
    assert parsed(spark, parse_date, ["2020-02-29", *invalid]) == [
        date(2020, 2, 29)
    ] + [None] * len(invalid)


def test_parse_utc_time_ignores_session_time_zone(spark):
    invalid = [
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "2021-01-01T10:00:00",
        "2021-01-01 10:00:00.5",
        "2021-01-01",
    ]
    timestamps = parsed(spark, parse_utc_time, ["2021-09-26 02:30:00", *invalid])
    assert timestamps == [datetime(2021, 9, 26, 2, 30)] + [None] * len(invalid)


def test_timestamp_ntz_literal_preserves_wall_clock_time(spark):
    timestamp = datetime(2021, 9, 26, 2, 30, 0, 5)
    assert collect_values(
        spark.range(1).select(timestamp_ntz_literal(timestamp).alias("at")), "at"
    ) == [timestamp]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2021, 3, 1),
        date(2021, 3, 2),
        date(2020, 3, 1),
        date(2000, 1, 1),
    ]
    ages_df = spark.range(1).selectExpr(
        *(
            age_yesterday("DATE '2000-02-29'", date_sql_literal(as_of))
            for as_of in as_of_dates
        )
    )
    assert tuple(ages_df.first()) == (20, 21, 20, -1)
