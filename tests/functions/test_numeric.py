import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from tests.support import collect_multiset, make_df, collect_values
from tillworks.functions.numeric import (
    mean_ceiling,
    percentage,
    integer_divide,
    ratio,
    to_fixed_point,
)


def round_half_away_from_zero(value: Fraction) -> Decimal:
    return (
        Decimal(math.floor(abs(value) * 100 + Fraction(1, 2))).copy_sign(
            Decimal(value.numerator)
        )
        / 100
    )


def test_ratio_matches_exact_fraction_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-99999, 99999)) / 100, rng.choice([-8, -2, 2, 3, 8, 40]))
        for _ in range(500)
    ]
    # Ratios just below the rounding midpoint, which double rounding would incorrectly round up.
    pairs += [(Decimal("100.00"), 20001), (Decimal("4999999999.99"), 10**12)]
    df = make_df(spark, "top decimal(19,2), bottom long", pairs)
    result_df = df.select(ratio(col("top"), col("bottom")).alias("r"))
    assert collect_values(result_df, "r") == [
        round_half_away_from_zero(Fraction(numerator) / denominator)
        for numerator, denominator in pairs
    ]


def test_percentage_is_null_for_zero_denominator(spark):
    df = make_df(
        spark, "part long, whole long", [(1, 3), (1, 0), (None, 2), (2**62, 2**62)]
    )
    result_df = df.select(percentage(col("part"), col("whole")).alias("share"))
    assert collect_values(result_df, "share") == [Decimal("33.33"), None, None, 100]


def test_integer_divide_truncates_toward_zero(spark):
    assert collect_values(
        make_df(spark, "n int", [(7,), (-7,)]).select(
            integer_divide(col("n"), 2).alias("q")
        ),
        "q",
    ) == [3, -3]


def test_to_fixed_point_floors_shortest_decimal_representation(spark):
    rng = random.Random(2)
    boundaries = [
        rng.randint(-(10**exponent), 10**exponent) / 20_000
        for exponent in range(1, 13)
        for _ in range(60)
    ]
    values = [
        math.nextafter(boundary, toward)
        for boundary in boundaries
        for toward in (-math.inf, boundary, math.inf)
    ]
    df = make_df(spark, "value double", [(value,) for value in values])
    actual = collect_values(
        df.select(to_fixed_point(col("value"), 20_000).alias("parts")), "parts"
    )
    assert actual == [math.floor(Fraction(repr(value)) * 20_000) for value in values]


def test_mean_ceiling(spark):
    groups = {
        "whole": [1, 3],
        "part": [1, 2],
        "negative": [-1, -2],
        "huge": [2**63 - 1, 2**63 - 2],
        "none": [None],
    }
    df = make_df(
        spark,
        "name string, n long",
        [(name, n) for name, numbers in groups.items() for n in numbers],
    )
    assert collect_multiset(
        df.groupBy("name").agg(mean_ceiling(col("n")))
    ) == collect_multiset(
        [
            ("whole", 2),
            ("part", 2),
            ("negative", -1),
            ("huge", 2**63 - 1),
            ("none", None),
        ]
    )
