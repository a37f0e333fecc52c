import pytest

from tests.support import make_df, collect_rows
from tillworks.operators.trends import fit_trends


def test_long_series_keep_own_slope_and_short_series_use_pooled_slope(spark):
    points = [("a", t, 5 + t) for t in range(99)] + [("b", t, 3 * t) for t in range(99)]
    points += [("newcomer", 10.0, 100.0), ("blank", 1.0, None)]
    trends_df = fit_trends(
        make_df(spark, "name string, t double, y double", points),
        ["name"],
        "t",
        "y",
        pooling=1.0,
    )
    coefficients = {
        name: coeffs
        for name, *coeffs in collect_rows(trends_df, "name", "level", "slope")
    }
    assert coefficients["a"] == pytest.approx([5, 1], abs=0.01)
    assert coefficients["b"] == pytest.approx([0, 3], abs=0.01)
    assert coefficients["newcomer"] == pytest.approx([80, 2], abs=0.01)
    assert coefficients["blank"] == [None, None]
