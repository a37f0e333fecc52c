"""Helpers shared by the ``expected_sql`` modules.

Those modules define each expected result in plain DuckDB SQL over the input tables, written for clarity rather than
speed and independently of the Spark code. The tests compare the Spark output against these reference queries.
"""


def build_with_clause(*ctes: str) -> str:
    """Build a ``WITH RECURSIVE`` clause from CTE definitions."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n"


def exact_ratio(numerator: str, denominator: str, precision: int = 9) -> str:
    """Build SQL that divides values with up to two decimal places, rounding half away from zero.

    Uses integer arithmetic because DuckDB's ``/`` operator returns a double.
    """
    dividend = f"CAST(({numerator}) * 100 AS HUGEINT)"
    divisor = f"nullif(CAST(({denominator}) * 100 AS HUGEINT), 0)"
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"TRY_CAST(CAST({hundredths} AS DECIMAL(30,0)) * 0.01 AS DECIMAL({precision},2))"
