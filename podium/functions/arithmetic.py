"""Numeric expressions: ages, totals, ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAMES_YEAR = 2021


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_at_year(birth_year: str | Column, year: int = GAMES_YEAR) -> Column:
    """Age reached in the games year: a plain subtraction of years."""
    return F.lit(year) - _col(birth_year)


def row_total(*parts: str | Column) -> Column:
    """Sum of the parts; any NULL part makes the total NULL."""
    cols = [_col(p) for p in parts]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent_of(num: str | Column, den: str | Column) -> Column:
    """ratio_or_null on a 0-100 scale, dividing first, unrounded."""
    return ratio_or_null(num, den) * F.lit(100.0)


def round_to(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(c), digits)


def exact_ratio_rounded(num: str | Column, den: str | Column, digits: int) -> Column:
    """num / den rounded half away from zero from the exact quotient.

    The quotient is taken in decimal arithmetic so that a half stays a half
    (201 / 400 gives 0.503), then returned as a double. NULL when den is 0
    or either side is NULL. Inputs are whole numbers below 10^20; the
    quotient keeps 18 decimals, far more than any two such numbers need to
    land on the right side of a half.
    """
    n = _col(num).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    quotient = F.try_divide(n, F.when(d != 0, d))
    return round_to(quotient, digits).cast("double")


def divide_or_default(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """Divide with a fallback: the default when den is 0 or NULL.

    When den is usable but num is NULL the result stays NULL.
    """
    n, d = _col(num), _col(den)
    return (
        F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(default))
        .otherwise(n.cast("double") / d.cast("double"))
    )
