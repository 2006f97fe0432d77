"""Ratios and percentages. Each is null when its denominator is null or zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, greatest, least, lit, try_divide, when

from claimtally.functions.money import MONEY_SUM


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, on a scale of 0 to 100."""
    return ratio(part * 100, total)


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    places: int = 0,
    halves_to_even: bool = False,
) -> Column:
    """Divide two amounts or counts, returning a decimal exactly rounded to ``places`` (at most six).

    Spark's decimal division keeps only six places, which would double-round 10.0499999 to 10.05 and then 10.1,
    so rounding is based on the remainder instead. Ties round away from zero unless ``halves_to_even`` is set.
    """
    dividend = F.abs(numerator).cast(MONEY_SUM) * 10**places
    divisor = when(denominator != 0, F.abs(denominator).cast(MONEY_SUM))
    remainder = dividend % divisor
    quotient = (dividend - remainder) / divisor
    round_up = remainder * 2 >= divisor
    if halves_to_even:
        round_up &= (remainder * 2 > divisor) | (quotient % 2 == 1)
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return ((quotient + round_up.cast("int")) * sign / 10**places).cast(
        f"decimal(32,{places})"
    )


def rounded_percent(
    part: Column, total: Column, places: int, halves_to_even: bool = False
) -> Column:
    """Return the percentage on a scale of 0 to 100, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, total, places, halves_to_even)


def cohort_size(population: Column, fraction: float) -> Column:
    """Return ``population * fraction`` rounded half to even, with a minimum of 1 for a non-empty population."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    size = bround(population * lit(Decimal(str(fraction)))).cast("bigint")
    return least(population, greatest(size, lit(1)))
