"""Ages and age bands. Ages use an as-of time from the data, never the current date, and ignore date of death."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, unix_date, unix_seconds, when

from claimtally.functions.dates import (
    SECONDS_PER_DAY,
    parse_date,
    parse_time,
    service_year,
)

AgeRule = Literal["elapsed", "calendar_year"]

# Inclusive lower bound of each age band after the first.
AGE_BAND_EDGES = (18, 35, 50, 65)

_SECONDS_PER_YEAR = int(365.25 * SECONDS_PER_DAY)


def age_elapsed(birthdate: Column, as_of: Column) -> Column:
    """Compute age in 365.25-day years, truncated toward zero.

    Measured from midnight UTC on ``birthdate`` (a date string) to ``as_of`` (a timestamp string).
    """
    birth_epoch_seconds = (
        unix_date(parse_date(birthdate)).cast("bigint") * SECONDS_PER_DAY
    )
    return call_function(
        "div",
        unix_seconds(parse_time(as_of)) - birth_epoch_seconds,
        lit(_SECONDS_PER_YEAR),
    )


def age_calendar_year(birthdate: Column, as_of: Column) -> Column:
    """Return the difference between the two strings' year prefixes, or null unless both are integers."""
    return service_year(as_of).try_cast("bigint") - service_year(birthdate).try_cast(
        "bigint"
    )


AGE_RULES: dict[AgeRule, Callable[[Column, Column], Column]] = {
    "elapsed": age_elapsed,
    "calendar_year": age_calendar_year,
}


def age_band(age: Column, edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Bucket ages into ``0-17``, ``18-34``, etc. Negative ages fall in the first band and nulls in the last."""
    band = when(age < edges[0], f"0-{edges[0] - 1}")
    for lower, upper in zip(edges, edges[1:]):
        band = band.when(age < upper, f"{lower}-{upper - 1}")
    return band.otherwise(f"{edges[-1]}+")
