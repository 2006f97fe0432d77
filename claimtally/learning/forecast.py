"""Forecast the monthly spend of each site of care from its own history.

The model is a linear trend with multiplicative Fourier seasonality. A few high-cost visits can dominate a month,
so the slope and each harmonic are credibility-weighted by visit count. With little history, the
forecast falls back to the recent mean.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sin,
    when,
)

from claimtally.functions.dates import month_label, month_number, utc_day
from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.functions.ratios import ratio
from claimtally.operators.lineage import materialize
from claimtally.sources.typed import deduplicate_visits

# Half-life of the observation weights, in months.
_HALF_LIFE = 24
# Visit counts at which the trend and each harmonic reach 50% credibility. Harmonics are keyed by
# cycles per year.
_TREND_CREDIBILITY_K = 300
_HARMONIC_CREDIBILITY_K = {1: 300, 2: 5_000, 3: 25_000}

_SERIES_KEY = "encounter_class"


def forecast_monthly_spend(
    encounters: DataFrame, year: int, months: int = 6
) -> DataFrame:
    """Forecast the first ``months`` of ``year`` from earlier visits, for each site with visits in the prior year.

    Each row also includes the actual spend and, as a baseline, the prior year's monthly mean.
    """
    month_offset, cost = col("ahead"), col("cost")
    monthly = materialize(
        deduplicate_visits(encounters, _SERIES_KEY, "started_at", "total_cost")
        .dropna(subset=[_SERIES_KEY, "started_at"])
        .groupBy(
            _SERIES_KEY,
            (month_number(utc_day(col("started_at"))) - year * 12).alias("ahead"),
        )
        .agg(count("*").alias("visits"), sum_or_zero("total_cost").alias("cost"))
    )
    prior_year_cost = F.sum(when(month_offset.between(-12, -1), cost))
    month_spine = (
        monthly.groupBy(_SERIES_KEY)
        .agg(
            F.min(month_offset).alias("first"),
            ratio(prior_year_cost, lit(12)).alias("baseline_cost"),
        )
        .dropna(subset="baseline_cost")
        .withColumn(
            "ahead", explode(sequence(least("first", lit(-12)), lit(months - 1)))
        )
    )
    series = month_spine.join(monthly, [_SERIES_KEY, "ahead"], "left").fillna(
        0, subset=["visits", "cost"]
    )
    return (
        _with_seasonality(_with_trend(series))
        .filter(month_offset >= 0)
        .select(
            _SERIES_KEY,
            month_label(month_offset + year * 12).alias("service_month"),
            cost.alias("actual_cost"),
            "baseline_cost",
            greatest(col("trend") * col("season"), lit(0.0)).alias("forecast_cost"),
        )
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add ``trend``, a least-squares line fitted to historical months with exponentially decaying weights."""
    offset = col("ahead")
    cost = col("cost").cast("double")
    weight = F.pow(0.5, -offset / _HALF_LIFE)

    def mean(value: Column) -> Column:
        return _sum_over_history(value * weight) / _sum_over_history(weight)

    slope = (mean(offset * cost) - mean(offset) * mean(cost)) / (
        mean(offset * offset) - mean(offset) ** 2
    )
    shrunk_slope = slope * _credibility(_TREND_CREDIBILITY_K)
    return series.withColumn(
        "trend", greatest(mean(cost) + shrunk_slope * (offset - mean(offset)), lit(0.0))
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add ``season``, a multiplicative seasonal factor estimated from the trend residuals."""
    residual = col("cost") - col("trend")
    seasonal_factor = lit(1.0)
    for cycles_per_year, credibility_k in _HARMONIC_CREDIBILITY_K.items():
        angle = col("ahead") * (2 * math.pi * cycles_per_year / 12)
        for fourier_term in (sin(angle), cos(angle)):
            amplitude = ratio(
                2 * _sum_over_history(residual * fourier_term),
                _sum_over_history(col("trend")),
            )
            seasonal_factor += (
                _credibility(credibility_k) * coalesce_zero(amplitude) * fourier_term
            )
    return series.withColumn("season", seasonal_factor)


def _sum_over_history(value: Column) -> Column:
    """Sum ``value`` over the pre-forecast months of each series. All fitting uses this, preventing data leakage."""
    return F.sum(when(col("ahead") < 0, value)).over(Window.partitionBy(_SERIES_KEY))


def _credibility(credibility_k: int) -> Column:
    visit_count = _sum_over_history(col("visits"))
    return visit_count / (visit_count + credibility_k)
