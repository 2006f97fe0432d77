"""Detect facilities with anomalous billing after adjusting for case mix.

A *case* is a combination of site of care and primary diagnosis. Three signals are computed for every charge
line, each against a baseline pooled across all facilities:

* ``price``: its log unit price, relative to the same procedure at the same site of care;
* ``intensity``: the typical price of its procedure, relative to the procedures billed for the same case;
* ``rarity``: the surprisal (negative log probability) of other facilities billing its procedure for the case,
  relative to the mean surprisal for that case.

Each facility's mean signal is converted to a z-score that accounts for both sampling variance, which matters
for small facilities, and between-facility variance, which matters for large ones (the additive
random-effects adjustment of Spiegelhalter, 2005).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    greatest,
    lit,
    log,
    lower,
    percentile_approx,
    sqrt,
    struct,
    trim,
)

from claimtally.functions.money import coalesce_zero
from claimtally.functions.ratios import ratio
from claimtally.ledger.prices import get_priced_charges
from claimtally.operators.joins import lookup_join
from claimtally.operators.lineage import materialize
from claimtally.operators.ordered import running_sum, with_window_measures
from claimtally.sources.typed import parse_conditions, deduplicate_and_partition_visits

_SIGNALS = ("price", "intensity", "rarity")
_CASE_KEYS = ("site", "diagnosis")

# Weight of the prior, as a pseudo-count of charge lines, when shrinking a baseline toward a broader one.
_PRIOR_LINES = 10


def rank_facilities_by_billing_anomaly(
    transactions: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Rank all facilities with charges by descending anomaly score.

    ``price_index`` and ``intensity_index`` are 1 for typical billing. ``excess_charges`` sums the charged amount
    minus units times expected price over the facility's lines. ``anomaly_score`` is the Euclidean norm of the
    three z-scores, and ``main_signal`` is the signal with the largest absolute z-score.
    """
    cells = materialize(_aggregate_billing_cells(transactions, encounters, conditions))
    facilities = materialize(
        _with_deviations(cells)
        .groupBy("organization")
        .agg(
            F.sum("lines").alias("claim_lines"),
            F.sum("charged").alias("total_charged"),
            F.sum("excess").alias("excess_charges"),
            *(_line_weighted_mean(col(signal)).alias(signal) for signal in _SIGNALS),
            *(
                _line_weighted_mean(col(signal) ** 2).alias(f"{signal}_square")
                for signal in _SIGNALS
            ),
        )
    )
    z_scores = {f"{signal}_z": _z_score(facilities, signal) for signal in _SIGNALS}
    main_signal = greatest(
        *(struct(F.abs(f"{s}_z").alias("size"), lit(s).alias("name")) for s in _SIGNALS)
    )
    scored = facilities.withColumns(z_scores).select(
        "organization",
        "claim_lines",
        "total_charged",
        exp("price").alias("price_index"),
        exp("intensity").alias("intensity_index"),
        "excess_charges",
        *z_scores,
        sqrt(sum(col(name) ** 2 for name in z_scores)).alias("anomaly_score"),
        main_signal["name"].alias("main_signal"),
    )
    order_by = [desc("anomaly_score"), "organization"]
    return with_window_measures(
        scored, [], order_by, anomaly_rank=running_sum(lit(1))
    ).orderBy("anomaly_rank")


def _aggregate_billing_cells(
    transactions: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Aggregate line count, charges, units and mean log price by facility, case and procedure."""
    visit_charges = (
        get_priced_charges(transactions, "encounter_id")
        .distinct()
        .groupBy("encounter_id", "procedure_code")
        .agg(
            count("*").alias("lines"),
            F.sum("amount").alias("charged"),
            F.sum("units").alias("units"),
            avg(log("amount") - log("units")).alias("log_price"),
        )
    )
    visit_diagnoses = (
        parse_conditions(conditions, "encounter_id", "code")
        .groupBy("encounter_id")
        .agg(F.min("code").alias("code"))
    )
    cases = (
        deduplicate_and_partition_visits(
            encounters, "organization", "encounter_class", "reason_code"
        )
        .dropna(subset="organization")
        .join(visit_diagnoses, "encounter_id", "left")
        .select(
            "encounter_id",
            "organization",
            lower(trim("encounter_class")).alias("site"),
            coalesce("reason_code", "code").alias("diagnosis"),
        )
        .fillna("", subset=list(_CASE_KEYS))
    )
    return (
        visit_charges.join(cases, "encounter_id")
        .groupBy("organization", *_CASE_KEYS, "procedure_code")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("charged").alias("charged"),
            F.sum("units").alias("units"),
            _line_weighted_mean(col("log_price")).alias("log_price"),
        )
    )


def _with_deviations(cells: DataFrame) -> DataFrame:
    """Add the three signals and ``excess`` (actual minus expected charges) to each cell."""
    lines = col("lines")
    log_price = col("log_price")
    total_lines = cells.agg(F.sum(lines)).scalar()
    baseline_specs = [
        (
            ["procedure_code"],
            {
                "procedure_lines": F.sum(lines),
                "procedure_price": _line_weighted_mean(log_price),
            },
        ),
        (
            ["procedure_code", "site"],
            {"site_lines": F.sum(lines), "site_price": _line_weighted_mean(log_price)},
        ),
        (["procedure_code", *_CASE_KEYS], {"choice_lines": F.sum(lines)}),
        (_CASE_KEYS, {"case_lines": F.sum(lines)}),
    ]
    enriched = cells
    for keys, aggregates in baseline_specs:
        enriched = _with_baselines(enriched, cells, keys, aggregates)

    site_lines = col("site_lines")
    expected_log_price = _shrink_to_prior(
        col("site_price") * site_lines, site_lines, col("procedure_price")
    )
    prob = _shrink_to_prior(
        col("choice_lines") - lines,
        col("case_lines") - lines,
        col("procedure_lines") / total_lines,
    )
    excess = col("charged") - col("units") * exp(expected_log_price)
    deviations = materialize(
        enriched.withColumns(
            {
                "price": log_price - expected_log_price,
                "excess": excess,
                "surprise": -log(prob),
            }
        )
    )

    surprisal = col("surprise")
    procedure_price = col("procedure_price")
    case_means = {
        "case_surprise": _line_weighted_mean(surprisal),
        "case_price": _line_weighted_mean(procedure_price),
    }
    return _with_baselines(deviations, deviations, _CASE_KEYS, case_means).withColumns(
        {
            "intensity": procedure_price - col("case_price"),
            "rarity": surprisal - col("case_surprise"),
        }
    )


def _with_baselines(
    df: DataFrame, cells: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    baselines = cells.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, baselines, keys, spread_by=["organization"])


def _line_weighted_mean(value: Column) -> Column:
    return F.sum(value * col("lines")) / F.sum("lines")


def _shrink_to_prior(total: Column, lines: Column, prior: Column) -> Column:
    return (total + _PRIOR_LINES * prior) / (lines + _PRIOR_LINES)


def _z_score(facilities: DataFrame, signal: str) -> Column:
    mean, lines = col(signal), col("claim_lines")
    line_variance = F.sum((col(f"{signal}_square") - mean**2) * lines) / F.sum(lines)
    # Use the median because, unlike the mean, it is robust to outliers. A squared standard normal has median 0.455.
    total_variance = percentile_approx(mean**2, 0.5) / 0.455
    facility_variance = total_variance - line_variance * percentile_approx(
        1 / lines, 0.5
    )
    within_var, between_var = (
        max(v or 0.0, 0.0)
        for v in facilities.agg(line_variance, facility_variance).first()
    )
    return coalesce_zero(ratio(mean, sqrt(between_var + within_var / lines)))
