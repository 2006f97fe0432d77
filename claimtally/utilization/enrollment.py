"""Analyze visits against patient enrollment spans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    getbit,
    greatest,
    lag,
    least,
    lit,
    month,
    sequence,
    stack,
    unix_date,
    when,
    year,
)

from claimtally.functions.dates import month_number, period_number, utc_day
from claimtally.functions.money import coalesce_zero, sum_or_zero
from claimtally.functions.payers import UNINSURED
from claimtally.functions.ratios import ratio
from claimtally.operators.joins import HotKeys, salted_join
from claimtally.operators.spans import merge_spans, sum_within_spans, filter_valid_spans
from claimtally.sources.typed import (
    deduplicate_visits,
    parse_enrollment,
    parse_visits,
    with_payer,
)
from claimtally.utilization.journeys import aggregate_daily_utilization

# Sentinel for a missing payer, since null join keys never match.
_NO_PAYER = ""


def compute_member_month_cost(
    payer_transitions: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute cost per member month and annual visits per 1,000 members, by payer and year.

    A patient is a member in a month if an enrollment span covers its first day. Only months from the first visit
    in the data to the last are counted, and only visits that fall in a member month of the billed payer.
    """
    member_year_keys = ["patient_id", "payer_id", "year"]
    visit_date = utc_day(col("started_at"))
    monthly_utilization = (
        deduplicate_visits(
            encounters, "patient_id", "payer_id", "started_at", "total_cost"
        )
        .groupBy(
            "patient_id",
            "payer_id",
            year(visit_date).alias("year"),
            month(visit_date).alias("month"),
        )
        .agg(count("*").alias("encounters"), F.sum("total_cost").alias("total_cost"))
    )
    month_mask = col("months")
    is_enrolled = (
        getbit(
            F.max(month_mask).over(Window.partitionBy(*member_year_keys)),
            col("month") - 1,
        )
        == 1
    )
    member_months = col("member_months")
    return (
        _build_enrollment_bitmasks(payer_transitions, encounters)
        .unionByName(monthly_utilization, allowMissingColumns=True)
        .withColumn("counts", month_mask.isNotNull() | is_enrolled)
        .filter("counts")
        .groupBy("payer_id", col("year").cast("bigint").alias("year"))
        .agg(
            F.sum(bit_count(month_mask)).alias("member_months"),
            sum_or_zero("encounters").alias("encounters"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
        .withColumn("cost_per_member_month", ratio(col("total_cost"), member_months))
        .withColumn("visits_per_1000", ratio(col("encounters") * 12_000, member_months))
    )


def _build_enrollment_bitmasks(
    payer_transitions: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Encode member ``months`` as a 12-bit mask per patient, payer and year, to avoid one row per month."""
    visit_month = month_number(utc_day(col("started_at")))
    min_month, max_month = (
        parse_visits(encounters, "started_at")
        .agg(F.min(visit_month), F.max(visit_month))
        .first()
    )
    first_full_month = month_number(col("first_day")) + (
        dayofmonth("first_day") > 1
    ).cast("int")
    first = col("first")
    last = col("last")
    january = col("year") * 12
    month_mask = _bit_mask(least(last - january, lit(11)) + 1) - _bit_mask(
        greatest(first - january, lit(0))
    )
    return (
        filter_valid_spans(parse_enrollment(payer_transitions))
        .dropna()
        .withColumn("first", greatest(first_full_month, lit(min_month or 0)))
        .withColumn("last", least(month_number(col("last_day")), lit(max_month or 0)))
        .filter(first <= last)
        .withColumn(
            "year", explode(sequence((first / 12).cast("int"), (last / 12).cast("int")))
        )
        .groupBy("patient_id", "payer_id", "year")
        .agg(bit_or(month_mask).alias("months"))
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1), position)


def enrollment_check(encounters: DataFrame, payer_transitions: DataFrame) -> DataFrame:
    """Check whether the patient was enrolled with the billed payer, another payer or none on each visit date."""
    join_keys = ["patient_id", "payer_id", "day"]
    visits = (
        parse_visits(encounters, "encounter_id", "patient_id", "payer_id", "started_at")
        .withColumn("day", period_number(col("started_at"), days=1))
        .fillna({"payer_id": _NO_PAYER})
        .drop("started_at")
    )
    coverage = _lookup_coverage_as_of(
        visits.select(*join_keys).dropna(), payer_transitions
    )
    status = (
        when(col("plans").isNull(), "unknown")
        .when(col("member") & (col("payer_id") != _NO_PAYER), "enrolled")
        .when(col("plans") > 0, "other_payer")
        .otherwise("not_enrolled")
    )
    joined = salted_join(
        visits.distinct(),
        coverage,
        join_keys,
        "left",
        spread_by=["encounter_id"],
        hot_keys=HotKeys(visits, join_keys),
    )
    return joined.select(
        "encounter_id",
        status.alias("status"),
        coalesce_zero("named_plans").alias("covering_payers"),
    )


def _lookup_coverage_as_of(
    lookup_keys: DataFrame, payer_transitions: DataFrame
) -> DataFrame:
    """Return the ``member`` flag and active ``plans`` count for each requested patient, payer and day.

    Spans become +1/-1 events and are unioned with the lookup keys. Events are aggregated to one row per payer and
    day before the running sums, so window size is bounded by the date range, not by a patient's visits and spans.
    """
    deltas = stack(
        lit(2), unix_date("first_day"), lit(1), unix_date("last_day") + 1, lit(-1)
    )
    span_events = (
        filter_valid_spans(parse_enrollment(payer_transitions))
        .dropna(subset="patient_id")
        .fillna({"payer_id": _NO_PAYER})
        .select("patient_id", "payer_id", deltas.alias("day", "step"))
    )
    plan_window = Window.partitionBy("patient_id", "payer_id").orderBy("day")
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    open_spans = col("open_spans")
    plan_count_delta = (open_spans > 0).cast("int") - (
        open_spans - col("step") > 0
    ).cast("int")
    has_payer = col("payer_id") != _NO_PAYER
    return (
        span_events.unionByName(lookup_keys.withColumn("step", lit(0)))
        .groupBy("patient_id", "payer_id", "day")
        .agg(F.sum("step").alias("step"), bool_or(col("step") == 0).alias("asked"))
        .repartition("patient_id")
        .withColumn("open_spans", F.sum("step").over(plan_window))
        .withColumn("plans", F.sum(plan_count_delta).over(patient_window))
        .withColumn(
            "named_plans", F.sum(when(has_payer, plan_count_delta)).over(patient_window)
        )
        .filter("asked")
        .select(
            "patient_id",
            "payer_id",
            "day",
            (open_spans > 0).alias("member"),
            "plans",
            "named_plans",
        )
    )


def find_coverage_gaps(
    payer_transitions: DataFrame, payers: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Find the gaps between each patient's insured spans, with the utilization during each gap.

    Self-pay spans count as uninsured, so they do not close a gap.
    """
    spans = with_payer(
        parse_enrollment(payer_transitions).dropna(subset="patient_id"), payers
    )
    insured_spans = merge_spans(
        spans.filter(col("payer_type") != UNINSURED), ["patient_id"]
    )
    previous_end = lag("last_day").over(
        Window.partitionBy("patient_id").orderBy("first_day")
    )
    gaps = insured_spans.withColumns(
        {"first_day": date_add(previous_end, 1), "last_day": date_sub("first_day", 1)}
    ).dropna()
    gap_days = (datediff("last_day", "first_day") + 1).cast("bigint")
    hot_keys = HotKeys(payer_transitions, ["patient"])
    gap_utilization = sum_within_spans(
        gaps,
        aggregate_daily_utilization(encounters),
        "patient_id",
        ["first_day", "last_day"],
        hot_keys,
    )
    return gap_utilization.withColumn("gap_days", gap_days)
