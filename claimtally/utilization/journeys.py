"""Analyze patterns in each patient's sequence of visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from claimtally.functions.dates import SECONDS_PER_DAY, period_number, utc_day
from claimtally.functions.money import sum_or_zero
from claimtally.functions.ratios import ratio
from claimtally.operators.graphs import page_rank
from claimtally.operators.joins import HotKeys, lookup_join
from claimtally.operators.lineage import materialize
from claimtally.operators.ordered import (
    preceding_max,
    running_min,
    running_sum,
    with_window_measures,
)
from claimtally.sources.typed import deduplicate_visits


def aggregate_daily_utilization(encounters: DataFrame) -> DataFrame:
    """Aggregate visit count and cost by patient and visit start ``day``."""
    return (
        deduplicate_visits(encounters, "patient_id", "started_at", "total_cost")
        .dropna(subset=["patient_id", "started_at"])
        .groupBy("patient_id", utc_day(col("started_at")).alias("day"))
        .agg(
            count("*").alias("encounters"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
    )


def get_inpatient_stays(encounters: DataFrame, *columns: str) -> DataFrame:
    """Return inpatient visits that have a patient ID and a non-negative duration, with any extra ``columns``."""
    inpatient = encounters.filter(col("encounterclass") == "inpatient")
    stays = deduplicate_visits(
        inpatient, "patient_id", "started_at", "stopped_at", *columns
    )
    return stays.filter(
        col("patient_id").isNotNull() & (col("stopped_at") >= col("started_at"))
    )


def compute_length_of_stay_by_facility(encounters: DataFrame) -> DataFrame:
    """Compare each facility's inpatient days with expected days, based on the overall mean per admission reason.

    ``cost_per_day`` covers only stays with a known cost, and is null if those stays total zero days.
    """
    stay_seconds = unix_seconds("stopped_at") - unix_seconds("started_at")
    stays_by_reason = materialize(
        get_inpatient_stays(encounters, "organization", "reason_code", "total_cost")
        .fillna({"reason_code": ""})
        .groupBy("organization", "reason_code")
        .agg(
            count("*").alias("stays"),
            (F.sum(stay_seconds) / SECONDS_PER_DAY).alias("days"),
            F.sum("total_cost").alias("cost"),
            (
                F.sum(when(isnotnull("total_cost"), stay_seconds)) / SECONDS_PER_DAY
            ).alias("costed_days"),
        )
    )
    baselines = stays_by_reason.groupBy("reason_code").agg(
        (F.sum("days") / F.sum("stays")).alias("usual_days")
    )
    bed_days = F.sum("days")
    expected_days = F.sum(col("usual_days") * col("stays"))
    return (
        lookup_join(
            stays_by_reason, baselines, ["reason_code"], spread_by=["organization"]
        )
        .groupBy("organization")
        .agg(
            F.sum("stays").alias("stays"),
            bed_days.alias("bed_days"),
            expected_days.alias("expected_days"),
            ratio(bed_days, expected_days).alias("stay_ratio"),
            ratio(F.sum("cost"), F.sum("costed_days")).alias("cost_per_day"),
        )
    )


def readmissions(encounters: DataFrame, within_days: int = 30) -> DataFrame:
    """Return every inpatient stay with the first readmission, if any, up to ``within_days`` after discharge.

    Admission and discharge events are scanned in reverse time order, so each discharge is matched to the
    next admission without a self-join.
    """
    admission = struct("second", "encounter_id", "total_cost")
    events = stack(
        lit(2),
        unix_seconds("started_at"),
        lit(True),
        unix_seconds("stopped_at"),
        lit(False),
    )
    timeline = with_window_measures(
        get_inpatient_stays(encounters, "total_cost").select(
            "encounter_id",
            "patient_id",
            "total_cost",
            events.alias("second", "is_admission"),
        ),
        ["patient_id"],
        [desc("second"), "is_admission", "encounter_id"],
        hot_keys=HotKeys(
            encounters.filter(col("encounterclass") == "inpatient"), ["patient"]
        ),
        next_stay=running_min(when(col("is_admission"), admission)),
    )
    gap_seconds = col("next_stay.second") - col("second")

    def when_readmitted(value: Column) -> Column:
        return when(gap_seconds <= within_days * SECONDS_PER_DAY, value)

    return timeline.filter(~col("is_admission")).select(
        "encounter_id",
        "patient_id",
        when_readmitted(col("next_stay.encounter_id")).alias("readmission_id"),
        when_readmitted(floor(gap_seconds / SECONDS_PER_DAY)).alias("gap_days"),
        when_readmitted(col("next_stay.total_cost")).alias("readmission_cost"),
    )


def find_frequent_emergency_users(
    encounters: DataFrame, min_visits: int = 4, within_days: int = 365
) -> DataFrame:
    """Find patients with at least ``min_visits`` emergency visits in any ``within_days`` window, and their peak.

    The rolling count is a running sum: +1 when a visit starts and -1 when it leaves the window.
    """
    emergency_visits = encounters.filter(col("encounterclass") == "emergency")
    start = unix_seconds("started_at")
    deltas = stack(
        lit(2), start, lit(1), start + within_days * SECONDS_PER_DAY, lit(-1)
    )
    is_visit_start = col("step") > 0
    events = (
        deduplicate_visits(emergency_visits, "patient_id", "started_at", "total_cost")
        .dropna(subset=["patient_id", "started_at"])
        .select("patient_id", "total_cost", deltas.alias("second", "step"))
        .groupBy("patient_id", "second")
        .agg(
            F.sum("step").alias("change"),
            count_if(is_visit_start).alias("visits"),
            F.sum(when(is_visit_start, col("total_cost"))).alias("cost"),
        )
    )
    peak = F.max(struct("recent", (-col("second")).alias("earliness")))
    hot_keys = HotKeys(emergency_visits, ["patient"])
    return (
        with_window_measures(
            events,
            ["patient_id"],
            ["second"],
            hot_keys=hot_keys,
            recent=running_sum(col("change")),
        )
        .groupBy("patient_id")
        .agg(
            peak["recent"].alias("peak_visits"),
            timestamp_seconds(-peak["earliness"]).alias("peak_at"),
            F.sum("visits").alias("emergency_visits"),
            sum_or_zero("cost").alias("emergency_cost"),
        )
        .filter(col("peak_visits") >= min_visits)
    )


def care_episodes(encounters: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's visits into episodes, separated by more than ``max_gap_days`` without care.

    Visits that start in the same ``max_gap_days`` bucket always share an episode, so they are pre-aggregated.
    By default, the window then processes about 12 rows per patient and year, regardless of visit count.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("episode_start")
    latest_end = F.max("episode_end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("episode_start") - unix_seconds(latest_end)
    return (
        deduplicate_visits(
            encounters, "patient_id", "started_at", "stopped_at", "total_cost"
        )
        .dropna(subset=["patient_id", "started_at"])
        .groupBy(
            "patient_id", period_number(col("started_at"), max_gap_days).alias("period")
        )
        .agg(
            F.min("started_at").alias("episode_start"),
            F.max(greatest("started_at", "stopped_at")).alias("episode_end"),
            count("*").alias("encounters"),
            F.sum("total_cost").alias("total_cost"),
        )
        .withColumn("after_quiet", gap_seconds > max_gap_days * SECONDS_PER_DAY)
        .withColumn("episode_no", count_if("after_quiet").over(patient_window) + 1)
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("encounters").alias("encounters"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
    )


def compute_facility_pagerank(
    encounters: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank facilities by PageRank over patient transitions between consecutive visits."""
    visits = deduplicate_visits(
        encounters, "patient_id", "organization", "started_at"
    ).dropna()
    order_by = ["started_at", "encounter_id"]
    previous_visit = preceding_max(struct(*order_by, "organization"))
    with_previous = with_window_measures(
        visits,
        ["patient_id"],
        order_by,
        hot_keys=HotKeys(encounters, ["patient"]),
        previous=previous_visit,
    )
    source = coalesce("previous.organization", "organization")
    target = col("organization")
    edges = with_previous.groupBy(source.alias("source"), target.alias("target")).agg(
        count_if(source != target).alias("weight")
    )
    return page_rank(edges, iterations, damping).withColumnsRenamed(
        {"node": "organization", "weight_in": "moves_in", "weight_out": "moves_out"}
    )
