"""The two models used by the reports: ``enc`` (one row per encounter) and ``patient_cost``.

The models do not deduplicate the export. Every duplicate encounter is counted, and a patient listed twice has
their encounters double-counted. The audits in :mod:`claimtally.quality` measure the resulting overstatement.

The tables may contain multiple datasets, in which case ``per`` lists the dataset key columns present in every
table. These columns come first in each result, and all joins, ages, shares and rankings are scoped to one dataset.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, sequence, when

from claimtally.functions.ages import AGE_RULES, AgeRule
from claimtally.functions.dates import service_year
from claimtally.functions.money import (
    MONEY_RULES,
    MoneyRule,
    coalesce_zero,
    patient_responsibility,
)
from claimtally.functions.text import blank_to_null
from claimtally.operators.joins import (
    HotKeys,
    lookup_join,
    salted_join,
    with_group_value,
)
from claimtally.operators.lineage import materialize
from claimtally.sources.schema import EXPORT_TABLES
from claimtally.sources.tables import ClaimsTables
from claimtally.sources.typed import parse_patients, with_payer

ENC_COLUMNS = (
    "encounter_id",
    "patient_id",
    "year",
    "encounter_class",
    "total_cost",
    "payer_coverage",
    "patient_resp",
    "payer_name",
    "payer_type",
    "gender",
    "birthdate",
)
_AMOUNT_COLUMNS = ("total_cost", "payer_coverage", "patient_resp")


def enrich_encounters(
    encounters: DataFrame,
    payers: DataFrame,
    patients: DataFrame,
    money: MoneyRule = "safe",
    hot_patients: HotKeys | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build ``enc``: encounters with year, cost split, payer type and demographics. Unmatched rows are kept.

    Hot patient keys are salted by encounter ID only, so filters on ``enc`` can still be pushed down to the scan.
    """
    joined_df = salted_join(
        _parse_visit_costs(encounters, money, per),
        _count_patient_records(patients, per, "gender", "birthdate"),
        [*per, "patient_id"],
        "left",
        spread_by=["encounter_id"],
        hot_keys=hot_patients,
        part_copies=False,
    )
    copy_index = explode_outer(sequence(lit(1), "copies"))
    return (
        with_payer(joined_df, payers, per)
        .withColumn("copy", copy_index)
        .select(*per, *ENC_COLUMNS)
    )


def counted_encounters(
    encounters: DataFrame,
    payers: DataFrame,
    patients: DataFrame,
    money: MoneyRule = "safe",
    hot_patients: HotKeys | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build ``enc`` for aggregation: no demographics, and a ``copies`` weight instead of patient join fan-out.

    Only the few patients with duplicate records are joined. If they fit in a broadcast, encounters are not
    shuffled. Otherwise hot patient keys are salted by ``total_cost``, which every report already reads.
    """
    duplicate_patients = _count_patient_records(patients, per).filter(col("copies") > 1)
    costs_df = _parse_visit_costs(encounters, money, per)
    keys = [*per, "patient_id"]
    joined_df = lookup_join(
        costs_df,
        duplicate_patients,
        keys,
        "left",
        spread_by=["total_cost"],
        hot_keys=hot_patients,
    )
    return with_payer(joined_df, payers, per).fillna({"copies": 1})


def aggregate_spend(enc: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the encounter count, non-null cost count and three amount columns by ``dimensions``.

    ``enc`` may come from :func:`enrich_encounters`, from :func:`counted_encounters`, or from this function
    at a finer grain, so that several reports can share one scan of the encounters.
    """
    if "encounters" in enc.columns:
        measures = {
            name: col(name)
            for name in ("encounters", "costed_encounters", *_AMOUNT_COLUMNS)
        }
    else:
        weight = col("copies") if "copies" in enc.columns else lit(1)
        measures = {
            "encounters": weight,
            "costed_encounters": when(col("total_cost").isNotNull(), weight),
            **{name: col(name) * weight for name in _AMOUNT_COLUMNS},
        }
    return enc.groupBy(*dimensions).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )


def get_as_of_time(encounters: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each dataset's maximum encounter ``start`` string as ``as_of``, the reference time for all ages."""
    return encounters.groupBy(*per).agg(
        F.max(blank_to_null(col("start"))).alias("as_of")
    )


def patient_cost(
    patients: DataFrame,
    encounters: DataFrame,
    age: AgeRule = "elapsed",
    money: MoneyRule = "safe",
    attributes: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Build ``patient_cost``: each registered patient's age, encounter count, total cost and any ``attributes``.

    Encounters are aggregated before the join, so even a hot key such as a catch-all account joins as one row.
    """
    totals = (
        _parse_visit_costs(encounters, money, per)
        .groupBy(*per, "patient_id")
        .agg(count("*").alias("encounters"), F.sum("total_cost").alias("total_cost"))
    )
    patient_records = _count_patient_records(
        patients, per, "gender", "birthdate", *attributes
    )
    with_as_of_df = with_group_value(
        patient_records, get_as_of_time(encounters, per), per, spread_by=["patient_id"]
    )
    return with_as_of_df.join(totals, [*per, "patient_id"], "left").select(
        *per,
        "patient_id",
        "gender",
        AGE_RULES[age](col("birthdate"), col("as_of")).alias("age"),
        (coalesce_zero("encounters") * col("copies")).alias("encounters"),
        (coalesce_zero("total_cost") * col("copies")).alias("total_cost"),
        *attributes,
    )


def _parse_visit_costs(
    encounters: DataFrame, money: MoneyRule, per: Sequence[str]
) -> DataFrame:
    parse_money = MONEY_RULES[money]
    return encounters.select(
        *per,
        col("id").alias("encounter_id"),
        blank_to_null(col("patient")).alias("patient_id"),
        blank_to_null(col("payer")).alias("payer_id"),
        service_year(blank_to_null(col("start"))).alias("year"),
        blank_to_null(col("encounterclass")).alias("encounter_class"),
        parse_money(col("total_claim_cost")).alias("total_cost"),
        parse_money(col("payer_coverage")).alias("payer_coverage"),
    ).withColumn(
        "patient_resp", patient_responsibility(col("total_cost"), col("payer_coverage"))
    )


def _count_patient_records(
    patients: DataFrame, per: Sequence[str], *columns: str
) -> DataFrame:
    parsed_df = parse_patients(patients, *columns, per=per)
    return parsed_df.groupBy(*per, "patient_id", *columns).agg(
        count("*").alias("copies")
    )


class ClaimsModel:
    """Report inputs derived from one set of tables, using one amount parsing rule and one age rule.

    Each DataFrame is built lazily. With ``shared``, those used by multiple reports are materialized once.
    """

    def __init__(
        self,
        tables: ClaimsTables,
        money: MoneyRule = "safe",
        age: AgeRule = "elapsed",
        shared: bool = False,
        per: Sequence[str] = (),
    ):
        self.tables = tables
        self.money = money
        self.age = age
        self.shared = shared
        self.per = per

    @cached_property
    def enc(self) -> DataFrame:
        """Encounters in a form that :func:`aggregate_spend` accepts."""
        return self._visits(counted_encounters)

    @cached_property
    def spend(self) -> DataFrame:
        """Input for the site-of-care and payer reports: ``enc``, pre-aggregated when ``shared`` is set."""
        if not self.shared:
            return self.enc
        return materialize(
            aggregate_spend(
                self.enc, *self.per, "encounter_class", "payer_name", "payer_type"
            )
        )

    @cached_property
    def patient_cost(self) -> DataFrame:
        return materialize(self._patient_cost) if self.shared else self._patient_cost

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against this model's ``enc`` and ``patient_cost``, preserving the query's ordering.

        Both names are scoped to this query, so models with different rules can share the session.
        """
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        full_query = (
            "WITH enc AS (TABLE {enc}), patient_cost AS (TABLE {patient_cost}) ("
            + escaped_query
            + "\n)"
        )
        return self._enriched.sparkSession.sql(
            full_query, enc=self._enriched, patient_cost=self.patient_cost
        )

    def register_views(self, table_names: Iterable[str] = EXPORT_TABLES) -> None:
        """Create or replace temporary views for ``enc``, ``patient_cost`` and the named tables."""
        views = {
            **{name: self.tables[name] for name in table_names},
            "enc": self._enriched,
            "patient_cost": self._patient_cost,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    @cached_property
    def _enriched(self) -> DataFrame:
        return self._visits(enrich_encounters)

    @cached_property
    def _patient_cost(self) -> DataFrame:
        return patient_cost(
            self.tables.patients,
            self.tables.encounters,
            self.age,
            self.money,
            per=self.per,
        )

    @cached_property
    def _hot_patients(self) -> HotKeys:
        return HotKeys(
            _parse_visit_costs(self.tables.encounters, self.money, self.per),
            [*self.per, "patient_id"],
        )

    def _visits(self, build: Callable[..., DataFrame]) -> DataFrame:
        tables = self.tables
        return build(
            tables.encounters,
            tables.payers,
            tables.patients,
            self.money,
            self._hot_patients,
            self.per,
        )


def register_views(
    tables: ClaimsTables,
    money: MoneyRule = "safe",
    age: AgeRule = "elapsed",
    table_names: Iterable[str] = EXPORT_TABLES,
) -> None:
    """Call :meth:`ClaimsModel.register_views` on a new model, for callers that only need the views."""
    ClaimsModel(tables, money, age).register_views(table_names)
