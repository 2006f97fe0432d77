"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from claimtally.llm.columns import (
    with_lookup_columns,
    deterministic_uniform,
    text_or_empty,
    word_count,
)
from claimtally.operators.frames import unique_column_name
from claimtally.operators.lineage import materialize_as_table
from claimtally.operators.ordered import group_sum, running_sum, with_window_measures

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches the null source."""
    source = col("source")
    weight_exprs = [
        when(source.eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_exprs, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_window_measures(
            sources, [], [asc_nulls_last("source")], rank=running_sum(lit(1))
        )
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling plan: ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``size`` is the document's token count and defaults to its word count; null counts as 0. A total of ``budget``
    times the corpus size is allocated to sources by weight. Each ``target`` is capped at ``max_repeats`` times
    the source size, and the excess is redistributed to the other sources by weight. Sources with zero size or a
    non-positive weight get no allocation. The null source is treated like any other.

    Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part of ``rate``.
    Sampling uses a hash of the seed, id and text, so results are identical across reruns and for duplicate rows.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    docs_with_size = docs.withColumn("size", size)
    sources = materialize_as_table(
        docs_with_size.groupBy(_source()).agg(F.sum("size").alias("source_size"))
    )
    rand_col = unique_column_name("_draw", docs)
    docs_with_rand = docs_with_size.withColumn(
        rand_col,
        deterministic_uniform(lit(seed), col("doc_id").cast("long"), text_or_empty()),
    )
    plan_df = with_lookup_columns(
        docs_with_rand,
        struct(_source()),
        _compute_sampling_rates(weighting(sources), budget, max_repeats),
    )
    base_copies = floor("rate")
    return plan_df.withColumn(
        "copies", base_copies + (col(rand_col) < col("rate") - base_copies).cast("long")
    ).drop(rand_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    **options: float,
) -> DataFrame:
    """Resample rows using the copy counts from :func:`plan_mix`, leaving their columns unchanged."""
    size = word_count(text_or_empty()) if size is None else size
    packed_df = docs.select(
        "doc_id", "text", "source", size.alias("size"), struct("*").alias("row")
    )
    plan_df = plan_mix(packed_df, weighting, size=col("size"), **options)
    return plan_df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _compute_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute rates by non-iterative water-filling: each source gets ``level`` tokens per unit weight, up to its cap.

    Sources saturate in order of cap / weight. Each source yields a candidate level by assuming that only the
    sources before it are saturated. No candidate exceeds the true level and one equals it, so take the maximum.
    """
    size = col("source_size")
    weight = col("weight")
    cap = col("cap")
    capped_df = sources.withColumns(
        {
            "weight": greatest(weight, lit(0.0)),
            "cap": when(weight > 0, float(max_repeats) * size).otherwise(0.0),
        }
    )
    totals_df = with_window_measures(
        capped_df,
        [],
        [try_divide(cap, weight), "source"],
        caps_so_far=running_sum(cap),
        weights_so_far=running_sum(weight),
        all_weights=group_sum(weight),
        all_sizes=group_sum(size),
    )
    remaining_tokens = budget * col("all_sizes") - col("caps_so_far") + cap
    remaining_weight = col("all_weights") - col("weights_so_far") + weight
    level = (
        totals_df.agg(F.max(try_divide(remaining_tokens, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(cap, level * weight)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return capped_df.select(
        struct("source").alias("key"), size, target.alias("target"), rate.alias("rate")
    )
