"""Window aggregates that scale to groups of any size.

A standard window sorts each group in a single task. :func:`with_window_measures` range-partitions the rows into
slices of roughly equal size, aggregates within each slice, and carries partial aggregates across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from claimtally.operators.joins import HotKeys
from claimtally.operators.lineage import materialize

_SLICE = "_slice"
_GROUP = "_group"
_CARRY_OVER = "_carried"
_PREVIOUS_ROW = -1


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate of ``value`` over a window frame from the first row of a group to the row at offset ``end``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    end: int

    def carried(self, slice_agg: Column, window: WindowSpec) -> Column:
        """Return a slice's carry-over: the aggregate of the preceding slices, or of all for a whole-group measure."""
        end = self.end if self.end == Window.unboundedFollowing else _PREVIOUS_ROW
        return self.aggregate(slice_agg).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    def result(self, carried: Column, window: WindowSpec) -> Column:
        """Combine a row's aggregate within its slice with the slice's carry-over."""
        local = self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.end)
        )
        return self.combine(carried, local)


def running_sum(value: Column) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(value, F.sum, _null_safe_add, Window.currentRow)


def running_min(value: Column) -> WindowMeasure:
    """Return the minimum non-null value up to and including the current row."""
    return WindowMeasure(value, F.min, least, Window.currentRow)


def preceding_max(value: Column) -> WindowMeasure:
    """Return the maximum non-null value before the current row.

    This is equivalent to ``lag`` for a struct whose first field is the sort key.
    """
    return WindowMeasure(value, F.max, greatest, _PREVIOUS_ROW)


def preceding_min(value: Column) -> WindowMeasure:
    """Return the minimum non-null value before the current row."""
    return WindowMeasure(value, F.min, least, _PREVIOUS_ROW)


def group_sum(value: Column) -> WindowMeasure:
    """Return the sum over the whole group."""
    return WindowMeasure(value, F.sum, coalesce, Window.unboundedFollowing)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    hot_keys: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order``.

    Without keys, all rows form one group. ``order`` must be unique within a group, because tied rows cannot
    be split across slices.

    When there are many groups and most are small, pass ``hot_keys`` computed from a cheaper DataFrame. Only the
    hot groups are then sliced. The rest use a standard window with one shuffle and are not checkpointed.
    """
    if hot_keys is None:
        return _apply_sliced_window(df, keys, order, measures)
    is_hot = hot_keys.salts(keys) > 1
    group_window = Window.partitionBy(*keys).orderBy(*order)
    measure_cols = {
        name: measure.result(lit(None), group_window)
        for name, measure in measures.items()
    }
    cold_df = df.filter(~is_hot).withColumns(measure_cols)
    return (
        cold_df.unionByName(
            _apply_sliced_window(df.filter(is_hot), keys, order, measures)
        )
        if hot_keys
        else cold_df
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )
    carry_over_df = _compute_slice_carry_over(
        sliced_df.withColumn(_GROUP, struct(*keys)), measures
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    measure_cols = {
        name: measure.result(col(_CARRY_OVER)[name], slice_window)
        for name, measure in measures.items()
    }
    return (
        # Assign one slice per task; hash partitioning would give some tasks several and others none.
        sliced_df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 2), _SLICE)
        .withColumn(_GROUP, struct(*keys))
        .join(broadcast(carry_over_df), [_GROUP, _SLICE], "left")
        .withColumns(measure_cols)
        .drop(_GROUP, _SLICE, _CARRY_OVER)
    )


def _compute_slice_carry_over(
    sliced_df: DataFrame, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the carry-over for groups that span multiple slices.

    Returns at most two rows per slice, since only its first and last groups can cross a slice boundary.
    """
    window = Window.partitionBy(_GROUP)
    carry_cols = [
        m.carried(col(name), window.orderBy(_SLICE)).alias(name)
        for name, m in measures.items()
    ]
    return (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            _GROUP,
            _SLICE,
            struct(*carry_cols).alias(_CARRY_OVER),
            count("*").over(window).alias("slices"),
        )
        .filter(col("slices") > 1)
        .drop("slices")
    )


def _null_safe_add(carried: Column, local: Column) -> Column:
    return coalesce(carried, lit(0)) + coalesce(local, lit(0))
