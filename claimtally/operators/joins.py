"""Many-to-one joins that mitigate data skew from hot keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which
is not the case when the lookup side is an aggregate. These joins salt the hot keys explicitly.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from claimtally.functions.text import quoted
from claimtally.operators.frames import unique_column_name
from claimtally.operators.lineage import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Keys at or below this row count are never worth salting.
HOT_KEY_MIN_ROWS = 100

_SALTS_PER_PARTITION = 4
_SAMPLE_ROWS_PER_PARTITION = 250
_SKETCH_ENTRIES_PER_PARTITION = 20
_SKETCH_ENTRIES = range(4096, 1_000_001)


class HotKeys:
    """The hot (skewed) values of a DataFrame's ``keys``, detected lazily and cached.

    A key is hot if its row count exceeds both the mean shuffle partition size and ``HOT_KEY_MIN_ROWS``, so there
    are fewer hot keys than partitions. Counts are estimated from a sample whose size depends only on the
    partition count. Estimation errors affect partition balance, never correctness.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = df, keys

    def __bool__(self) -> bool:
        return bool(self._hashes_by_salts)

    def salts_sql(self, keys: Sequence[str]) -> str:
        """Return SQL for each key's number of salt buckets: scaled by row count for hot keys, otherwise 1."""
        cases = (
            f"WHEN {_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}) THEN {num_salts}"
            for num_salts, hashes in self._hashes_by_salts.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END" if self else "1"

    def salts(self, keys: Sequence[str]) -> Column:
        """Return :meth:`salts_sql` as a column expression."""
        return expr(self.salts_sql(keys))

    @cached_property
    def _hashes_by_salts(self) -> dict[int, list[int]]:
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        row_count = self._rows.count()
        skew_threshold = max(row_count / num_partitions, HOT_KEY_MIN_ROWS)
        if row_count <= skew_threshold:
            return {}
        fraction = min(_SAMPLE_ROWS_PER_PARTITION / skew_threshold, 1.0)
        sketch_size = min(
            max(_SKETCH_ENTRIES_PER_PARTITION * num_partitions, _SKETCH_ENTRIES[0]),
            _SKETCH_ENTRIES[-1],
        )
        top_k = expr(
            f"approx_top_k({_key_hash_sql(self._keys)}, {min(num_partitions, sketch_size)}, {sketch_size})"
        )
        sample_df = self._rows.select(*map(quoted, self._keys)).sample(fraction, seed=0)
        hot_hashes: dict[int, list[int]] = {}
        for key_hash, count in sample_df.agg(top_k).first()[0]:
            if (skew := count / fraction / skew_threshold) > 1:
                hot_hashes.setdefault(
                    2 ** math.floor(math.log2(_SALTS_PER_PARTITION * skew)), []
                ).append(key_hash)
        return hot_hashes


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None = None,
    part_copies: bool = True,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, salting each hot key according to its row count.

    A fact row's salt is a hash of its ``spread_by`` columns. With ``part_copies``, the source partition ID is
    hashed too, which distributes even exact duplicates but prevents predicate pushdown through the join.
    Neither depends on row order, so salts are deterministic across task retries. The lookup rows of a hot key
    are replicated to each of its salt buckets.

    Hot keys are detected in one pass over the join keys of ``fact_df``, unless ``hot_keys`` supplies them from a
    cheaper DataFrame or an earlier join. Detection is skipped when Spark will auto-broadcast the lookup.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    if _spark_will_broadcast(lookup_df):
        return fact_df.join(lookup_df, list(keys), how)
    hot_keys = HotKeys(fact_df, keys) if hot_keys is None else hot_keys
    return _join_with_salts(
        fact_df, lookup_df, keys, how, spread_by, hot_keys, part_copies
    )


def broadcast_if_small(table_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its file size is within the broadcast limit."""
    return (
        broadcast(table_df)
        if _estimated_bytes(table_df) <= BROADCAST_LIMIT_BYTES
        else table_df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the measured size of ``df`` is within the broadcast limit."""
    if _broadcast_threshold(df.sparkSession) < 0:
        return False
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def make_lookup_joiner(
    fact_df: DataFrame,
    representative_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``fact_df`` to any lookup sized like ``representative_df``, for use in a loop.

    The function uses a broadcast join if ``representative_df`` is small enough, and a salted join otherwise.
    """
    if fits_broadcast(representative_df):
        return lambda lookup_df: fact_df.join(broadcast(lookup_df), list(keys), how)
    hot_keys = HotKeys(fact_df, keys) if hot_keys is None else hot_keys
    return lambda lookup_df: _join_with_salts(
        fact_df, lookup_df, keys, how, spread_by, hot_keys
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a computed lookup, using a broadcast join if it is small and a salted join otherwise."""
    if _spark_will_broadcast(lookup_df):
        return fact_df.join(lookup_df, list(keys), how)
    lookup_df = materialize(lookup_df)
    return make_lookup_joiner(
        fact_df, lookup_df, keys, how, spread_by=spread_by, hot_keys=hot_keys
    )(lookup_df)


def with_group_value(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Add the last column of ``group_df`` (one row per group) to ``df``. Without keys, all rows form one group."""
    if not keys:
        return df.withColumn(group_df.columns[-1], group_df.scalar())
    return lookup_join(df, group_df, keys, "left", spread_by=spread_by)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _spark_will_broadcast(df: DataFrame) -> bool:
    return _estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def _join_with_salts(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys: HotKeys,
    part_copies: bool = True,
) -> DataFrame:
    if not hot_keys:
        return fact_df.join(lookup_df, list(keys), how)
    salt_col = unique_column_name("_salt", fact_df, lookup_df)
    num_salts = hot_keys.salts(keys)
    partition_id_cols = [spark_partition_id()] if part_copies else []
    salted_df = fact_df.withColumn(
        salt_col, pmod(F.hash(*partition_id_cols, *spread_by), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _key_hash_sql(keys: Sequence[str]) -> str:
    # Cast to string so equal keys get the same hash when the two sides use different integer widths.
    return f"xxhash64({', '.join(f'cast({quoted(key)} AS string)' for key in keys)})"
