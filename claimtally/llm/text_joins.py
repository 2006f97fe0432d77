"""Join per-document findings back to a corpus without shuffling the text of every unmatched document.

Findings are broadcast when they fit the broadcast limit. Otherwise a Bloom filter of their join keys, capped at that
limit, is broadcast instead, and only the rows that pass it are shuffled. The filter has no false negatives, so it does
not affect the result. Beyond some tens of millions of keys it saturates, and more false positives reach the shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from claimtally.operators.frames import unique_column_name
from claimtally.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    HotKeys,
    fits_broadcast,
    salted_join,
)
from claimtally.operators.lineage import materialize

# The size of Spark's bitmap aggregate. All bits for a key fall within a single block.
_BLOCK_BITS = 32_768
_MAX_BLOCKS = BROADCAST_LIMIT_BYTES * 8 // _BLOCK_BITS
_BITS_PER_KEY = 16
_MAX_PROBES = 4


def join_findings(
    docs: DataFrame,
    join_key: Column,
    findings: DataFrame,
    *,
    only_found: bool = False,
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join ``findings`` to ``docs`` where its first column equals ``join_key``, replacing columns of the same name.

    Unmatched rows get nulls, or are dropped if ``only_found`` is set. ``docs`` may be scanned more than once.
    """
    key_col = unique_column_name("_key", docs, findings)
    findings_key, *value_cols = findings.columns
    keyed_docs = docs.withColumn(key_col, join_key).drop(*value_cols)
    findings = materialize(findings.withColumnRenamed(findings_key, key_col))
    how = "inner" if only_found else "left"
    if fits_broadcast(findings):
        return keyed_docs.join(broadcast(findings), key_col, how).drop(key_col)
    candidates, unmatched = split_by_bloom_filter(keyed_docs, findings, key_col)
    joined = salted_join(
        candidates,
        findings,
        [key_col],
        how,
        spread_by=[spread_by],
        hot_keys=HotKeys(keyed_docs, [key_col]),
    )
    if only_found:
        return joined.drop(key_col)
    return joined.drop(key_col).union(
        unmatched.drop(key_col).withColumns(dict.fromkeys(value_cols, lit(None)))
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_blocks: int = _MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches."""
    num_keys = max(keys_df.count(), 1)
    num_blocks = min(math.ceil(num_keys * _BITS_PER_KEY / _BLOCK_BITS), max_blocks)
    num_hashes = min(
        math.ceil(math.log(2) * num_blocks * _BLOCK_BITS / num_keys), _MAX_PROBES
    )
    block_id = pmod(xxhash64(key), num_blocks)
    bit_positions = array(
        *(pmod(xxhash64(key, lit(seed)), _BLOCK_BITS) for seed in range(num_hashes))
    )
    block_col = unique_column_name("_block", df)
    bitmap_col = unique_column_name("_bitmap", df)
    bloom_filter = (
        keys_df.select(block_id.alias(block_col), bit_positions.alias("bits"))
        # Repartition first, or every task would shuffle a nearly empty partial bitmap for every block.
        .repartition(block_col)
        .select(block_col, explode("bits").alias("bit"))
        .groupBy(block_col)
        .agg(bitmap_construct_agg("bit").alias(bitmap_col))
    )

    def is_bit_set(bit: Column) -> Column:
        byte = substring(bitmap_col, shiftright(bit, 3).cast("int") + 1, 1)
        return getbit(
            conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
        ).eqNullSafe(1)

    with_bitmap = df.withColumn(block_col, block_id).join(
        broadcast(bloom_filter), block_col, "left"
    )
    might_contain = forall(bit_positions, is_bit_set)
    return with_bitmap.filter(might_contain).drop(
        block_col, bitmap_col
    ), with_bitmap.filter(~might_contain).drop(block_col, bitmap_col)
