"""Convert texts to sets of hashed word shingles, and prefilter sets that cannot be similar to any other."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from claimtally.llm.batches import (
    flatten_lists,
    list_array,
    map_texts,
    struct_array,
    text_bytes,
    iter_text_slices,
)
from claimtally.llm.hashing import TokenizedTexts, rolling_hashes, run_starts, mix64

_ENTRIES_PER_BUCKET = 500_000
_ENTRIES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for two texts to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )

    def screened(self, shingles: np.ndarray) -> np.ndarray:
        """Return the sorted hashes that fall in the fixed range sampled by the prefilter.

        The range's share of the hash space is twice the maximum fraction of unshared shingles in a matching set.
        """
        range_end = np.uint64(
            np.iinfo(np.uint64).max * min(2 * (100 - self.percent), 100) // 100
        )
        return shingles[: shingles.searchsorted(range_end)]


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``length`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    # Zero-pad between texts so that a short text still fills one window.
    padded_hashes = np.zeros(len(words.hashes) + length * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.hashes)) + length * words.owners] = words.hashes
    hashes = mix64(next(rolling_hashes(padded_hashes, [length]))[1])
    starts = np.cumsum(words.counts + length) - words.counts - length
    ends = starts + np.maximum(words.counts - length + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def set_summary(spark: SparkSession, similarity: SimilaritySettings) -> Column:
    """Return each shingle set's 128-bit ``fingerprint``, ``size`` and prefilter sample size (``screened``)."""

    def summarize(texts: list[bytes]) -> pa.StructArray:
        sets = shingle_sets(texts, similarity.words)
        high, low = _fingerprints(sets)
        return struct_array(
            fingerprint=struct_array(high=high, low=low),
            size=np.array([len(shingles) for shingles in sets], np.int64),
            screened=np.array(
                [len(similarity.screened(shingles)) for shingles in sets], np.int64
            ),
        )

    return map_texts(
        spark,
        summarize,
        "fingerprint struct<high: long, low: long>, size long, screened long",
    )


def set_elements(spark: SparkSession, similarity: SimilaritySettings) -> Column:
    """Return each text's shingle set as an array column."""

    def build_shingle_arrays(texts: list[bytes]) -> pa.ListArray:
        sets = shingle_sets(texts, similarity.words)
        return list_array(
            np.concatenate(sets).view(np.int64),
            np.array([len(shingles) for shingles in sets]),
        )

    return map_texts(spark, build_shingle_arrays, "array<long>")


def filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter the distinct ``sets`` of ``docs``, dropping those with too many unshared shingles to match another.

    This prunes most sets before their shingles are exploded into rows. Counting one hash range across all documents
    is enough to rule a set out. Shingles outside that range are assumed shared, so there are no false negatives.
    """
    buckets = (sets.agg(F.sum("screened")).first()[0] or 0) // _ENTRIES_PER_BUCKET + 1
    bucketed_shingles = docs.select(text_bytes()).mapInArrow(
        partial(_bucket_text_batches, similarity=similarity, buckets=buckets),
        "bucket long, keys array<int>, owners array<long>, known_shared array<long>",
    )
    shared_counts = (
        bucketed_shingles.groupBy("bucket")
        .applyInArrow(_find_shared_shingle_owners, "owner long")
        .groupBy("owner")
        .agg(count("*").alias("shared"))
    )
    n_unshared = col("screened") - coalesce("shared", lit(0))
    joined_df = sets.join(
        shared_counts, col("fingerprint.high") == col("owner"), "left"
    )
    return joined_df.filter(
        100 * (col("size") - n_unshared) >= similarity.percent * col("size")
    ).select(*sets.columns)


def _fingerprints(sets: Iterable[np.ndarray]) -> np.ndarray:
    digests = b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets)
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def _bucket_text_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings, buckets: int
) -> Iterator[pa.RecordBatch]:
    buffered_sets: dict[int, np.ndarray] = {}
    n_entries = 0
    for texts in (
        text_slice
        for batch in batches
        for text_slice in iter_text_slices(batch.column(0))
    ):
        sets = shingle_sets(texts, similarity.words)
        for set_id, shingles in zip(_fingerprints(sets)[0].tolist(), sets):
            if set_id not in buffered_sets:
                buffered_sets[set_id] = similarity.screened(shingles).copy()
                n_entries += len(buffered_sets[set_id]) + 1
        if n_entries >= _ENTRIES_PER_BATCH:
            yield _bucket_shingles(buffered_sets, buckets)
            buffered_sets, n_entries = {}, 0
    if buffered_sets:
        yield _bucket_shingles(buffered_sets, buckets)


def _bucket_shingles(sets: dict[int, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Return one row per bucket, with shingles as 32-bit keys. Key collisions can only cause false positives.

    Two entries are enough to show that a shingle is shared. Any further sets containing it go in ``known_shared``
    and are bucketed by set ID, so a passage that appears in every document does not cause skew.
    """
    hashes = np.concatenate(list(sets.values()))
    set_ids = np.repeat(
        np.fromiter(sets, np.int64), [len(shingles) for shingles in sets.values()]
    )
    order = np.argsort(hashes)
    is_known_shared = np.zeros(len(hashes), bool)
    is_known_shared[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]

    bucket_ids = np.where(
        is_known_shared, set_ids.view(np.uint64), hashes >> np.uint64(32)
    ) % np.uint64(buckets)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_starts = np.flatnonzero(run_starts(bucket_ids[order]))
    sorted_known_shared = is_known_shared[order]
    key_indices = order[~sorted_known_shared]
    key_counts = np.add.reduceat(~sorted_known_shared, bucket_starts)
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]].astype(np.int64),
            "keys": list_array(hashes[key_indices].astype(np.int32), key_counts),
            "owners": list_array(set_ids[key_indices], key_counts),
            "known_shared": list_array(
                set_ids[order[sorted_known_shared]],
                np.add.reduceat(sorted_known_shared, bucket_starts),
            ),
        }
    )


def _find_shared_shingle_owners(packets: pa.Table) -> pa.Table:
    """Emit a set's ID (``owner``) for each shingle in this bucket that it shares with a different set.

    Duplicate documents may cause some shingles to be counted more than once.
    """
    keys = flatten_lists(packets["keys"])
    order = np.argsort(keys)
    set_ids = flatten_lists(packets["owners"])[order]
    key_starts = np.flatnonzero(run_starts(keys[order]))
    is_shared = np.minimum.reduceat(set_ids, key_starts) != np.maximum.reduceat(
        set_ids, key_starts
    )
    shared_set_ids = set_ids[
        np.repeat(is_shared, np.diff(key_starts, append=len(keys)))
    ]
    return pa.table(
        {"owner": np.append(shared_set_ids, flatten_lists(packets["known_shared"]))}
    )
