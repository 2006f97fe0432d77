"""Extract hashed character n-gram features for the language and toxicity models."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from claimtally.llm.hashing import run_starts

_BOUNDARY = 0x20
_CHARS_AT_ONCE = 1 << 19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseCounts:
    """A count matrix in CSR format: the ``features`` and ``counts`` of text i span ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its features."""
        return np.repeat(row_values, np.diff(self.bounds), axis=0)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text."""
        is_nonempty = np.diff(self.bounds) > 0
        sums = np.zeros(len(is_nonempty))
        sums[is_nonempty] = np.add.reduceat(
            values, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def times(self, values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply this sparse matrix, with ``values`` as its entries, by a dense matrix with one row per feature."""
        product = np.zeros((len(self.bounds) - 1, matrix.shape[1]), matrix.dtype)
        for row, (start, end) in enumerate(
            zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())
        ):
            product[row] = values[start:end] @ matrix.take(
                self.features[start:end], axis=0
            )
        return product


@dataclass(frozen=True)
class CharNgrams:
    """Vectorizer for character n-grams of the given ``lengths`` within lowercased words, hashed to ``bits`` bits.

    A word is a run of characters in the Unicode ``categories``, padded with a boundary marker on each side.
    """

    lengths: Sequence[int]
    bits: int
    categories: str

    def bags(self, texts: Sequence[bytes]) -> SparseCounts:
        """Count the n-grams in each full text. Long texts are processed one window at a time to bound memory use."""
        padded_texts = [f"{text.decode(errors='replace')} " for text in texts]
        joined = "".join([" ", *padded_texts])
        offsets = np.cumsum([0, *map(len, padded_texts)])
        key_type = np.min_scalar_type(len(texts) << max(self.bits, 16)).type
        text_keys = np.arange(len(texts) + 1, dtype=key_type) << key_type(self.bits)

        keys = np.empty(0, key_type)
        counts = np.empty(0, np.int64)
        for start in range(0, offsets[-1], _CHARS_AT_ONCE):
            # An n-gram that starts at the boundary before a text belongs to that text.
            owners = np.repeat(
                text_keys[:-1], np.diff(offsets.clip(start, start + _CHARS_AT_ONCE))
            )
            new_keys = np.sort(
                self._keys(
                    joined[start : start + len(owners) + max(self.lengths)], owners
                )
            )
            run_offsets = np.flatnonzero(run_starts(new_keys))
            keys = np.append(keys, new_keys[run_offsets])
            counts = np.append(counts, np.diff(run_offsets, append=len(new_keys)))
            if start:
                order = np.argsort(keys, kind="stable")
                run_offsets = np.flatnonzero(run_starts(keys[order]))
                keys = keys[order[run_offsets]]
                counts = np.add.reduceat(counts[order], run_offsets)
        features = (keys & key_type((1 << self.bits) - 1)).astype(np.int32)
        return SparseCounts(
            np.searchsorted(keys, text_keys), features, counts.astype(np.float32)
        )

    def _keys(self, window: str, owners: np.ndarray) -> np.ndarray:
        """Return a packed (text index, feature) key for each n-gram starting in the first ``len(owners)`` positions."""
        padded = window.ljust(len(owners) + max(self.lengths))
        chars = _build_case_fold_table(self.categories).take(
            np.frombuffer(padded.encode("utf-32-le"), "<u4")
        )
        is_word_char = chars != _BOUNDARY
        keys = []
        hashes = np.zeros(len(owners), np.uint32)
        within_word = is_word_char[: len(owners)].copy()
        for length in range(1, max(self.lengths) + 1):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ chars[length - 1 :][: len(owners)]
            ) * _HASH_MULTIPLIER
            if length == 2:
                within_word |= is_word_char[1:][: len(owners)]
            elif length > 2:
                within_word &= is_word_char[length - 2 :][: len(owners)]
            if length in self.lengths:
                keys.append(
                    (owners | hashes >> np.uint32(32 - self.bits)).compress(within_word)
                )
        return np.concatenate(keys)


@cache
def _build_case_fold_table(categories: str) -> np.ndarray:
    """Map each code point to its lowercase form if it is in ``categories``, otherwise to the boundary marker."""
    chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in categories
            else _BOUNDARY
        )
        for char in chars
    )
    return np.fromiter(folded, np.uint32)
