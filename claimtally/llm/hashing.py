"""Vectorized 64-bit hashing of words, lines and word n-grams over batches of texts."""

from collections.abc import Iterator, Sequence

import numpy as np

# An odd multiplier: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
LINE_FEED = 0x0A

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def hash_runs(hashes: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Combine each consecutive run of hashes into one order-dependent hash. Runs must be non-empty."""
    positional_hashes = mix64(
        hashes + positions_within_runs(run_lengths).astype(np.uint64) * HASH_BASE
    )
    return np.add.reduceat(positional_hashes, np.cumsum(run_lengths) - run_lengths)


def rolling_hashes(
    hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length, in ascending order, with the hash of the window starting at each position.

    Windows that extend past the end are zero-padded.
    """
    padded = np.append(hashes, np.zeros(max(lengths), np.uint64))
    window_hashes = np.zeros(len(hashes), np.uint64)
    for length in range(1, max(lengths) + 1):
        window_hashes = (
            window_hashes * HASH_BASE + padded[length - 1 : length - 1 + len(hashes)]
        )
        if length in lengths:
            yield length, window_hashes


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def flag_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash also occurs earlier in its group, and whether it also occurs later."""
    keys = hashes + group_ids.astype(np.uint64) * HASH_BASE
    order = np.argsort(keys, kind="stable")
    duplicate_indices = np.flatnonzero(~run_starts(keys[order]))
    has_earlier, has_later = np.zeros((2, len(keys)), bool)
    has_earlier[order[duplicate_indices]] = has_later[order[duplicate_indices - 1]] = (
        True
    )
    return has_earlier, has_later


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the concatenated texts, each terminated by a line feed. ``starts``, ``ends``, ``owners``
    (the text index) and ``hashes`` have one entry per word. ``counts`` holds each text's word count, and
    ``text_starts`` holds each text's byte offset, followed by the length of ``data``.
    """

    def __init__(self, texts: Sequence[bytes]):
        buffer = b"\n".join([*texts, bytes(8)])
        self.data = np.frombuffer(buffer, np.uint8)[:-8]
        self._eight_bytes_at = np.ndarray(len(self.data), "<u8", buffer, strides=(1,))
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self.hash_ranges(self.starts, self.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty byte ranges of ``data``, reading eight bytes at a time."""
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        offsets = np.repeat(starts, block_counts) + 8 * positions_within_runs(
            block_counts
        )
        blocks = (
            self._eight_bytes_at[offsets]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, block_counts) - offsets, 8)]
        )
        return mix64(hash_runs(mix64(blocks), block_counts) + lengths.astype(np.uint64))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.owners)
        )

    def per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries of ``text_indices`` per text, or sum their ``weights`` if given."""
        return np.bincount(text_indices, weights, len(self.counts)).astype(np.int64)
