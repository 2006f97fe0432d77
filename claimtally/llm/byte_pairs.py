"""Byte-level BPE encoding and decoding with a published vocabulary.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning it re-encodes
to the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore does not need to replay merges.
It greedily takes the longest token compatible with the previous one and backtracks at dead ends, visiting each
only once. This runs in linear time, even for a multi-megabyte piece.
"""

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from claimtally.llm.batches import (
    add_library_to_worker_path,
    list_array,
    map_texts,
    slices,
    struct_array,
)
from claimtally.llm.columns import with_struct_fields

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 32
_MAX_CACHED_PAIRS = 1 << 17
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one Base64 token and its rank per line) and the pre-tokenization pattern.

    A rank is both the token's id and its position in the merge order. Every single byte must be a token.
    """

    rank_lines: bytes
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls,
        name: str,
        folder: str | Path | None = None,
        split_pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` file, by default from ``TOKENIZER_DIR``. Executors receive it by broadcast."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        vocabulary = cls(path.read_bytes(), split_pattern)
        if sum(len(token) == 1 for token in vocabulary.ranks()) != 256:
            raise ValueError(f"{path} lacks a token for some byte")
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from token bytes to rank."""
        entries = (
            line.split() for line in self.rank_lines.splitlines() if line.strip()
        )
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text into a ``token_ids`` array, which is empty for null or empty text.

    Special tokens are treated as ordinary text, and invalid UTF-8 bytes are encoded as U+FFFD.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    token_ids = map_texts(
        docs.sparkSession,
        lambda texts: _encode_texts(texts, broadcast_vocab.value),
        "array<int>",
    )
    return with_struct_fields(docs, struct(token_ids.alias("token_ids")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: null if the list is null or any id is null or unknown."""
    add_library_to_worker_path(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_lists(chunk, broadcast_vocab.value)
                for chunk in slices(ids, pc.list_value_length(ids))
            ]
        )

    return df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, keep_ids: bool = True
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, adding checksums for validating training shards.

    Adds ``n_tokens``; ``ids_sha256``, the hex SHA-256 of the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256``, the hex SHA-256 of the decoded bytes; and ``token_ids`` if ``keep_ids`` is set.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: list[bytes]) -> pa.StructArray:
        id_lists = _encode_texts(texts, broadcast_vocab.value)
        return struct_array(
            n_tokens=pc.list_value_length(id_lists).cast(pa.int64()),
            ids_sha256=_sha256_digests(
                ids.values.to_numpy().astype("<u4") for ids in id_lists
            ),
            decoded_sha256=_sha256_digests(
                _decode_lists(id_lists, broadcast_vocab.value).to_pylist()
            ),
            **({"token_ids": id_lists} if keep_ids else {}),
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", token_ids array<int>" if keep_ids else ""
    )
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, encode_and_decode, schema)
    )


class _PieceCache(dict):
    """Cache of encoded short pieces. It is cleared when full, since frequent pieces quickly repopulate it."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode_piece(piece)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class Encoder:
    """BPE encoder for one vocabulary. Bytes are stored as Latin-1 text so the Aho-Corasick automaton can index them."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = regex.compile(vocabulary.split_pattern).findall
        self._ids = {
            token.decode("latin-1"): rank for token, rank in vocabulary.ranks().items()
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        reachable = self._recover_merges()

        self._length = [0] * (max(reachable.values()) + 1)
        self._next_shorter = [_NONE] * len(self._length)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), _NONE
            )
            self._length[token] = len(text)
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)
        self._encoded = _PieceCache(self._encode_piece)

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text, packed as 32-bit integers."""
        return b"".join(
            map(self._encoded.__getitem__, self._split(text, concurrent=False))
        )

    def _recover_merges(self) -> dict[str, int]:
        """Record the pair each token is merged from, and return the tokens reachable through merges."""
        reachable = {text: token for text, token in self._ids.items() if len(text) == 1}
        for text, token in sorted(self._ids.items(), key=lambda entry: entry[1]):
            for split_at in range(1, len(text)):
                pair = reachable.get(text[:split_at], _NONE), reachable.get(
                    text[split_at:], _NONE
                )
                if _NONE not in pair and self._stay_apart(*pair):
                    reachable[text], self._parts[token], self._merged[pair] = (
                        token,
                        pair,
                        token,
                    )
                    break
        return reachable

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse order, checking that no merge across the boundary would have applied first.
        """
        rank_limit = float("inf")
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        if text in self._ids:
            return array("i", [self._ids[text]]).tobytes()
        lengths = self._length
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        longest_match = [_NONE] * (len(text) + 1)
        for last_index, token in self._automaton.iter(text):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        is_dead_end = bytearray(len(longest_match))
        position, token = 0, longest_match[0]
        while token != _NONE:
            end = position + lengths[token]
            if not is_dead_end[end] and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif next_shorter[token] != _NONE:
                token = next_shorter[token]
            else:
                is_dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]
        return array("i", tokens).tobytes()


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the worker's cached encoder, so its lookup tables and memoized results are reused across tasks."""
    return Encoder(vocabulary)


@lru_cache(maxsize=1)
def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _sha256_digests(values: Iterable[bytes | np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )


def _encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    encoder = _get_encoder(vocabulary)
    ids_by_text = {
        text: encoder.encode(text.decode(errors="replace"))
        for text in dict.fromkeys(texts)
    }
    packed = [ids_by_text[text] for text in texts]
    return list_array(
        np.frombuffer(b"".join(packed), np.int32),
        np.array([len(ids) // 4 for ids in packed]),
    )


def _decode_lists(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    tokens = _tokens_by_id(vocabulary)
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    decoded = pc.binary_join(
        list_array(
            tokens.take(valid_ids),
            pc.list_value_length(id_lists).fill_null(0).to_numpy(),
        ),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)
