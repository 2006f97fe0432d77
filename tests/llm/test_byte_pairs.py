import base64
import hashlib
import os
import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtally.llm import queries
from claimtally.llm.byte_pairs import Encoder, Vocabulary, decode, encode
from tests.llm.corpus import documents, make_edge_case_documents, sample_rows
from tests.support import assert_same_rows, make_df, rows_of, sample_dir

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "", pat_str=vocabulary.split_pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_token_ids(encoder: Encoder, text: str) -> list[int]:
    return np.frombuffer(encoder.encode(text), np.int32).tolist()


def make_vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(queries.VOCABULARY_FILE)


@pytest.fixture(
    scope="module", params=[queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request) -> tuple[Encoder, tiktoken.Encoding]:
    vocabulary = Vocabulary.read(request.param)
    return Encoder(vocabulary), make_tiktoken_encoding(vocabulary)


@settings(max_examples=500, deadline=None)
@given(
    st.text()
    | st.text("ab= \n\t'sé0\x1c\x85\u00a0", max_size=200)
    | st.text("etaoinshr", max_size=300)
)
def test_arbitrary_text_matches_tiktoken(encoders, text):
    assert encode_token_ids(encoders[0], text) == encoders[1].encode_ordinary(text)


def test_all_assigned_code_points_match_tiktoken(encoders):
    chars = map(chr, range(sys.maxunicode + 1))
    text = "".join(
        f"  {char}'s"
        for char in chars
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    )
    assert encode_token_ids(encoders[0], text) == encoders[1].encode_ordinary(text)


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_heavy_vocabularies_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    for _ in range(40):
        ids = make_tiktoken_encoding(make_vocabulary(tokens)).encode_ordinary(
            "".join(rng.choices("aab", k=60))
        )
        merge_index = rng.randrange(len(ids) - 1)
        tokens.append(tokens[ids[merge_index]] + tokens[ids[merge_index + 1]])
    vocabulary = make_vocabulary([*tokens, b"ccc"])
    text = (
        " ".join(
            "".join(rng.choices("aab", k=rng.randrange(1, 80))) for _ in range(200)
        )
        + "\nccc\ncccc"
    )
    assert encode_token_ids(Encoder(vocabulary), text) == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary(text)


def test_edge_case_documents_round_trip(spark, vocabulary):
    rows = [*make_edge_case_documents(), (1, "<|endoftext|> it's   2024!\n\n")]
    reference_encoder = make_tiktoken_encoding(vocabulary)
    actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.decoded == (row.text or "").encode()
        assert row.token_ids == reference_encoder.encode_ordinary(row.text or "")


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert (
        decode(encode(docs, vocabulary), vocabulary).select("decoded").first()[0]
        == "a\ufffdb".encode()
    )


def test_null_and_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[], None, [64, None], [-1], [10**6], [64, 65]]
    decoded = decode(
        make_df(spark, "token_ids array<int>", [(ids,) for ids in token_id_lists]),
        vocabulary,
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"",
        None,
        None,
        None,
        None,
        b"ab",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "few.tiktoken").write_bytes(make_vocabulary([b"a", b"b"]).rank_lines)
    with pytest.raises(ValueError, match="lacks a token"):
        Vocabulary.read("few.tiktoken", tmp_path)


def test_sample_digests(spark, vocabulary):
    reference_encoder = make_tiktoken_encoding(vocabulary)
    expected = []
    for row in sample_rows("documents"):
        ids = np.array(reference_encoder.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        rows_of(queries.token_round_trip(spark, sample_dir("sf0.01"))), expected
    )
