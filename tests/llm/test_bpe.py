"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import random
import struct

import duckdb
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecast.llm import queries
from tablecast.llm.bpe import SPLIT_PATTERN, BytePairEncoding
from tablecast.llm.bpe.codec import Codec
from tests.helpers import run_duckdb, make_df

ALPHABET = " \n\t\r\x1c\x85\xa0\u2003'stlrev1٣é\u0301世😀!\x00"


def make_tiktoken_encoder(encoding):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": encoding.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


def make_codec(encoding):
    return Codec(
        encoding.ranks, encoding.merges(), duckdb.connect(config={"threads": 1})
    )


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.load("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def expected_ids(encoding):
    return make_tiktoken_encoder(encoding)


@pytest.fixture(scope="module")
def codec(encoding):
    return make_codec(encoding)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(ALPHABET), min_size=1, max_size=30))
def test_mixed_unicode_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_words_match_tiktoken(codec, expected_ids):
    rng = random.Random(8)
    texts = [
        "a" * 100_001,
        "b" + "a" * 999,
        " " * 5_000,
        "-" * 3_333,
        "ha" * 2_000,
        "." * 73,
    ]
    alphabets = ("ab", "etaoinshr", "世界あ", "019")
    texts += ["".join(rng.choices(alphabet, k=5_000)) for alphabet in alphabets]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_shuffled_ranks_and_cascading_merges_match_tiktoken():
    rng = random.Random(9)
    tokens = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(150)}
    merge_chain = "".join(map(chr, range(0x410, 0x450))) + "".join(
        map(chr, range(0x3B1, 0x3C9))
    )
    pairs = [merge_chain[i : i + 2] for i in reversed(range(len(merge_chain) - 1))]
    ranked_tokens = [*rng.sample(sorted(tokens), len(tokens)), *merge_chain, *pairs]
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in ranked_tokens
    ]
    encoding = BytePairEncoding({token: rank for rank, token in enumerate(vocab)})
    texts = ["".join(rng.choices("abc", k=length)) for length in range(1, 300, 3)]
    texts += [merge_chain, merge_chain[:-1]]
    actual = make_codec(encoding).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_tiktoken_encoder(encoding), texts))


def test_column_functions_handle_null_empty_and_unknown_input(
    spark, encoding, expected_ids
):
    texts = [None, "", "It's <|endoftext|> déjà vu", "It's <|endoftext|> déjà vu"]
    df = make_df(spark, "text string", *zip(texts)).coalesce(1)
    df = df.withColumn("ids", encoding.encode("text"))
    for text, ids, decoded in df.withColumn("back", encoding.decode("ids")).collect():
        assert (ids, decoded.decode()) == (expected_ids(text or ""), text or "")

    ids_df = make_df(
        spark, "ids array<int>", (None,), ([64, 10**6],), ([None],)
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(encoding.decode("ids")).collect()] == [
        b"",
        None,
        None,
    ]
    assert (
        make_df(spark, "text string").select(encoding.round_trip("text")).collect()
        == []
    )


def test_document_token_counts_and_digests_match_tiktoken(
    spark, small_data, expected_ids
):
    expected = []
    for doc in run_duckdb(
        small_data, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist():
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert (
        sorted(map(tuple, queries.document_tokens(spark, small_data).collect()))
        == expected
    )
