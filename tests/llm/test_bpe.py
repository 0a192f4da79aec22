"""Tests for byte-level BPE: parity with tiktoken on unsplit texts, and encode/decode round trips."""

from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casemirror.llm.bpe import SPLIT_PATTERN, BytePairCodec, split_at_safe_boundaries
from casemirror.llm.defaults import RANKS
from casemirror.llm.queries import bpe_round_trip
from casemirror.llm.vocabulary import read_ranks, resolve_tokenizer_file
from casemirror.sources.tables import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_documents
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def plain_ids():
    ranks = read_ranks(resolve_tokenizer_file(RANKS))
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.text("   \n\n\t\r\x0b\x1c\x85\xa0 as'1.é日", max_size=30), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_token_ids(plain_ids, text, length):
    assert [
        token
        for chunk in split_at_safe_boundaries(text, length)
        for token in plain_ids(chunk)
    ] == plain_ids(text)


def test_round_trip_digests_match_unsplit_reference(spark, tmp_path, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        "ab" * 80_000,
        "日本語、" * 40_000,
    ]
    records = [*enumerate(texts), (None, "same"), (None, "same")]

    def compute_digests(text):
        ids = plain_ids(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = bpe_round_trip(spark, write_documents(tmp_path, records))
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, *compute_digests(text or "")) for doc_id, text in records]
    )
    assert bpe_round_trip(spark, write_documents(tmp_path, [])).isEmpty()


def test_minimum_part_length_preserves_token_ids(spark, plain_ids):
    text_df = literal_rows(spark, [[text] for text in EDGE_CASE_TEXTS], "text string")
    actual = rows(
        text_df.select(
            BytePairCodec(resolve_tokenizer_file(RANKS), part_length=1).encode("text")
        )
    )
    assert actual == [(plain_ids(text or ""),) for text in EDGE_CASE_TEXTS]


def test_decode_returns_raw_bytes_for_partial_utf8_and_long_whitespace(
    spark, plain_ids
):
    codec = BytePairCodec(resolve_tokenizer_file(RANKS))
    spaces = " " * 1_100_000 + "x"
    ids_df = literal_rows(
        spark, [[plain_ids("👍")[:1]], [[]], [None]], "ids array<int>"
    )
    assert rows(ids_df.select(codec.decode("ids"))) == [
        ("👍".encode()[:3],),
        (b"",),
        (None,),
    ]
    text_df = literal_rows(spark, [[spaces]], "text string")
    assert rows(text_df.select(codec.decode(codec.encode("text")))) == [
        (spaces.encode(),)
    ]


def test_long_text_without_safe_boundaries_matches_tiktoken(spark, plain_ids):
    # These characters are letters or digits only in the newest Unicode tables.
    unicode_texts = [
        f"{'ab,' * 40_000}{chr(code_point)}'s"
        for code_point in (0x33479, 0x11DE0, 0x1E6C0)
    ]
    suffixes = ["", "x", " x", "\n", "\x1c", "'s", "\u3000!"]
    whitespace_texts = [
        f"{prefix}{space * 60_000}{suffix}"
        for prefix in ("", "a")
        for space in (" ", "\xa0", "\n ")
        for suffix in suffixes
    ]
    text_df = literal_rows(
        spark, [[text] for text in unicode_texts + whitespace_texts], "text string"
    )
    actual = rows(
        text_df.select(BytePairCodec(resolve_tokenizer_file(RANKS)).encode("text"))
    )
    assert [
        ids == plain_ids(text)
        for (ids,), text in zip(actual, unicode_texts + whitespace_texts, strict=True)
    ] == [True] * len(actual)
