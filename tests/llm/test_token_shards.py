"""Test wavelet matrices against NumPy arrays, and token shards against the reference tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemirror.llm.defaults import TOKENIZER
from casemirror.llm.queries import token_shard_digests
from casemirror.llm.token_ids import WordwiseEncoder
from casemirror.llm.token_shards import write_token_shards
from casemirror.llm.vocabulary import resolve_tokenizer_file
from casemirror.llm.wavelet import WaveletMatrix, build_bit_planes
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_documents
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordwiseEncoder(
        resolve_tokenizer_file(TOKENIZER).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize(
    "size, levels", [(0, 3), (1, 1), (511, 2), (512, 16), (513, 5), (5_000, 17)]
)
def test_wavelet_matrix_queries_match_numpy(size, levels):
    values = np.random.default_rng(size).zipf(1.3, size) % 2**levels
    matrix = WaveletMatrix(build_bit_planes(values, levels), size)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, 1, 2**levels - 1, 2**levels, *values[:5].tolist()}:
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == (values == value).sum()
        assert (
            matrix.count(value, size // 3, size // 2)
            == (values[size // 3 : size // 2] == value).sum()
        )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text("   \n\n\t\r\x0b\x1c\x85\xa0  　asZ'1.,éàß日の👍", max_size=14)
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_documents_round_trip_through_shards_in_id_order(spark, tmp_path, plain_ids):
    long_records = [(2**40, generate_text(1, 60_000)), (2**41, "x" * 200_000)]
    records = [
        (None, "no id"),
        (-5, "a"),
        (-5, "b"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        *long_records,
    ]
    token_arrays = [np.array([*plain_ids(text), 0], "<u4") for _, text in records]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(records, starts, token_arrays)
    ]
    result_df = token_shard_digests(spark, write_documents(tmp_path, records[::-1]))
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert token_shard_digests(spark, write_documents(tmp_path, [])).isEmpty()


def test_tokens_are_fetched_counted_and_located_across_shards(
    spark, tmp_path, plain_ids
):
    records = [(3 * i, generate_text(i, 40)) for i in range(200)]
    path = tmp_path / "corpus [1]"
    df = documents(spark, tmp_path, records)
    shards = write_token_shards(
        df,
        str(path),
        resolve_tokenizer_file(TOKENIZER),
        end_id=50_256,
        shard_tokens=1_000,
    )
    occurrences = [
        (doc_id, offset, token)
        for doc_id, text in records
        for offset, token in enumerate([*plain_ids(text), 50_256])
    ]
    tokens = [token for _, _, token in occurrences]

    assert (
        len(list((path / "shards").glob("*.zstd.parquet")))
        == shards.shards().count()
        > 16
    )
    assert sorted(rows(shards.tokens(900, 4_000))) == list(enumerate(tokens))[900:4_000]
    assert dict(rows(shards.counts([50_256, tokens[5], 7]))) == {
        50_256: 200,
        tokens[5]: tokens.count(tokens[5]),
        7: 0,
    }
    expected = [
        (doc_id, offset, position)
        for position, (doc_id, offset, token) in enumerate(occurrences)
        if token == tokens[5]
    ]
    assert sorted(rows(shards.occurrences(tokens[5]))) == expected


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_shards(
            documents(spark, tmp_path, []),
            str(tmp_path / "out"),
            resolve_tokenizer_file("word_bpe_49k.json"),
        )
