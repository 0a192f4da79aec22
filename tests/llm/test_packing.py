"""Test packing plans against reference bin packers, and the document pack/unpack round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemirror.llm.defaults import TOKENIZER
from casemirror.llm.linear_grouping import best_fit, plan_layouts, round_up_lengths
from casemirror.llm.packing import PackingSettings, pack_documents, place_pieces
from casemirror.llm.queries import packed_pieces
from casemirror.llm.vocabulary import resolve_tokenizer_file
from casemirror.sources.tables import literal_rows
from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_documents
from tests.support import NO_BROADCAST_CONF, to_multiset, read_records


@pytest.fixture(scope="module")
def plain_pieces():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER)))
    tokenizer.encode_special_tokens = True

    def split_into_pieces(text, capacity):
        """Return the start offset and serialized token IDs of each piece, splitting from the end of the text."""
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        spans = [(max(0, end - capacity), end) for end in range(len(ids), 0, -capacity)]
        return [
            (start, np.array(ids[start:end], "<u4").tobytes())
            for start, end in reversed(spans)
        ]

    return split_into_pieces


def check_and_count_sequences(layouts, histogram, capacity):
    """Assert that the layouts match the histogram exactly and fit the capacity, then return the sequence count."""
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.load <= capacity and layout.sequences > 0
        packed_counts.update(
            {
                length: count * layout.sequences
                for length, count in layout.lengths.items()
            }
        )
    assert packed_counts == Counter(histogram)
    return sum(layout.sequences for layout in layouts)


def assert_gapless(placements, capacity):
    spans_by_sequence = defaultdict(list)
    for row in placements:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(spans_by_sequence)


def test_groups_have_equal_size_and_round_up_to_max_length():
    assert round_up_lengths({9: 1, 8: 3, 6: 1, 5: 4}, groups=3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 6: 1, 5: 1},
        5: {5: 3},
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_histogram_best_fit_matches_sequential_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= 30
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    layouts = best_fit([], Counter(lengths), 30)
    assert sorted(
        layout.load for layout in layouts for _ in range(layout.sequences)
    ) == sorted(loads)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)),
    st.integers(0, 60),
    st.integers(1, 40),
)
def test_plan_packs_each_piece_exactly_once(histogram, small_length, num_groups):
    layouts = plan_layouts(histogram, 60, small_length, num_groups)
    assert (
        check_and_count_sequences(layouts, histogram, 60) <= sum(histogram.values())
        and len(layouts) <= num_groups + 4 * 60
    )


@pytest.mark.parametrize("seed", range(10))
def test_small_inputs_pack_within_one_sequence_of_optimal(seed):
    def count_next_fit_bins(lengths):
        loads = [0]
        for length in lengths:
            loads[-1:] = (
                [loads[-1] + length]
                if loads[-1] + length <= 100
                else [loads[-1], length]
            )
        return len(loads)

    lengths = random.Random(seed).choices(range(15, 70), k=7)
    num_sequences = check_and_count_sequences(
        plan_layouts(Counter(lengths), 100, 25, 4), Counter(lengths), 100
    )
    assert num_sequences <= min(map(count_next_fit_bins, permutations(lengths))) + 1


def test_plan_is_near_optimal_on_best_fit_worst_case():
    histogram = {516: 6 * 10**9, 264: 6 * 10**9, 260: 6 * 10**9, 248: 12 * 10**9}
    assert (
        check_and_count_sequences(best_fit([], histogram, 1024), histogram, 1024)
        == 11 * 10**9
    )
    assert (
        check_and_count_sequences(
            plan_layouts(histogram, 1024, 200, 5), histogram, 1024
        )
        <= 9 * 10**9 + 1
    )


def test_sample_table_matches_reference_tokenizer_and_packs_with_minimal_waste(
    spark, sample_dir, plain_pieces
):
    result_df = packed_pieces(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    expected = [
        (record["doc_id"], piece_index, start, len(ids) // 4, zlib.crc32(ids))
        for record in read_records(sample_dir, "documents")
        for piece_index, (start, ids) in enumerate(plain_pieces(record["text"], 1024))
    ]
    assert to_multiset(result_df.drop("sequence_id", "offset")) == to_multiset(expected)
    assert (
        assert_gapless(result_df.collect(), 1024)
        <= 1.005 * sum(piece[3] for piece in expected) / 1024
    )


def test_edge_case_documents_round_trip_through_packing(spark, tmp_path, plain_pieces):
    boundary_records = [(20, " a" * 15), (21, " a" * 16), (22, " a" * 31)]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        *boundary_records,
        *[(None, "same"), (30, "twice")] * 2,
    ]
    df = documents(spark, tmp_path, records)
    packing_settings = PackingSettings(capacity=16, groups=3)
    sequences = pack_documents(
        df, resolve_tokenizer_file(TOKENIZER), 2, packing_settings
    ).collect()
    assert all(
        len(row.ids) == 4 * sum(piece.length for piece in row.pieces) <= 4 * 16
        for row in sequences
    )
    unpacked = [
        (doc_id, start, row.ids[4 * offset : 4 * (offset + length)])
        for row in sequences
        for offset, length, doc_id, start in row.pieces
    ]
    assert to_multiset(unpacked) == to_multiset(
        [
            (doc_id, *piece)
            for doc_id, text in records
            for piece in plain_pieces(text, 16)
        ]
    )
    assert packed_pieces(spark, write_documents(tmp_path, [])).isEmpty()


def test_handles_skewed_lengths_and_conflicting_column_names(spark):
    records = [(7 if i % 3 else i % 100 + 1, "a", "b", "c") for i in range(3_000)]
    pieces_df = literal_rows(
        spark, records, "length int, row string, number string, offset string"
    )
    with support.settings(spark, NO_BROADCAST_CONF):
        placements = place_pieces(pieces_df, PackingSettings(capacity=100)).collect()
    assert to_multiset([row[:3] for row in placements]) == to_multiset(
        [record[:3] for record in records]
    )
    assert (
        assert_gapless(placements, 100)
        <= 1.01 * sum(record[0] for record in records) / 100
    )
    with pytest.raises(ValueError, match="from 1 to 50"):
        place_pieces(pieces_df, PackingSettings(capacity=50))
