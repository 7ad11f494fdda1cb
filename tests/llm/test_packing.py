"""Tests for best-fit sequence packing."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    packed,
    random_text,
    count_row_values,
    with_conflicting_columns,
)
from tests.support import records
from tickmood.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from tickmood.llm.queries import best_fit_packing
from tickmood.llm.vocabulary import tokenizer_file
from tickmood.sources.tables import literal_table


def reference_pieces(ids, capacity):
    """Split token ids into pieces starting from the end; return (index, start, ids) for each."""
    end_offsets = sorted(range(len(ids), 0, -capacity))
    return [
        (index, start, tuple(ids[start:end]))
        for index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
    ]


def sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    return list(lengths.values())


def test_sample_is_packed_losslessly_with_high_utilization(
    spark, sample_dir, sample_texts, library_ids
):
    rows = records(best_fit_packing(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(
        (doc_id, piece, start, len(ids), zlib.crc32(packed(ids)))
        for doc_id, text in sample_texts.items()
        for piece, start, ids in reference_pieces([*library_ids(text), 2], 1024)
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 1024
    assert sum(lengths) > 0.97 * 1024 * len(lengths)


@given(st.integers(1, 40), st.data())
def test_tree_bin_selection_matches_linear_search(capacity, data):
    packer, loads = BestFitPacker(capacity), []
    for length in data.draw(st.lists(st.integers(1, capacity), max_size=60)):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads += [] if best_fit_load else [0]
        bin_index, offset = packer.place(length)
        assert offset == loads[bin_index] == best_fit_load
        loads[bin_index] += length


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="cannot be packed"):
        BestFitPacker(8).place(9)


def test_packs_longest_pieces_first_and_preserves_other_columns(spark):
    rows = [
        (doc_id, 0, length, -1) for doc_id, length in enumerate([2, 5, 4, 7, 1, 3, 5])
    ]
    pieces_df = literal_table(
        spark, rows, "doc_id long, piece int, length long, offset long"
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), capacity=10)
    placements = [(2, 4), (1, 0), (2, 0), (0, 0), (2, 6), (0, 7), (1, 5)]
    expected = {
        (doc_id, *placement, "shard"): 1 for doc_id, placement in enumerate(placements)
    }
    assert (
        count_row_values(packed_df, "doc_id", "sequence_id", "offset", "shard")
        == expected
    )


def test_edge_case_and_long_documents_round_trip_through_sequences(spark, library_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " a" * 15),
        (21, " a" * 16),
        (22, random_text(30_000, 1)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(), 16, 2, shard_pieces=4
    )
    actual = Counter()
    for sequence in records(assemble_sequences(packed_df)):
        ids, byte_offsets = sequence["ids"], [
            4 * offset for offset in sequence["offsets"]
        ]
        assert len(ids) <= 4 * 16
        pieces = (
            ids[start:end]
            for start, end in zip(byte_offsets, [*byte_offsets[1:], None])
        )
        actual.update(zip(sequence["doc_ids"], pieces))
    assert actual == Counter(
        (doc_id, packed(ids))
        for doc_id, text in rows
        for *_, ids in reference_pieces([*library_ids(text), 2], 16)
    )


def test_empty_input_returns_no_rows(spark):
    assert not count_row_values(
        pack_documents(documents(spark, []), tokenizer_file(), 16, 2), "*"
    )
