"""Test that pieces match the tokenizer output and pack into a near-minimal number of sequences within capacity."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import queries
from tallycast.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from tallycast.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, make_edge_case_rows, encode_token_bytes
from tests.support import assert_rows_equal


def expected_pieces(rows, capacity):
    for (doc_id, _), token_bytes in zip(
        rows, encode_token_bytes(rows, queries.PACKING_TOKENIZER, end_id=1)
    ):
        for piece_index, start in enumerate(range(0, len(token_bytes) // 4, capacity)):
            piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
            yield doc_id, piece_index, start, len(piece_bytes) // 4, piece_bytes


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def test_best_two_fit_replaces_smallest_item_with_pair_to_save_a_bin():
    lengths = np.array([4, 3, 3, 4, 3, 3])
    bins, _ = best_two_fit(lengths, 10)
    assert [sorted(lengths[bins == bin_id]) for bin_id in np.unique(bins)] == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_items_are_packed_without_gaps_or_overlaps(sizes):
    lengths = np.array(sizes, np.int64)
    assert count_gapless_sequences(
        zip(*best_two_fit(lengths, 24), lengths), 24
    ) <= math.ceil(2 * sum(sizes) / 24)


def test_rejects_oversized_item():
    with pytest.raises(ValueError, match="between 1 and 10"):
        best_two_fit(np.array([11]), 10)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 255),
        (2, "a " * 256),
        *((doc_id, "tie") for doc_id in range(3, 300)),
    ]
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        end_id=1,
        capacity=256,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"row": pieces_df.piece, "offset": pieces_df.piece}),
        256,
        pool_size=200,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_rows_equal(
        [row[:5] for row in packed_rows], list(expected_pieces(rows, 256))
    )
    assert count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 256
    ) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            queries.training_pieces(make_documents_df(spark, [])), 4096
        ).collect()
        == []
    )


def test_query_packs_within_one_sequence_of_lower_bound(spark, sample_dir, sample_rows):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(sample_rows, 4096)],
    )
    n_sequences = count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert n_sequences <= math.ceil(sum(row.length for row in rows) / 4096) + 1
