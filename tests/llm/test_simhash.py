"""Test SimHash fingerprints and connected components against a brute-force pairwise reference."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallycast.llm import golay, queries, simhash
from tallycast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tallycast.operators.components import connected_components
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    lower,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_rows_equal, create_dataframe


def reference_simhash(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_component_labels(node_ids, fingerprints, max_distance=4):
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(node_ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def test_probe_keys_equal_index_keys_of_all_words_within_radius():
    decoder = golay.Decoder.build(2)
    words = np.random.default_rng(0).integers(1 << 23, size=40)
    for radius in range(3):
        flip_masks = np.array(
            [
                sum(1 << bit for bit in bits)
                for n in range(radius + 1)
                for bits in combinations(range(23), n)
            ]
        )
        for word, keys in zip(words, decoder.keys(words, radius)):
            assert set(keys) == set(decoder.keys(word ^ flip_masks, 0).ravel())
    assert decoder.keys(words, 1).shape[1] == 6


@pytest.mark.parametrize("second_bits", [0, 5, 12])
@pytest.mark.parametrize("distance", [0, 2, 4, 6])
def test_fingerprints_within_hamming_distance_share_a_bucket(distance, second_bits):
    rng = np.random.default_rng(distance)
    decoder = golay.Decoder.build(2 * distance // 3)
    fingerprints = rng.integers(-(2**63), 2**63, 4000)
    flipped_bits = np.argsort(rng.random((len(fingerprints), 64)))[:, :distance]
    index_buckets = golay.cells(
        decoder,
        fingerprints ^ np.bitwise_or.reduce(1 << flipped_bits, axis=1),
        0,
        second_bits,
    )
    assert (
        (
            golay.cells(decoder, fingerprints, distance, second_bits)[:, :, None]
            == index_buckets[:, None]
        )
        .any(axis=(1, 2))
        .all()
    )


def test_links_dense_cluster_and_chain_with_tiling_and_long_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOMES_PER_CELL", 1 / 64)
    rng = np.random.default_rng(0)
    cluster = [
        np.bitwise_or.reduce(1 << rng.choice(np.arange(0, 64, 3), 7))
        for _ in range(700)
    ]
    chain = np.bitwise_xor.accumulate(
        [0x5A5A5A5A5A5A, *(15 << 4 * step for step in range(14))]
    )
    fingerprints = np.unique([*cluster, *chain, *rng.integers(-(2**63), 2**63, 100)])
    nodes_df = create_dataframe(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint bigint"
    )
    edges_df = link_fingerprints(nodes_df, max_distance=4, tile_size=50).cache()
    expected = zip(
        fingerprints.tolist(),
        reference_component_labels(fingerprints, fingerprints.view(np.uint64)),
    )
    assert_rows_equal(
        connected_components(edges_df),
        [pair for pair in expected if pair[0] != pair[1]],
    )
    assert edges_df.count() < 10 * len(fingerprints)
    edges_df.unpersist()


def test_edge_case_fingerprints_and_components_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, prose(1, 900)),
        (2, prose(1, 899).replace("the", "THE") + " end"),
        (3, prose(805)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_component_labels(
        [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows], fingerprints
    )
    assert components[-3:] == [1, 1, 3]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        np.array(fingerprints, np.uint64).view(np.int64).tolist(),
        components,
    )
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows)), list(expected)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    unique_rows = [(1, prose(1)), (1, prose(2)), (4, ""), (None, prose(3))]
    duplicate_rows = [
        (1, prose(1)),
        (2, prose(1)),
        (None, prose(2)),
        (5, None),
        (None, prose(3)),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + unique_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in unique_rows],
    )


def test_empty_input_produces_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_reference(spark, sample_dir, sample_rows):
    doc_ids = [row[0] for row in sample_rows]
    fingerprints = [reference_simhash(row[1]) for row in sample_rows]
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_labels(doc_ids, fingerprints),
    )
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), list(expected))
