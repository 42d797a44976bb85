"""Test the GRU language model against a sequential reference, exact word counts, and held-out text."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tallycast.llm import gated_network, lm_vocabulary, queries
from tallycast.llm.gated_network import END_TOKEN_ID, Network
from tallycast.llm.lm_scoring import ModelSettings, score_with_language_model
from tallycast.llm.lm_vocabulary import build_vocabulary
from tallycast.llm.words import sizes_to_offsets
from tests.llm.corpora import make_documents_df, lower, make_edge_case_rows, prose
from tests.support import assert_rows_equal

SMALL_MODEL_SETTINGS = ModelSettings(
    cells=8, classes=4, head_words=20, shard_tokens=9000, stages=2, min_updates=30
)


def make_random_network():
    network = Network.untrained(np.ones((3, 3)), cells=4)
    return network._replace(
        weights=np.random.default_rng(0).normal(0, 0.5, network.weights.shape)
    )


def reference_sequential_score(network, text):
    layers = network.layers()
    state = np.zeros(network.cells)
    log_likelihood = 0.0
    for prev_unit, unit in zip([END_TOKEN_ID, *text], text):
        input_proj = layers.inputs[:, prev_unit]
        hidden_proj = state @ layers.recurrent
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        for layer, target in (
            (network.side, unit // network.side),
            divmod(unit, network.side),
        ):
            exp_logits = np.exp(
                layers.outputs[layer] @ state + layers.biases[layer, :, 0]
            )
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


def reference_count_based_scores(rows, is_training):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), ""] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if is_training(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    for (doc_id, _), doc_tokens in zip(rows, tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


def test_hidden_state_persists_across_windows_and_resets_between_texts():
    rng = np.random.default_rng(1)
    network = make_random_network()
    lengths = [
        0,
        1,
        31,
        32,
        33,
        200,
        *rng.integers(6, size=gated_network.TRAIN_BATCH_SIZE),
    ]
    texts = [[*rng.integers(1, 9, length).tolist(), END_TOKEN_ID] for length in lengths]
    units = np.concatenate(texts).astype(np.uint16)
    offsets = sizes_to_offsets(list(map(len, texts)))
    expected = [reference_sequential_score(network, text) for text in texts]
    assert gated_network.log_likelihoods(network, units, offsets) == pytest.approx(
        expected
    )


def test_long_text_needs_few_windows_after_short_texts_finish(monkeypatch):
    rng = np.random.default_rng(5)
    network = make_random_network()
    lengths = [3000, *rng.integers(6, size=1100)]
    texts = [[*rng.integers(1, 9, length).tolist(), END_TOKEN_ID] for length in lengths]
    monkeypatch.setattr(
        gated_network, "_predict", predict_spy := Mock(wraps=gated_network._predict)
    )
    scores = gated_network.log_likelihoods(
        network, np.concatenate(texts), sizes_to_offsets(list(map(len, texts)))
    )
    assert scores == pytest.approx(
        [reference_sequential_score(network, text) for text in texts]
    )
    assert (
        predict_spy.call_count
        == math.ceil(len(texts) / gated_network.SCORING_BATCH_SIZE) + 1
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = make_random_network()
    window = (
        *rng.integers(9, size=(2, 7, 5)).astype(np.uint16),
        rng.normal(0, 0.5, (5, 4)),
    )
    _, gradient, _ = gated_network.loss_and_gradient(network, *window)
    for delta in rng.normal(0, 1e-6, (10, len(gradient))):
        perturbed = (
            network._replace(weights=network.weights + sign * delta) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gated_network.loss_and_gradient(net, *window)[0] for net in perturbed
        )
        assert gradient @ delta == pytest.approx((loss_plus - loss_minus) / 2, rel=1e-5)


def make_hierarchical_network(n_units):
    network = Network.untrained(1 / np.arange(1, n_units + 1), cells=4, side=3)
    return network._replace(
        weights=np.random.default_rng(0).normal(0, 0.5, network.weights.shape)
    )


def compute_unit_probabilities(network):
    prev_unit = np.array([[5]])
    state = np.full((1, network.cells), 0.3, network.weights.dtype)
    units = np.arange(len(network.paths.slots)).reshape(-1, 1, 1)
    return [
        math.exp(-gated_network.loss_and_gradient(network, prev_unit, unit, state)[0])
        for unit in units
    ]


def test_hierarchical_softmax_initializes_to_priors_and_sums_to_one():
    masses = np.random.default_rng(3).pareto(1, 60) + 1
    assert compute_unit_probabilities(
        Network.untrained(masses, 4, side=3)
    ) == pytest.approx(masses / masses.sum(), rel=1e-5)
    assert sum(
        compute_unit_probabilities(make_hierarchical_network(60))
    ) == pytest.approx(1)


def test_hierarchical_softmax_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    network = make_hierarchical_network(60)
    window = (*rng.integers(60, size=(2, 7, 5)), rng.normal(0, 0.5, (5, 4)))
    _, gradient, _ = gated_network.loss_and_gradient(network, *window)
    for delta in rng.normal(0, 1e-6, (10, len(gradient))):
        perturbed = (
            network._replace(weights=network.weights + sign * delta) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gated_network.loss_and_gradient(net, *window)[0] for net in perturbed
        )
        assert gradient @ delta == pytest.approx((loss_plus - loss_minus) / 2, rel=1e-5)


@pytest.mark.parametrize("cells", [1, 2, 5])
def test_gradient_is_correct_for_odd_and_even_hidden_sizes(cells):
    rng, network = np.random.default_rng(6), Network.untrained(
        1 / np.arange(1, 61), cells, side=3
    )
    network = network._replace(weights=rng.normal(0, 0.5, network.weights.shape))
    window = (*rng.integers(60, size=(2, 7, 40)), rng.normal(0, 0.5, (40, cells)))
    _, gradient, _ = gated_network.loss_and_gradient(network, *window)
    for delta in rng.normal(0, 1e-6, (10, len(gradient))):
        perturbed = (
            network._replace(weights=network.weights + sign * delta) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gated_network.loss_and_gradient(net, *window)[0] for net in perturbed
        )
        assert gradient @ delta == pytest.approx((loss_plus - loss_minus) / 2, rel=1e-5)


def test_small_subnetwork_scores_text_like_full_network():
    network = make_hierarchical_network(100_000)
    text = np.array([7, 99_999, 512, 7, 40_000, END_TOKEN_ID])
    offsets = np.array([0, 6])
    units, local_ids = np.unique(text, return_inverse=True)
    subnetwork, _ = network.part(units)
    assert len(subnetwork.weights) < len(network.weights) / 1000
    expected = gated_network.log_likelihoods(network, text, offsets)
    assert gated_network.log_likelihoods(
        subnetwork, local_ids, offsets
    ) == pytest.approx(expected)


def test_scores_are_independent_of_default_parallelism(spark, monkeypatch):
    corpus = make_documents_df(spark, [(seed, prose(seed)) for seed in range(30)])
    scores = []
    for cores in (1, 3):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        scored_df = score_with_language_model(
            corpus,
            F.lit(True),
            replace(SMALL_MODEL_SETTINGS, shard_tokens=300, min_word_count=2),
        )
        scores.append([row.score for row in scored_df.orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_unit_mass_includes_its_words_and_one_unseen_word(spark):
    corpus = make_documents_df(spark, [(seed, prose(seed)) for seed in range(20)])
    units = build_vocabulary(corpus, n_units=16, head_size=10_000).units
    word_masses = np.bincount(units.head_units, units.head_counts + 1, 16)
    assert (units.masses - word_masses).tolist() == [0] * 8 + [1] * 8


@pytest.mark.parametrize("size", [1, 4, 5, 50])
def test_head_vocabulary_has_end_token_and_top_frequent_or_short_words(spark, size):
    text = " ".join([*"aaaaa", *"bbb", *"dd", *"cc", "e", *["x" * 70] * 3])
    units = build_vocabulary(
        make_documents_df(spark, [(1, text)]), n_units=4, head_size=size, min_count=4
    ).units
    assert (
        units.head_words.to_pylist()
        == [b"", b"a", b"b", b"c", b"d", b"e"][: max(size, 2)]
    )


def test_batches_share_head_vocabulary_lookups(spark, monkeypatch):
    units = build_vocabulary(
        make_documents_df(spark, [(0, prose(0))]), n_units=16, head_size=20
    ).units
    texts = [prose(0), "", *map(prose, range(1, 6))]
    batches = [
        pa.record_batch({"doc_id": [1], "is_training": [True], "text": [text]})
        for text in texts
    ]
    encoded_separately = [
        encoded
        for batch in batches
        for encoded in lm_vocabulary._encode_batches([batch], units)
    ]
    monkeypatch.setattr(pc, "index_in", lookup_spy := Mock(wraps=pc.index_in))
    assert list(lm_vocabulary._encode_batches(batches, units)) == encoded_separately
    assert lookup_spy.call_count == 2


def test_edge_case_rows_have_exact_counts_and_partition_independent_scores(
    spark, session_settings
):
    rows = [*make_edge_case_rows(), *((seed, prose(seed)) for seed in range(30))]
    corpus = make_documents_df(spark, rows)
    is_training = F.col("doc_id") % 2 == 1
    scores = (
        score_with_language_model(corpus, is_training, SMALL_MODEL_SETTINGS)
        .drop("is_training")
        .collect()
    )
    assert_rows_equal(
        [row[:-1] for row in scores],
        list(reference_count_based_scores(rows, lambda doc_id: doc_id and doc_id % 2)),
    )
    assert all(-math.inf < row.score < 0 for row in scores)

    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    repartitioned = score_with_language_model(
        corpus.repartition(2), is_training, SMALL_MODEL_SETTINGS
    ).collect()
    assert sorted(row.score for row in repartitioned) == pytest.approx(
        sorted(row.score for row in scores), rel=1e-4
    )


def test_learns_word_order(spark):
    words = "the quick brown fox jumps over dogs".split() * 8
    rows = [
        (0, " ".join(Random(0).sample(words, len(words)))),
        *((doc_id, " ".join(words)) for doc_id in range(1, 80)),
    ]
    scores_df = score_with_language_model(
        make_documents_df(spark, rows), F.col("doc_id") > 1, SMALL_MODEL_SETTINGS
    )
    shuffled, in_order = scores_df.filter("NOT is_training").orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(in_order.base_score)
    assert shuffled.score < in_order.base_score < 2 * in_order.score


def test_learns_order_of_frequent_words_with_same_word_shape(spark):
    words = [f"word{i:03d}" for i in range(400)]
    swapped = [*words[:300], words[350], *words[301:350], words[300], *words[351:]]
    rows = [
        (0, " ".join(swapped)),
        *((doc_id, " ".join(words)) for doc_id in range(1, 150)),
    ]
    scores_df = score_with_language_model(
        make_documents_df(spark, rows),
        F.col("doc_id") > 1,
        ModelSettings(head_words=200),
    )
    out_of_order, in_order = (
        scores_df.filter("NOT is_training").orderBy("doc_id").collect()
    )
    assert out_of_order.base_score == pytest.approx(in_order.base_score)
    assert out_of_order.score < in_order.score - 1


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "two words")]], ids=["no rows", "no training rows"]
)
def test_empty_training_set_falls_back_to_uniform_distribution(spark, rows):
    scores = score_with_language_model(
        make_documents_df(spark, rows), F.lit(False), SMALL_MODEL_SETTINGS
    ).collect()
    assert_rows_equal(
        [row[:-1] for row in scores],
        [(1, False, 1, 0, 0, 0.0), (2, False, 3, 0, 0, 0.0)][: len(rows)],
    )
    assert all(
        row.score == pytest.approx(-row.n_tokens * math.log10(16)) for row in scores
    )


def test_network_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    expected = reference_count_based_scores(
        sample_rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_rows_equal([(row.doc_id, *row[2:-1]) for row in scores], list(expected))
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.3 * sum(
        row.n_tokens for row in held_out
    )
