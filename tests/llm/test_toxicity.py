"""Test the toxicity classifier on held-out labels. The insults in the handwritten texts are synthetic test data."""

from collections import Counter

import numpy as np
import pytest

from tallycast.llm import queries
from tallycast.llm.kneser_ney import (
    DISCOUNT,
    PairCounts,
    WordCounts,
    estimate_class_models,
)
from tallycast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import create_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed):
    return f"{prose(seed, 30)} you Blockhead, {prose(seed + 5000, 30)} nitwit"


def make_bigram_models(bigram_counts):
    """Build per-class models from a mapping of bigrams (word IDs 0 to 9) to (non-toxic, toxic) counts."""
    prev_word, word = np.array(sorted(bigram_counts)).T
    non_toxic, toxic = np.array(
        [bigram_counts[bigram] for bigram in sorted(bigram_counts)], float
    ).T
    total = non_toxic + toxic
    word_stats = (
        np.bincount(word, None, 10),
        np.bincount(word, toxic / total, 10),
        np.bincount(prev_word, total, 10),
    )
    return estimate_class_models(
        WordCounts(np.arange(10), *word_stats),
        PairCounts(prev_word, word, total, toxic),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_toxic_text(seed) if seed % 5 == 0 else prose(seed))
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)]
    edge_case_labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (123456, 1),
        (9000, 0),
        (9001, 0),
        (9200, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()),
        create_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA),
        max_per_class=150,
    )


def test_class_model_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    bigram_counts = {
        tuple(rng.integers(10, size=2)): (1 + rng.integers(3), rng.integers(40))
        for _ in range(50)
    }
    models = make_bigram_models(bigram_counts)
    for context in range(11):
        probabilities = np.exp(
            models.log_probabilities(np.full(11, context), np.arange(11))
        )
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_equal_class_counts_reduce_to_standard_kneser_ney():
    bigram_counts = {(0, 1): (3, 3), (0, 2): (1, 1), (3, 2): (2, 2), (4, 2): (1, 1)}
    continuations = Counter(word for _, word in bigram_counts) | Counter({10: 1})
    lower_order = (continuations[2] - DISCOUNT) / 5 + DISCOUNT * len(
        continuations
    ) / 5 / 11
    expected = (2 - DISCOUNT) / 8 + DISCOUNT * 2 / 8 * lower_order
    assert np.exp(
        make_bigram_models(bigram_counts).log_probabilities(
            np.array([0]), np.array([2])
        )
    ) == pytest.approx(expected)


def test_predicts_held_out_labels(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_table_rows(large_dir, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_single_context_word_stays_predictive_with_large_vocabulary(spark):
    def make_text(doc_id):
        # Each of the 260,000 filler words has a continuation count of two; the insult has only one.
        filler = [f"w{doc_id}x{position}" for position in range(1300)]
        return " ".join(
            [
                *filler,
                "and",
                *reversed(filler),
                "you",
                "blockhead" if doc_id % 2 else "friend",
            ]
        )

    corpus = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)]
    )
    model = fit_toxicity(
        corpus,
        create_dataframe(
            spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
        ),
    )
    non_toxic, toxic = score_toxicity(
        make_documents_df(spark, [(1, "you friend"), (2, "you blockhead")]), model
    ).collect()
    assert non_toxic.score < 0.5 < toxic.score
    assert len(model.models.words) == 260_000 + len(
        ["and", "you", "blockhead", "friend", ""]
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, make_toxic_text(777)),
        (None, make_toxic_text(777)),
    ]
    scores = [
        row.score
        for row in score_toxicity(make_documents_df(spark, rows), model).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for score in scores[:-2])
    assert scores[0] == scores[1] and 0.5 < scores[-2] == scores[-1] <= 1


def test_drop_toxic_preserves_non_toxic_rows_and_columns(spark, model):
    filtered_df = drop_toxic(
        make_documents_df(
            spark, [(1, make_toxic_text(778)), (2, prose(779)), (3, None)]
        ),
        model,
    )
    assert filtered_df.collect() == [
        (2, prose(779), *CONFLICTING_COLUMNS),
        (3, None, *CONFLICTING_COLUMNS),
    ]
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 7)],
    ids=["none", "one class"],
)
def test_predicts_non_toxic_without_positive_labels(spark, labels, expected):
    corpus = make_documents_df(spark, [(1, make_toxic_text(1)), (2, None)])
    scores_df = score_toxicity(
        corpus, fit_toxicity(corpus, create_dataframe(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([expected] * 2)
