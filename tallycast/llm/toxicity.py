"""Score toxicity using the per-word log-likelihood ratio of a toxic and a non-toxic language model."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.corpus import (
    broadcast_if_small,
    hash_bucket,
    share,
    text_or_empty,
    select_texts,
)
from tallycast.llm.kneser_ney import (
    ClassModels,
    PairCounts,
    WordCounts,
    estimate_class_models,
)
from tallycast.llm.words import (
    SPACES_AND_PUNCTUATION,
    apply_numeric_text_udf,
    split_words,
    split_text_batches,
)
from tallycast.workspace import materialize

# Counts have one variant per held-out fold, used for calibration, and a final variant over all folds.
FOLDS = 4
VARIANTS = range(FOLDS + 1)
MIN_PAIR_COUNT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the logistic calibration that maps their log-likelihood ratio to a probability."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return _logistic(
            self.slope * _scaled_log_likelihood_ratio(self.models, texts)
            + self.intercept
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 10_000
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_per_class` ids per class are sampled by hash. The model stores every word in the sample and every
    bigram found in at least `MIN_PAIR_COUNT` texts; rarer bigrams are handled by backoff. Null and other labels are
    ignored, and an id with both labels counts as toxic. With fewer than two classes, every text scores the smoothed
    fraction of toxic labels, which is below 0.5 if there are no toxic labels.
    """
    sample, class_sizes = _sample_labelled_documents(
        select_texts(documents), labels, max_per_class
    )
    unigrams, bigrams = _count_ngrams(sample)
    # Collect, estimate and broadcast one model at a time so the driver never holds them all in memory.
    fold_models = [
        share(documents.sparkSession, _estimate_variant(unigrams, bigrams, fold))
        for fold in range(FOLDS)
    ]

    def score_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_rows = batch.filter(folds == fold)
                raw_scores = _scaled_log_likelihood_ratio(
                    fold_models[fold].value, fold_rows["text"]
                )
                yield pa.record_batch(
                    {"evidence": raw_scores, "toxic": fold_rows["toxic"]}
                )

    oof_scores = (
        sample.mapInArrow(score_out_of_fold, "evidence double, toxic int")
        .toArrow()
        .sort_by("evidence")
    )
    for broadcast_model in fold_models:
        broadcast_model.destroy()
    calibration = _calibrate(
        oof_scores["evidence"].to_numpy(), oof_scores["toxic"].to_numpy(), class_sizes
    )
    return ToxicityModel(_estimate_variant(unigrams, bigrams, FOLDS), *calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, without a shuffle.

    The score depends only on the full text, so null or duplicate ids have no effect. A null or empty text is
    scored as a single end-of-text token.
    """
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return documents.filter(_score_column(documents, model) < threshold)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(documents.sparkSession, model)
    return apply_numeric_text_udf(
        lambda texts: broadcast_model.value.score(texts), "double", text_or_empty()
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the sample (`text`, `toxic`, `fold`), deduplicated by text, and the number of labelled ids per class."""
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    labelled_df = documents.join(
        broadcast_if_small(non_toxic.union(toxic), 2 * max_per_class), "doc_id"
    )
    sample = (
        labelled_df.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", hash_bucket(FOLDS, "text"))
    )
    return materialize(sample), np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary hashes, each word's vocabulary index and per-text offsets. Each text gets an end token."""
    words = split_words(texts, SPACES_AND_PUNCTUATION).with_ends()
    vocabulary, codes = words.encoded()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes.view(np.int64), codes, words.bounds


def _extract_distinct_bigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct bigrams, so repetition within a text adds no extra weight."""
    for batch in split_text_batches(batches):
        hashes, codes, offsets = _hash_words(batch["text"])
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        bigrams = pa.table(
            {"row": rows, "previous": hashes[np.roll(codes, 1)], "word": hashes[codes]}
        )
        bigrams = bigrams.group_by(bigrams.column_names, use_threads=False).aggregate(
            []
        )
        labels = {
            name: batch[name].take(bigrams["row"].to_numpy())
            for name in ("toxic", "fold")
        }
        yield from pa.table(
            {"previous": bigrams["previous"], "word": bigrams["word"], **labels}
        ).to_batches()


def _count_ngrams(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized counts for all unigrams and frequent bigrams. Each count is an array indexed by variant."""

    def agg_per_variant(name: str, agg_fn) -> Column:
        return F.array(*map(agg_fn, VARIANTS)).alias(name)

    fold = F.col("fold")
    total = F.col("total")
    toxic = F.col("toxic")
    is_last = F.col("place") == 1
    occurrences = sample.mapInArrow(
        _extract_distinct_bigrams,
        "previous bigint, word bigint, toxic int, fold bigint",
    )
    bigrams = occurrences.groupBy("previous", "word").agg(
        agg_per_variant("total", lambda v: F.count_if(fold != v)),
        agg_per_variant("toxic", lambda v: F.count_if((fold != v) & (toxic == 1))),
    )
    bigrams = materialize(bigrams)
    exploded_df = bigrams.select(
        F.posexplode(F.array("previous", "word")).alias("place", "word"), total, toxic
    )
    unigrams = exploded_df.groupBy("word").agg(
        agg_per_variant(
            "continuations", lambda v: F.count_if(is_last & (total[v] > 0))
        ),
        agg_per_variant(
            "toxic_continuations",
            lambda v: F.sum(F.col("place") * toxic[v] / F.greatest(total[v], F.lit(1))),
        ),
        agg_per_variant(
            "as_context", lambda v: F.sum(F.when(is_last, 0).otherwise(total[v]))
        ),
    )
    return materialize(unigrams), materialize(
        bigrams.filter(total[FOLDS] >= MIN_PAIR_COUNT)
    )


def _estimate_variant(
    unigrams: DataFrame, bigrams: DataFrame, variant: int
) -> ClassModels:
    def collect_counts(counts: DataFrame, *keys: str) -> list[np.ndarray]:
        count_cols = (
            F.col(name)[variant].cast("double").alias(name)
            for name in counts.columns
            if name not in keys
        )
        table = (
            counts.select(*keys, *count_cols)
            .toArrow()
            .sort_by([(key, "ascending") for key in keys])
        )
        return [column.to_numpy() for column in table.columns]

    return estimate_class_models(
        WordCounts(*collect_counts(unigrams, "word")),
        PairCounts(*collect_counts(bigrams, "previous", "word")),
    )


def _scaled_log_likelihood_ratio(models: ClassModels, texts: pa.Array) -> np.ndarray:
    """Return the toxic minus non-toxic log-likelihood per 100 words, arcsinh-transformed to dampen outliers."""
    hashes, codes, offsets = _hash_words(texts)
    word_ids = models.index(hashes)[codes]
    non_toxic, toxic = models.log_probabilities(np.roll(word_ids, 1), word_ids)
    return np.arcsinh(
        100 * np.add.reduceat(toxic - non_toxic, offsets[:-1]) / np.diff(offsets)
    )


def _calibrate(
    raw_scores: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, reweighting the classes to their sizes before sampling."""
    sample_sizes = np.bincount(labels, minlength=2)
    coefficients = np.array(
        [0.0, np.log((class_sizes[1] + 0.5) / (class_sizes[0] + 1))]
    )
    if not sample_sizes.all():
        return 0.0, float(coefficients[1])
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    weights = (class_sizes / sample_sizes)[labels]
    targets = np.where(
        labels == 1, 1 - 1 / (sample_sizes[1] + 2), 1 / (sample_sizes[0] + 2)
    )
    # The Hessian never exceeds this bound, so every step reduces the loss (Böhning and Lindsay, 1988).
    inverse_bound = np.linalg.pinv((design.T * weights) @ design / 4)
    step = np.ones(2)
    while np.abs(step).max() > 1e-6:
        step = inverse_bound @ (
            design.T @ (weights * (targets - _logistic(design @ coefficients)))
        )
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
