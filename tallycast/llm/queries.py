"""Run each corpus operator on a directory of tables with production settings. Large values are returned as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.arrays import count_where
from tallycast.llm.corpus import read_corpus_table, text_or_empty
from tallycast.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_matches,
)
from tallycast.llm.html_extraction import extract_main_text
from tallycast.llm.line_dedup import drop_repeated_lines
from tallycast.llm.lm_scoring import score_with_language_model
from tallycast.llm.packing import split_into_pieces, pack_pieces
from tallycast.llm.quality_rules import BASE_RULES, COUNT_COLUMNS, evaluate_quality
from tallycast.llm.secret_scan import (
    CANDIDATE_PATTERN,
    KNOWN_PATTERNS,
    find_secrets,
    fit_randomness_model,
    samples_from_corpus,
)
from tallycast.llm.simhash import near_duplicate_groups
from tallycast.llm.token_files import read_token_files, write_token_files
from tallycast.llm.tokenization import resolve_tokenizer_path
from tallycast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallycast.workspace import new_temp_path

TOXIC_SCORE = 0.5
REPEATED_LINE_DOCUMENTS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW = 10
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model, holding out the labels of one of five folds."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(0, of=5)
    )
    return fit_toxicity(_read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scores = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text hash."""
    cleaned = drop_repeated_lines(
        _read_documents(spark, data_dir), REPEATED_LINE_DOCUMENTS, with_counts=True
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
marked AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on six of seven folds."""
    scores = score_with_language_model(
        _read_documents(spark, data_dir), is_training=~_in_fold(2, of=7)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    index = build_index(_read_documents(spark, data_dir))
    matches = find_matches(
        index, read_corpus_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW
    )
    return summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    results = evaluate_quality(_read_documents(spark, data_dir))
    return results.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in one sequence, with their token ids and a CRC32 checksum of the ids."""
    pieces = split_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's sequence id and offset."""
    return pack_pieces(
        training_pieces(_read_documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared directory and read back each document's offset, token count and checksum."""
    token_dir = new_temp_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        token_dir,
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        STORAGE_END_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that match a known credential pattern or are classified as random."""
    documents = _read_documents(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            count_where(F.col("spans"), lambda span: span["kind"] == kind)
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("spans", lambda span: span["kind"] != CANDIDATE_PATTERN.kind)
    return find_secrets(
        documents, fit_randomness_model(samples_from_corpus(documents))
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of `doc_id`, so other tools can reproduce it. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
