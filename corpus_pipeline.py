"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
`sf_dir` is a directory containing the `documents`, `labels` and `benchmark` tables. See each stage's operator for
how it handles null text, null or duplicate ids, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import queries
from tallycast.llm.corpus import read_corpus_table
from tallycast.llm.decontamination import drop_contaminated
from tallycast.llm.line_dedup import drop_repeated_lines
from tallycast.llm.packing import pack_pieces
from tallycast.llm.simhash import drop_near_duplicates
from tallycast.llm.toxicity import drop_toxic
from tallycast.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Null text is treated as empty."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that occur in ten or more documents and recompute `n_chars`. Documents left empty are kept."""
    cleaned_df = drop_repeated_lines(docs, queries.REPEATED_LINE_DOCUMENTS)
    if "n_chars" not in docs.columns:
        return cleaned_df
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return cleaned_df.withColumn("n_chars", n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item if it is shorter."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text yields one EOS token."""
    packed_df = pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
