"""Small test corpora. All text is synthetic."""

import string
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallycast.llm.tokenization import resolve_tokenizer_path
from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document row numbers number key line block bits count score toxic fold fingerprint leader stays verdict spans "
    "payload length start piece offset sequence_id host group site n is_training units ids a.b"
).split()

_SYLLABLES = [
    "ba",
    "ko",
    "ri",
    "sten",
    "mu",
    "lé",
    "vor",
    "in",
    "da",
    "ül",
    "pe",
    "ran",
]
VOCABULARY = ["the", "of", "and", "a"] * 120 + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES
]


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(seed: int, n_words: int = 60) -> str:
    return " ".join(Random(seed).choices(VOCABULARY, k=n_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, blank and long texts, special characters, null and extreme ids, and duplicates."""
    texts = [
        None,
        "",
        " \t\x0b\x0c\r\n\n",
        "one",
        "Ünï ÜNÏ İstanbul K ΟΔΟΣ é \U0001f600 x y\x00z\x1c\u0085",
        "one two\tTHREE\r\nfour  five ",
        "again " * 300,
        "\n".join(prose(seed, 150) for seed in range(900, 1100)),
        "x" * 50_000,
    ]
    text_rows = list(enumerate(texts, start=9000))
    duplicate_id_rows = [(9100, prose(800)), (9100, prose(801))]
    extreme_id_rows = [(-(2**63), prose(802)), (2**63 - 1, prose(803))]
    return [
        *text_rows,
        *duplicate_id_rows,
        *extreme_id_rows,
        *[(9200, prose(804))] * 2,
        (None, prose(805)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with an extra column per name in `CONFLICTING_COLUMNS`."""
    return (
        create_dataframe(spark, rows, schema)
        .coalesce(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def encode_token_bytes(rows: list[tuple], tokenizer: str, end_id: int) -> list[bytes]:
    """Tokenize each row directly, append `end_id`, and serialize the ids as little-endian 32-bit integers."""
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(resolve_tokenizer_path(tokenizer)).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_corpus(
    folder: Path,
    rows: list[tuple],
    labels: list[tuple] = (),
    benchmark: list[tuple] = (),
) -> str:
    """Write the `documents`, toxicity `labels` and `benchmark` Parquet tables to `folder` and return its path."""
    long_type, string_type = pa.int64(), pa.string()
    document_rows = [
        (doc_id, text, None, "made up", len(text or "")) for doc_id, text in rows
    ]
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (labels, {"doc_id": long_type, "toxic": pa.int32()}),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for table_name, (table_rows, column_types) in tables.items():
        records = [dict(zip(column_types, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
