"""Store a tokenized corpus in compressed files with random access to individual documents.

A folder holds seekable Zstandard files with one frame per document, in ascending `doc_id` order, and a Parquet
`manifest` that lists them. A frame contains the document's token ids as little-endian integers of two bytes, or four
if the vocabulary requires it. Each file's metadata records that width and the document ids.

Tasks write directly to the folder, using unique file names per attempt. Only files listed in the manifest, which
Spark commits, are part of the dataset, so failed or retried tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.llm.corpus import select_texts
from tallycast.llm.seekable import SeekableReader, SeekableWriter
from tallycast.llm.tokenization import Encoder, broadcast_encoder
from tallycast.llm.words import (
    TEXT_BATCH_BYTES,
    sizes_to_offsets,
    from_raw_bytes,
    split_ranges_by_size,
    split_text_batches,
)
from tallycast.sources.files import qualify_path
from tallycast.workspace import materialize, get_task_count

FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
METADATA_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

EncodedDocuments = Iterator[tuple[int | None, np.ndarray]]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 27,
    level: int = 3,
) -> DataFrame:
    """Write each row's token ids, followed by `end_id`, to files of about `file_tokens` tokens in a new `folder`.

    Returns the manifest: `FILE_SCHEMA` plus `start`, the number of tokens in all preceding files. A null or empty
    text is encoded as just `end_id`. Null document ids sort first, and rows with duplicate ids are all kept, ordered
    by text hash. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    uri = qualify_path(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if encoder.value.n_ids <= 1 << 16 else 4
        encoded = _encode_documents(batches, encoder.value)
        for file_idx, first_doc in enumerate(encoded):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex}.zst"
            yield _write_file(
                uri, name, chain([first_doc], encoded), width, file_tokens, level
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(get_task_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = materialize(sorted_df.mapInArrow(write_partition, FILE_SCHEMA))
    file_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files.withColumn("start", file_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{FILE_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in `doc_ids`. Only matching frames are read, and their checksums are verified.

    `start` is the document's token offset in the corpus, and `ids` holds little-endian unsigned 32-bit integers.
    """
    uri = qualify_path(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                yield from _read_file(uri, entry["file"], entry["start"], requested_ids)

    return (
        read_manifest(spark, folder)
        .repartition(get_task_count(spark))
        .mapInArrow(read_files, DOCUMENT_SCHEMA)
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> EncodedDocuments:
    for batch in split_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        yield from zip(batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]))


def _write_file(
    uri: str,
    name: str,
    encoded: EncodedDocuments,
    width: int,
    file_tokens: int,
    level: int,
) -> pa.RecordBatch:
    """Write documents until the file reaches `file_tokens` or the input ends, and return its manifest entry."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    doc_ids, n_tokens = [], 0
    with file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=TEXT_BATCH_BYTES
    ) as stream:
        writer = SeekableWriter(stream, level)
        for doc_id, token_ids in encoded:
            writer.add(token_ids.astype(f"<u{width}").tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                break
        entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in doc_ids], METADATA_ENTRY_DTYPE
        )
        writer.finish(bytes([width]) + entries.tobytes())
    first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    stats = {
        "first_doc_id": first_id,
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }
    return pa.record_batch(
        {
            "file": [name],
            **{key: pa.array([value], pa.int64()) for key, value in stats.items()},
        }
    )


def _may_contain_ids(entry: dict, sorted_ids: np.ndarray) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and np.searchsorted(sorted_ids, min_id) < np.searchsorted(
        sorted_ids, max_id, side="right"
    )


def _read_file(
    uri: str, name: str, file_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{path}/{name}") as stream:
        reader = SeekableReader(stream)
        metadata = reader.note()
        width = metadata[0]
        entries = np.frombuffer(metadata, METADATA_ENTRY_DTYPE, offset=1)
        token_counts = reader.sizes // width
        doc_offsets, selected_frames = file_offset + sizes_to_offsets(
            token_counts
        ), np.arange(len(entries))
        if requested_ids is not None:
            selected_frames = np.flatnonzero(
                np.isin(entries["doc_id"], requested_ids) & ~entries["is_null"]
            )
        for start, end in split_ranges_by_size(
            reader.sizes[selected_frames], TEXT_BATCH_BYTES
        ):
            frames = selected_frames[start:end]
            token_ids = np.frombuffer(
                b"".join(reader.contents(frames)), f"<u{width}"
            ).astype("<u4")
            columns = {
                "doc_id": pa.array(
                    entries["doc_id"][frames], mask=entries["is_null"][frames]
                ),
                "start": doc_offsets[frames],
                "n_tokens": token_counts[frames],
                "ids": from_raw_bytes(
                    token_ids, 4 * sizes_to_offsets(token_counts[frames])
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)
