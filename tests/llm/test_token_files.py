"""Test token file round trips. Some tests corrupt files intentionally."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tallycast.llm import queries
from tallycast.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tallycast.llm.token_files import read_token_files, write_token_files
from tallycast.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    encode_token_bytes,
)
from tests.support import assert_rows_equal

CONTENTS = [b"first", b"", b"third " * 100]


def make_seekable_file():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"a note")
    return stream.getvalue()


def write(spark, rows, output_dir, **options):
    return write_token_files(
        make_documents_df(spark, rows),
        output_dir,
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER),
        **options,
    )


def test_frames_support_random_access_and_standard_zstd_readers():
    reader = SeekableReader(io.BytesIO(make_seekable_file()))
    assert (
        list(reader.contents(np.array([2, 0, 1]))) == [CONTENTS[2], *CONTENTS[:2]]
        and reader.note() == b"a note"
    )
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        make_seekable_file(), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(CONTENTS)


@pytest.mark.parametrize(
    "damaged",
    [
        b"",
        make_seekable_file()[:-1],
        make_seekable_file()[1:],
        *(make_seekable_file().replace(old, b"????") for old in (b"irst", b"note")),
    ],
    ids=["empty", "end cut", "start cut", "content changed", "note changed"],
)
def test_detects_file_corruption(damaged):
    with pytest.raises(CorruptFileError):
        reader = SeekableReader(io.BytesIO(damaged))
        reader.note(), list(reader.contents(np.arange(3)))


def test_edge_case_rows_and_large_token_ids_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "odd tokens")
    assert write(spark, rows, output_dir, end_id=70_000, file_tokens=100).count() > 8
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = zip(
        rows, encode_token_bytes(rows, queries.STORAGE_TOKENIZER, end_id=70_000)
    )
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored],
        [(doc_id, ids) for (doc_id, _), ids in expected],
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]


def test_reads_only_requested_frames_from_files_in_manifest(spark, output):
    manifest_df = write(
        spark, [(doc_id, prose(doc_id)) for doc_id in range(80)], output, end_id=0
    )
    expected = read_token_files(spark, output).filter("doc_id IN (1, 79)").collect()
    first_file = Path(output, manifest_df.orderBy("start").first().file)
    first_file.write_bytes(b"????" + first_file.read_bytes()[4:])
    Path(output, "tokens-of-a-lost-task.zst").write_bytes(b"half written")
    assert_rows_equal(read_token_files(spark, output, [79, 1, 500]), expected)
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, output, [0]).collect()


def test_empty_input_produces_empty_manifest(spark, output):
    assert (
        write(spark, [], output, end_id=0).collect()
        == read_token_files(spark, output).collect()
        == []
    )


def test_query_round_trips_token_ids(spark, sample_dir, sample_rows):
    rows = sorted(sample_rows)
    token_bytes = encode_token_bytes(rows, queries.STORAGE_TOKENIZER, end_id=0)
    starts = accumulate((len(doc_bytes) // 4 for doc_bytes in token_bytes), initial=0)
    expected = [
        (row[0], start, len(doc_bytes) // 4, zlib.crc32(doc_bytes))
        for row, start, doc_bytes in zip(rows, starts, token_bytes)
    ]
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected)
