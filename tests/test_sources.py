"""Tests for file I/O and batch tables. All test data, valid or malformed, is synthetic."""

import pytest

from tallycast.sources import batch_tables
from tallycast.sources.batch_tables import AppendOnlyTable, KeyedTable
from tallycast.sources.files import read_document, write_document
from tests.support import (
    Stopped,
    assert_rows_equal,
    create_dataframe,
    stop,
    write_lines,
)

ENTRY_SCHEMA = "key string, amount bigint"


def test_read_document_returns_none_for_missing_or_truncated_file(spark, tmp_path):
    write_document(spark, str(tmp_path / "whole.json"), {"name": "café"})
    assert read_document(spark, str(tmp_path / "whole.json")) == {"name": "café"}
    assert (
        read_document(spark, write_lines(tmp_path / "half.json", ['{"name": "ca']))
        is None
    )
    assert read_document(spark, str(tmp_path / "absent.json")) is None


def test_append_is_idempotent_per_batch_id(spark, output):
    table = AppendOnlyTable(spark, output, ENTRY_SCHEMA)
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 10, 10, 0):
        table.append(batch_id, create_dataframe(spark, [("a", batch_id)], ENTRY_SCHEMA))
    assert_rows_equal(table.read(), [("a", 0), ("a", 10)])


@pytest.mark.parametrize("copy_every", [2, 16])
def test_keyed_table_applies_upserts_and_deletes_in_commit_order(
    spark, output, copy_every
):
    batches = [
        {"a": 1, "b": 1, "": 1},
        {"a": 2, "b": None},
        {"c": 3, "never there": None},
        {"b": 4, "c": None},
        {},
    ]
    table, expected = KeyedTable(spark, output, ENTRY_SCHEMA, ["key"], copy_every), {}
    for batch_id, changes in zip([30, 4, 100, 0, 7], batches):
        rows = [(key, amount, amount is None) for key, amount in changes.items()]
        table.commit(
            batch_id, create_dataframe(spark, rows, f"{ENTRY_SCHEMA}, deleted boolean")
        )
        expected |= changes
        assert_rows_equal(
            table.read(),
            [(key, amount) for key, amount in expected.items() if amount is not None],
        )


def test_interrupted_commit_is_not_visible_and_can_be_retried(
    spark, output, monkeypatch
):
    table = KeyedTable(spark, output, ENTRY_SCHEMA, ["key"])
    table.commit(0, create_dataframe(spark, [("a", 1)], ENTRY_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(batch_tables, "write_document", stop)
        table.commit(1, create_dataframe(spark, [("a", 2), ("b", 2)], ENTRY_SCHEMA))
    assert_rows_equal(table.read(), [("a", 1)])
    table.commit(1, create_dataframe(spark, [("a", 3)], ENTRY_SCHEMA))
    assert_rows_equal(table.read(), [("a", 3)])


def test_selective_lookup_avoids_full_table_scan(spark, output, session_settings):
    table = KeyedTable(spark, output, "key bigint, amount bigint", ["key"])
    n_rows = 1_000_000
    table.commit(
        0,
        spark.range(n_rows, numPartitions=2).selectExpr(
            f"id * 7919 % {n_rows} AS key", "1L AS amount"
        ),
    )
    session_settings({"spark.sql.adaptive.enabled": "false"})
    result = table.lookup(
        create_dataframe(spark, [(5,), (n_rows - 5,), (n_rows + 5,)], "key bigint")
    )
    assert sorted(result.collect()) == [(5, 1), (n_rows - 5, 1)]
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < n_rows / 10
