"""Tests that incremental merges produce the same tables regardless of batching, ordering, replays or interruptions."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tallycast.plans.upkeep import (
    CurrentOffenses,
    CurrentPanel,
    CurrentRecords,
    PublishedForecasts,
    catch_up,
)
from tallycast.queries import upkeep
from tallycast.sources.tables import SCHEMAS, read_table
from tallycast.workspace import get_shared_folder
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    stop,
)

JANUARY = datetime(2018, 1, 10)
MARCH = datetime(2018, 3, 7)


def load(spark, day, *offenses):
    """Build a batch of synthetic offenses from (ID, category, timestamp) tuples, loaded on the given day of May 2018."""
    rows = [
        (offense_id, 1, category, reported, 1, None, None, datetime(2018, 5, day))
        for offense_id, category, reported in offenses
    ]
    return create_dataframe(spark, rows, SCHEMAS["offenses"])


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (CurrentOffenses, "offenses", upkeep.CURRENT_OFFENSES_SQL),
        (CurrentPanel, "offenses", upkeep.CURRENT_PANEL_SQL),
        (CurrentRecords, "weekly_counts", upkeep.ALIGNED_RECORDS_SQL),
        (PublishedForecasts, "forecast_records", upkeep.PUBLISHED_MEDIANS_SQL),
    ],
    ids=["offenses", "panel", "records", "forecasts"],
)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, odd_dir, output, kind, table, statement
):
    source_df = read_table(spark, odd_dir, table)
    batches = [
        source_df.filter(F.pmod(F.hash(*source_df.columns), F.lit(2)) == bucket)
        for bucket in (0, 1, 0)
    ]
    catch_up(kind(spark, output), batches[:2])
    assert_matches_sql(catch_up(kind(spark, output), batches), odd_dir, statement)


def test_older_version_does_not_overwrite_newer_version(spark, output):
    table = CurrentOffenses(spark, output)
    table.merge(2, load(spark, 2, (1, None, MARCH), (None, "theft", MARCH)))
    table.merge(1, load(spark, 1, (1, "theft", JANUARY)))
    assert_rows_equal(
        table.read(),
        [(1, 1, None, MARCH, 1, datetime(2018, 5, 2), datetime(2018, 5, 1))],
    )
    assert_rows_equal(
        table.quarantine.read().select("offense_category_id"), [("theft",)]
    )


def test_corrected_offense_is_counted_once_after_interrupted_merge(
    spark, output, monkeypatch
):
    panel = CurrentPanel(spark, output)
    panel.merge(0, load(spark, 1, (1, "theft", JANUARY), (2, "mistyped", MARCH)))
    initial_rows = [
        ("2018-02", "theft", 1),
        ("2018-10", "theft", 0),
        ("2018-02", "mistyped", 0),
        ("2018-10", "mistyped", 1),
    ]
    correction = load(spark, 2, (2, "theft", JANUARY))
    monkeypatch.setattr(panel.table, "commit", stop)
    with pytest.raises(Stopped):
        panel.merge(1, correction)
    assert_rows_equal(panel.read(), initial_rows)

    restarted_panel = CurrentPanel(spark, output)
    restarted_panel.merge(2, load(spark, 3, (2, "fraud", JANUARY)))
    restarted_panel.merge(1, correction)
    assert_rows_equal(
        restarted_panel.read(), [("2018-02", "theft", 1), ("2018-02", "fraud", 1)]
    )


def test_merge_writes_only_changed_rows_and_cleans_up_temp_files(spark, output):
    panel = CurrentPanel(spark, output)
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.glob("*")) | set(shared_folder.glob("*/rdd-*"))
    cells = [
        (category, reported) for category in "abc" for reported in (JANUARY, MARCH)
    ]
    panel.merge(
        0,
        load(spark, 1, *((offense_id, *cell) for offense_id, cell in enumerate(cells))),
    )
    panel.merge(1, load(spark, 2, (0, "b", MARCH)))
    assert_rows_equal(
        panel.table.written_by(1), [("2018-02", "a", 0), ("2018-10", "b", 2)]
    )
    assert (
        set(shared_folder.glob("*")) | set(shared_folder.glob("*/rdd-*"))
        <= paths_before
    )


def test_panel_adds_and_removes_series_and_weeks_as_offenses_change(spark, output):
    panel, rng, current_offenses = CurrentPanel(spark, output), Random(3), {}
    for day in range(1, 7):
        updates = {
            offense_id: (rng.choice("abc"), rng.choice([JANUARY, MARCH, None]))
            for offense_id in (0, day % 3)
        }
        panel.merge(
            day,
            load(
                spark,
                day,
                *((offense_id, *fields) for offense_id, fields in updates.items())
            ),
        )
        current_offenses |= updates
        counts = Counter(
            (reported.strftime("%Y-%V"), category)
            for category, reported in current_offenses.values()
            if reported
        )
        grid = {(week, category) for week, _ in counts for _, category in counts}
        assert_rows_equal(panel.read(), [(*cell, counts[cell]) for cell in grid])
