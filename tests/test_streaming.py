"""Tests for streaming jobs, restarted as new instances after each input batch. All rows are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallycast.sources.tables import SCHEMAS
from tallycast.streaming.arrivals import read_file_stream, read_line_stream
from tallycast.streaming.contexts import SeriesContexts
from tallycast.streaming.counts import DistinctDailyCounts, WeeklyCounts
from tallycast.streaming.monitoring import BandAlerts, ForecastScores
from tallycast.workspace import materialize
from tests.support import (
    Stopped,
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    write_lines,
)

BASE_TIMESTAMP = datetime(2018, 3, 7, 23, 30)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, landing):
    def write_and_process(job, table, rows):
        create_dataframe(spark, rows, SCHEMAS[table]).coalesce(1).write.parquet(
            landing, mode="append"
        )
        job.catch_up(read_file_stream(spark, landing, table))
        return job

    return write_and_process


def make_offense_row(offense_id, category="theft", reported=BASE_TIMESTAMP, delay=1):
    return (
        offense_id,
        1,
        category,
        reported,
        1,
        None,
        None,
        (reported or BASE_TIMESTAMP) + timedelta(delay),
    )


def fail_before_checkpoint_commit(job):
    """Patch the job to fail after writing a batch to its tables but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise Stopped

    job.store = store_and_fail
    return job


def test_weekly_counts_include_late_rows_without_double_counting_after_restart(
    spark, output, deliver
):
    first_batch = [
        make_offense_row(1),
        make_offense_row(1),
        make_offense_row(None, "fraud"),
        make_offense_row(2, None),
        make_offense_row(3, reported=None),
    ]
    with pytest.raises(StreamingQueryException, match="Stopped"):
        deliver(
            fail_before_checkpoint_commit(WeeklyCounts(spark, output)),
            "offenses",
            first_batch,
        )
    job = deliver(
        WeeklyCounts(spark, output), "offenses", [make_offense_row(4, delay=900)]
    )
    assert_rows_equal(job.read(), [("2018-10", "theft", 3), ("2018-10", "fraud", 0)])
    assert_rows_equal(job.table.written_by(1), [("2018-10", "theft", 3)])


def test_daily_counts_deduplicate_offenses_across_restarts(spark, output, deliver):
    deliver(
        DistinctDailyCounts(spark, output),
        "offenses",
        [make_offense_row(1, delay=-400), make_offense_row(1), make_offense_row(None)],
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        lateness_boundary_rows = [
            make_offense_row(2, delay=29),
            make_offense_row(3, delay=28),
        ]
        deliver(
            fail_before_checkpoint_commit(DistinctDailyCounts(spark, output)),
            "offenses",
            lateness_boundary_rows,
        )
    job = deliver(
        DistinctDailyCounts(spark, output),
        "offenses",
        [make_offense_row(1, delay=28), make_offense_row(1, "fraud")],
    )
    assert_rows_equal(
        job.read(), [(date(2018, 3, 7), "theft", 2), (date(2018, 3, 7), "fraud", 1)]
    )
    assert_rows_equal(job.late.read(), [make_offense_row(2, delay=29)])


def test_late_weeks_are_merged_only_within_context_window(spark, output, deliver):
    first_batch = [
        ("2019-02", "a", "2"),
        ("2019-03", "a", "3"),
        ("2019-05", "a", "5"),
        ("2019-05", "b", "1"),
    ]
    deliver(SeriesContexts(spark, output, context=3), "weekly_counts", first_batch)
    late_batch = [
        ("2019-01", "a", "1"),
        ("2019-04", "a", "4"),
        ("2019-03", "a", "30"),
        ("2019-05", "a", "0"),
    ]
    job = deliver(SeriesContexts(spark, output, context=3), "weekly_counts", late_batch)
    assert_rows_equal(
        job.read(),
        [
            ("a", "2019-03", "2019-05", [30.0, 4.0, 5.0]),
            ("b", "2019-05", "2019-05", [1.0]),
        ],
    )
    assert_rows_equal(job.table.written_by(1).select("series"), [("a",)])


def test_alerts_are_upserted_and_deleted_without_rewriting_unchanged_rows(
    spark, output, deliver
):
    band = {"q10": [5.0] * 4, "q50": None, "q90": [9.0] * 4}
    forecasts = create_dataframe(
        spark, [(1, "model", "a", BASE_TIMESTAMP, band)], SCHEMAS["forecast_records"]
    )

    def run_alert_job(*counts):
        rows = [
            (f"2020-{week:02d}", "a", str(count))
            for week, count in enumerate(counts, start=1)
        ]
        return deliver(BandAlerts(forecasts, output), "weekly_counts", rows)

    columns = ["year_week", "target", "direction"]
    initial_alerts = [
        ("2020-01", 1, "below"),
        ("2020-02", 1, "below"),
        ("2020-03", 20, "above"),
    ]
    assert_rows_equal(
        run_alert_job(1, 1, 20, 9, 99).read().select(columns), initial_alerts
    )
    job = run_alert_job(5, 10, 7, 0, 99)
    assert_rows_equal(
        job.read().select(columns), [("2020-02", 10, "above"), ("2020-03", 20, "above")]
    )
    assert_rows_equal(
        job.table.written_by(1).select(columns), [("2020-02", 10, "above")]
    )


def test_large_count_and_alert_tables_are_not_broadcast_despite_small_files(
    spark, output
):
    band = {"q10": [5.0], "q50": None, "q90": [9.0]}
    job = BandAlerts(
        create_dataframe(
            spark,
            [(1, "model", "7", BASE_TIMESTAMP, band)],
            SCHEMAS["forecast_records"],
        ),
        output,
    )
    counts = spark.range(150_000).selectExpr(
        "string(id) AS series", "'2020-01' AS year_week", "1D AS target"
    )
    for batch_id in (0, 1):
        job.table.commit(
            batch_id,
            counts.selectExpr("*", "5D AS q10", "9D AS q90", "'below' AS direction"),
        )
    changes = job._changed_alerts(
        materialize(
            counts.selectExpr("series", "year_week", "6D AS target", "1 AS step")
        )
    )
    assert "Broadcast" not in get_physical_plan(changes) + get_physical_plan(job.read())
    assert_rows_equal(changes.select("series", "deleted"), [("7", True)])


def test_incoming_forecast_files_are_scored_exactly_once(spark, output, landing):
    actuals = create_dataframe(
        spark, [("2020-01", "a", "4"), ("2020-03", "a", "4")], SCHEMAS["weekly_counts"]
    )

    def write_and_score(job, file_name, series, *extra_lines):
        write_lines(
            Path(landing, file_name),
            [
                json.dumps({"series": series, "quantiles": {"0.5": [1, 1, None]}}),
                *extra_lines,
            ],
        )
        job.catch_up(read_line_stream(spark, landing))
        return job

    with pytest.raises(StreamingQueryException, match="Stopped"):
        write_and_score(
            fail_before_checkpoint_commit(ForecastScores(actuals, output)),
            "first.json.out",
            "a",
            '{"series": "a", "quant',
        )
    write_lines(Path(landing, "leftover.tmp"), ["{"])
    job = write_and_score(ForecastScores(actuals, output), "second.json.out", "unknown")
    assert_rows_equal(job.read().drop("line_id"), [("a", 1, 3.0), ("unknown", 0, None)])
    assert_rows_equal(
        job.quarantine.read().select("file_name", "reason"),
        [("landing/first.json.out", "bad_json")],
    )


def test_duplicate_lines_in_same_file_get_unique_ids(spark, output, landing):
    job = ForecastScores(
        create_dataframe(spark, [("2020-01", "a", "4")], SCHEMAS["weekly_counts"]),
        output,
    )
    write_lines(
        Path(landing, "a.json.out"),
        ['{"series": "a", "quantiles": {"0.5": [1]}}', "{"] * 3,
    )
    job.catch_up(read_line_stream(spark, landing))
    assert_rows_equal(job.read().drop("line_id"), [("a", 1, 3.0)] * 3)
    assert (
        len(
            {
                row.line_id
                for df in (job.read(), job.quarantine.read())
                for row in df.collect()
            }
        )
        == 6
    )
