"""Tests for category code tables and for event-aware, daily and monthly forecasts on held-out periods."""

import json
import time

import pytest

from tallycast.models.lifts import LIFT_SCHEMA, remove_event_effects
from tallycast.plans.featured import train_featured
from tallycast.sources.tables import read_table
from tests.support import create_dataframe, write_lines


def test_remove_event_effects_runs_in_linear_time(spark):
    flags = [0, 1] * 20_000
    schema = "target array<double>, cat array<int>, dynamic_feat array<array<int>>"
    records_df = create_dataframe(
        spark, [([4.0 + 2 * flag for flag in flags], [0], [flags])], schema
    ).localCheckpoint()
    adjusted_df = remove_event_effects(
        records_df,
        create_dataframe(spark, [([0], [0.5])], LIFT_SCHEMA).localCheckpoint(),
        1,
        1,
    )
    start_time = time.monotonic()
    [(target,)] = adjusted_df.select("target").collect()
    # Recomputing all factors for each period would take minutes.
    assert time.monotonic() - start_time < 30
    assert target == pytest.approx([4.0] * len(flags))


def test_rejects_dynamic_features_that_do_not_cover_horizon(spark, tmp_path, output):
    record = {
        "series": "a",
        "target": [1, 2],
        "cat": [0, 0],
        "dynamic_feat": [[0, 0], [0, 1]],
    }
    with pytest.raises(ValueError, match="do not cover"):
        train_featured(
            spark,
            write_lines(tmp_path / "records.json", [json.dumps(record)]),
            output,
            "events",
        )
