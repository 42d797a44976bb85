"""Assertion helpers and reference table readers that are independent of the library's Spark code."""

import json
import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.queries.inputs import CELLS_SQL
from tallycast.sources.tables import SCHEMAS, table_path


class Stopped(Exception):
    """Raised to simulate a job's process being killed at that point."""


def stop(*_, **__):
    raise Stopped


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS
) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        relation = conn.sql(statement)
        return list(relation.columns), relation.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    if isinstance(value, list | tuple):
        return (3, tuple(map(_sort_key, value)))
    return (2, value)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other


def assert_rows_equal(actual: DataFrame | list, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(map(tuple, rows), key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(rows) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: str) -> list[str]:
    """Read all lines from the part files in a Spark output directory."""
    return [
        line
        for path in sorted(Path(output_dir).glob("part-*"))
        for line in path.read_text("utf-8").splitlines()
    ]


def read_output_json(output_dir: str) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(output_dir)]


def parse_numbers(raw_values: list | None) -> np.ndarray:
    matches = (
        text is not None and re.fullmatch(r"[0-9]{1,9}([.]0)?", text)
        for text in raw_values or []
    )
    return np.array([float(match[0]) if match else np.nan for match in matches])


def load_records(data_dir: str, channel: str) -> dict[str, np.ndarray]:
    statement = f"SELECT series, target FROM series_records WHERE channel = '{channel}' ORDER BY record_id"
    return {
        series: parse_numbers(target)
        for series, target in fetch_sql_rows(data_dir, statement)
        if series is not None
    }


def load_cells(data_dir: str) -> dict[str, dict[str, float]]:
    cells = {}
    for series, week, target in fetch_sql_rows(
        data_dir, f"WITH {CELLS_SQL} SELECT * FROM cells ORDER BY ALL"
    ):
        cells.setdefault(series, {})[week] = target
    return cells


def get_held_out_values(
    train: np.ndarray, test: np.ndarray | None, horizon: int = 52
) -> np.ndarray:
    held_out = np.array([]) if test is None else test[len(train) :][:horizon]
    return np.pad(held_out, (0, horizon - len(held_out)), constant_values=np.nan)


def pooled_rmse(errors) -> float:
    return math.sqrt(np.nanmean(np.square(errors)))


def compute_held_out_rmse(
    data_dir: str, forecasts: dict[str, list[float]]
) -> tuple[float, float]:
    """Return the held-out RMSE of `forecasts` and of a baseline that predicts each series' training mean."""
    train = load_records(data_dir, "train")
    test = load_records(data_dir, "test")
    actual = np.array(
        [get_held_out_values(train[series], test.get(series)) for series in forecasts]
    )
    means = np.array([[np.nanmean(train[series])] for series in forecasts])
    return pooled_rmse(np.array(list(forecasts.values())) - actual), pooled_rmse(
        means - actual
    )


def is_valid_forecast(values: list[float] | None, horizon: int = 52) -> bool:
    return (
        values is not None
        and len(values) == horizon
        and all(0 <= value < math.inf for value in values)
    )


def generate_seasonal_counts(
    rng: np.random.Generator, level: float, n_weeks: int, peak_week: float = 20
) -> np.ndarray:
    """Generate overdispersed weekly counts with yearly seasonality."""
    mean = level * np.exp(
        0.5 * np.cos(2 * np.pi * (np.arange(n_weeks) - peak_week) / 52)
    )
    return rng.poisson(mean * rng.gamma(40, 1 / 40, n_weeks)).astype(float)


def assert_approx_nearest_neighbors(rows: list, vectors: dict[str, np.ndarray]) -> None:
    """Assert that each series has five ranked neighbors, or all other series if there are fewer.

    Reported correlations must be exact, and their mean must be within 0.05 of the true top five's mean.
    """
    n_neighbors = max(0, min(5, len(vectors) - 1))
    assert (
        len({(row.series, row.neighbor) for row in rows})
        == len(rows)
        == n_neighbors * len(vectors)
    )
    if not rows:
        return
    index = {name: i for i, name in enumerate(vectors)}
    exact_corr = np.corrcoef(list(vectors.values()))
    np.fill_diagonal(exact_corr, -np.inf)
    neighbor_corr = np.full((len(vectors), n_neighbors), np.nan)
    for row in rows:
        assert math.isclose(
            row.correlation,
            exact_corr[index[row.series], index[row.neighbor]],
            abs_tol=1e-9,
        )
        neighbor_corr[index[row.series], row.place - 1] = row.correlation
    assert (np.diff(neighbor_corr) <= 0).all()
    assert neighbor_corr.mean() >= np.sort(exact_corr)[:, -n_neighbors:].mean() - 0.05
