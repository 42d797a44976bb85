"""Read and write Parquet tables. Each input is stored as `NAME.parquet` in a single data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "offenses": (
        "offense_id bigint, incident_id bigint, offense_category_id string, reported_date timestamp_ntz, "
        "precinct_id bigint, incident_address string, notes string, loaded_at timestamp_ntz"
    ),
    "offense_lines": LINE_SCHEMA,
    "offense_categories": "offense_category_id string, category_group string",
    "weekly_counts": "year_week string, series string, target string",
    "series_records": "record_id bigint, channel string, series string, start string, target array<string>",
    "series_catalog": "series string, agency_id bigint, offense_category_id string",
    "record_lines": LINE_SCHEMA,
    "scoring_lines": LINE_SCHEMA,
    "forecast_records": (
        "forecast_id bigint, model_name string, series string, scored_at timestamp_ntz, "
        "quantiles struct<q10: array<double>, q50: array<double>, q90: array<double>>"
    ),
    "scheduled_events": "entry_id bigint, event_name string, kind string, first_date date, last_date date",
    "tuning_candidates": "cand_id bigint, context_length int, season_length int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each table at `output_dir/NAME` and return the stored tables by name."""
    return {
        name: store_table(df, f"{output_dir}/{name}") for name, df in tables.items()
    }
