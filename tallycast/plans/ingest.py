"""Ingest raw lines into typed tables.

Each job parses its input once and writes two partitions in a single pass: `loaded/part=typed` for valid
rows, and `loaded/part=quarantine` for the file name, raw text and rejection reason (`status`) of all others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.sources.event_csv import parse_offense_lines
from tallycast.sources.forecast_json import FINISHED_FILES, parse_quantile_lines
from tallycast.sources.lines import read_lines
from tallycast.sources.record_json import parse_record_lines


def ingest_offenses(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load offense CSV exports and return every non-header line with its status and typed columns."""
    columns = [
        "offense_id",
        "incident_id",
        "offense_category_id",
        "reported_date",
        "precinct_id",
        "incident_address",
    ]
    return _load(
        parse_offense_lines(read_lines(spark, source)), columns, output
    ).select("line_id", "status", *columns)


def ingest_records(
    spark: SparkSession, source: str, output: str, series_field: str = "series"
) -> DataFrame:
    """Load series records and return every line with its status, typed columns and source directory as `channel`."""
    columns = ["series", "start", "target"]
    loaded = _load(
        parse_record_lines(read_lines(spark, source), series_field), columns, output
    )
    return loaded.select(
        "line_id",
        F.substring_index("file_name", "/", 1).alias("channel"),
        "status",
        *columns,
    )


def ingest_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    name_pattern: str = FINISHED_FILES,
    series_field: str = "series",
) -> DataFrame:
    """Load completed forecast files and return one row per record and quantile, accepting any quantile name."""
    is_valid = F.col("status") == "ok"
    by_quantile = (
        parse_quantile_lines(read_lines(spark, source, name_pattern), series_field)
        .select(
            "*",
            F.explode_outer(F.when(is_valid, F.col("quantiles"))).alias(
                "quantile", "forecast"
            ),
        )
        .filter(~is_valid | F.col("quantile").isNotNull())
        .withColumn("n_steps", F.array_size("forecast"))
    )
    columns = ["quantile", "series", "n_steps", "forecast"]
    return (
        _load(by_quantile, columns, output)
        .filter(F.col("part") == "typed")
        .select("line_id", *columns)
    )


def _load(parsed: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    is_valid = F.col("status") == "ok"
    rows = parsed.select(
        "line_id",
        "file_name",
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in columns),
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(is_valid, "typed").otherwise("quarantine").alias("part"),
    )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("part").parquet(f"{output}/loaded")
    return parsed.sparkSession.read.schema(rows.schema).parquet(f"{output}/loaded")
