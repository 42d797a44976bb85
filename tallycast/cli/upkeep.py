"""Subcommands that ingest raw files and incrementally update stored tables."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tallycast.cli.options import (
    Commands,
    add_command,
    add_cutoff_argument,
    add_length_arguments,
)
from tallycast.plans.ingest import ingest_forecasts, ingest_offenses, ingest_records
from tallycast.plans.upkeep import (
    CurrentOffenses,
    CurrentPanel,
    CurrentRecords,
    PublishedForecasts,
)
from tallycast.sources.tables import SCHEMAS
from tallycast.streaming.arrivals import StreamJob, read_file_stream, read_line_stream
from tallycast.streaming.contexts import SeriesContexts
from tallycast.streaming.counts import DistinctDailyCounts, WeeklyCounts
from tallycast.streaming.monitoring import BandAlerts, ForecastScores
from tallycast.timeline import Timeline

LOADERS = {
    "offenses": ingest_offenses,
    "records": ingest_records,
    "forecasts": ingest_forecasts,
}

# Maps each merge target to its table class and the input table whose schema its batches use.
MERGE_TARGETS = {
    "offenses": (CurrentOffenses, "offenses"),
    "panel": (CurrentPanel, "offenses"),
    "records": (CurrentRecords, "weekly_counts"),
    "forecasts": (PublishedForecasts, "forecast_records"),
}

STREAMS = (
    "weekly-counts",
    "daily-counts",
    "contexts",
    "forecast-scores",
    "band-alerts",
)


def add_commands(subparsers: Commands) -> None:
    _add_ingest_arguments(add_command(subparsers, "ingest", _run_ingest))
    _add_merge_arguments(add_command(subparsers, "merge", _run_merge))
    _add_stream_arguments(add_command(subparsers, "stream", _run_stream))


def _add_ingest_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=LOADERS, help="what the lines hold")
    parser.add_argument("source", help="text file, folder or glob")
    parser.add_argument("output", help="folder for the typed and the quarantined rows")


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV or JSON lines into a typed table, and quarantine invalid rows with a reason."""
    LOADERS[args.kind](spark, args.source, args.output)


def _add_export_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export",
        help="new folder for a plain Parquet copy of the table as it stands afterwards",
    )


def _add_merge_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=MERGE_TARGETS, help="the table to keep")
    parser.add_argument(
        "batch",
        type=int,
        help="number of the load; one that the table already has is skipped",
    )
    parser.add_argument("source", help="Parquet files with the load's rows")
    parser.add_argument("folder", help="where the table is stored")
    _add_export_argument(parser)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one numbered batch into a stored table."""
    table_cls, input_table = MERGE_TARGETS[args.kind]
    table = table_cls(spark, args.folder)
    table.merge(
        args.batch, spark.read.schema(SCHEMAS[input_table]).parquet(args.source)
    )
    if args.export:
        table.read().write.parquet(args.export)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=STREAMS, help="the table to keep")
    parser.add_argument(
        "landing",
        help="folder in which files arrive: JSON lines for forecast-scores, else Parquet",
    )
    parser.add_argument(
        "folder", help="where the stream keeps its progress and its tables"
    )
    parser.add_argument(
        "--against",
        help="Parquet table of weekly counts (forecast-scores) or forecasts (band-alerts)",
    )
    parser.add_argument(
        "--every",
        help="keep running at an interval like '10 minutes' instead of stopping when done",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="works a backlog off in several batches"
    )
    add_cutoff_argument(parser)
    add_length_arguments(parser)
    _add_export_argument(parser)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream files that have arrived since the last run into a stored table."""
    job, stream_df = _open_stream(spark, args)
    job.start(stream_df, args.every).awaitTermination()
    if args.export:
        job.read().write.parquet(args.export)


def _open_stream(spark: SparkSession, args: Namespace) -> tuple[StreamJob, DataFrame]:
    job_dir = args.folder
    timeline = Timeline(args.cutoff, args.context, args.horizon)

    def read_landing_stream(table: str) -> DataFrame:
        return read_file_stream(
            spark, args.landing, table, files_per_batch=args.files_per_batch
        )

    def read_reference_table(table: str) -> DataFrame:
        if args.against is None:
            raise SystemExit(
                f"{args.kind} needs --against, a table of {table.replace('_', ' ')}"
            )
        return spark.read.schema(SCHEMAS[table]).parquet(args.against)

    if args.kind == "weekly-counts":
        return WeeklyCounts(spark, job_dir), read_landing_stream("offenses")
    if args.kind == "daily-counts":
        return DistinctDailyCounts(spark, job_dir), read_landing_stream("offenses")
    if args.kind == "contexts":
        return SeriesContexts(spark, job_dir, timeline.context), read_landing_stream(
            "weekly_counts"
        )
    if args.kind == "band-alerts":
        return BandAlerts(
            read_reference_table("forecast_records"), job_dir, timeline
        ), read_landing_stream("weekly_counts")
    scores_job = ForecastScores(
        read_reference_table("weekly_counts"), job_dir, timeline
    )
    return scores_job, read_line_stream(spark, args.landing, args.files_per_batch)
