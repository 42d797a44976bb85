"""Subcommands that turn events into actual and predicted counts, step by step or end to end."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from tallycast.cli.options import (
    Commands,
    add_command,
    add_cutoff_argument,
    add_length_arguments,
    add_panel_format_arguments,
    add_search_arguments,
    add_series_name_argument,
    parse_setting,
    build_search_config,
)
from tallycast.functions.periods import GRAINS
from tallycast.models.registry import FAMILIES, save_model
from tallycast.plans.end_to_end import (
    EventFiles,
    EventTable,
    forecast_seasonally,
    forecast_with_tuned_model,
)
from tallycast.plans.outcome import Outcome
from tallycast.plans.panel import build_panel
from tallycast.plans.records import build_records
from tallycast.plans.results import build_results
from tallycast.plans.scoring import fit_model, score_files
from tallycast.plans.tuning import Search, tune_from_files
from tallycast.sources.event_csv import EventExport
from tallycast.sources.forecast_json import FINISHED_FILES
from tallycast.sources.panel_csv import PanelFormat
from tallycast.sources.record_json import read_records
from tallycast.timeline import ForecastDates, Timeline

SEASONAL = "seasonal"


def add_commands(subparsers: Commands) -> None:
    _add_panel_arguments(add_command(subparsers, "panel", _run_panel))
    _add_records_arguments(add_command(subparsers, "records", _run_records))
    _add_tune_arguments(add_command(subparsers, "tune", _run_tune))
    _add_train_arguments(add_command(subparsers, "train", _run_train))
    _add_score_arguments(add_command(subparsers, "score", _run_score))
    _add_results_arguments(add_command(subparsers, "results", _run_results))
    _add_pipeline_arguments(add_command(subparsers, "run", _run_pipeline))


def _add_column_role_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time", help="column with the time of an event, if not the reported date"
    )
    parser.add_argument(
        "--series",
        action="append",
        help="series column, if not the category; repeat it for several",
    )
    parser.add_argument(
        "--counted",
        help="column whose non-null values are counted, if not the offense id",
    )


def _get_column_roles(args: Namespace) -> dict:
    return {
        role: value
        for role in ("time", "series", "counted")
        if (value := getattr(args, role))
    }


def _build_panel_format(args: Namespace, period: str) -> PanelFormat:
    return PanelFormat(period, args.series_name, args.count_digits, args.multi_line)


def _add_panel_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("events", help="CSV file, folder or glob")
    parser.add_argument(
        "output", help="folder for the panel, the quarantine and the report"
    )
    parser.add_argument(
        "--grain", choices=GRAINS, default="year_week", help="period to count by"
    )
    parser.add_argument(
        "--header",
        default=",".join(EventExport.columns),
        help="columns of files without a header",
    )
    _add_column_role_arguments(parser)
    parser.add_argument(
        "--time-format",
        help="Spark pattern, for times in neither of the two usual forms",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop on a date that cannot be read"
    )
    add_series_name_argument(parser)


def _run_panel(spark: SparkSession, args: Namespace) -> Outcome:
    """Step 1: aggregate events from CSV files into a zero-filled panel of counts."""
    export = EventExport(
        args.header.split(","), time_format=args.time_format, **_get_column_roles(args)
    )
    return build_panel(
        spark,
        args.events,
        args.output,
        export,
        grain=args.grain,
        series_name=args.series_name,
        strict=args.strict,
    )


def _add_records_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("panel", help="CSV file or folder")
    parser.add_argument(
        "output",
        help="folder for the train and test records, the quarantine and the report",
    )
    parser.add_argument(
        "--grain",
        choices=GRAINS,
        default="year_week",
        help="the kind of the panel's periods",
    )
    parser.add_argument(
        "--period", help="the panel's period column, if it is not named after the grain"
    )
    add_cutoff_argument(parser)
    add_panel_format_arguments(parser)


def _run_records(spark: SparkSession, args: Namespace) -> Outcome:
    """Step 2: convert a panel into one train and one test record per series."""
    panel_format = _build_panel_format(args, args.period or args.grain)
    return build_records(
        spark,
        args.panel,
        args.output,
        panel_format,
        cutoff=args.cutoff,
        grain=args.grain,
    )


def _add_tune_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("train", help="JSON-lines records to fit the models to")
    parser.add_argument(
        "test", help="the same series' whole histories, to score the trials on"
    )
    parser.add_argument(
        "output", help="folder for the models, the trial table and the report"
    )
    parser.add_argument(
        "--family", choices=FAMILIES, default=Search.family, help="kind of model"
    )
    add_search_arguments(parser)
    add_length_arguments(parser)
    add_series_name_argument(parser)


def _run_tune(spark: SparkSession, args: Namespace) -> Outcome:
    """Step 3: tune hyperparameters to minimize test RMSE. Completed trials are reused on restart."""
    search = build_search_config(args)
    timeline = Timeline(context=args.context, horizon=args.horizon)
    return tune_from_files(
        spark, args.train, args.test, args.output, search, timeline, args.series_name
    )


def _add_train_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("records", help="JSON-lines records to fit the model to")
    parser.add_argument("models", help="folder of saved models")
    parser.add_argument("name", help="name to save the model under")
    parser.add_argument(
        "--family", choices=FAMILIES, default=Search.family, help="kind of model"
    )
    parser.add_argument(
        "--set",
        dest="settings",
        type=parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="settings that are left out take the middle of their range",
    )
    add_length_arguments(parser)
    add_series_name_argument(parser)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Alternative to step 3: fit and save one model with fixed hyperparameters."""
    records = read_records(spark, args.records, args.series_name)
    timeline = Timeline(context=args.context, horizon=args.horizon)
    model = fit_model(records, args.family, dict(args.settings), timeline)
    save_model(spark, args.models, args.name, model)


def _add_score_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("models", help="folder of saved models")
    parser.add_argument(
        "name", help="the model to use; a search saves its winner as `best`"
    )
    parser.add_argument("records", help="JSON-lines records to continue")
    parser.add_argument("output", help="folder in which each model has a subfolder")
    add_series_name_argument(parser)


def _run_score(spark: SparkSession, args: Namespace) -> Outcome:
    """Step 4: generate quantile forecasts for every record with a saved model."""
    return score_files(
        spark, args.models, args.name, args.records, args.output, args.series_name
    )


def _add_results_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("forecasts", help="folder or glob of JSON-lines forecasts")
    parser.add_argument(
        "panel", help="CSV file or folder with the actual weekly counts"
    )
    parser.add_argument(
        "output", help="folder for the results, the quarantine and the report"
    )
    parser.add_argument(
        "--pattern",
        default=FINISHED_FILES,
        help="forecast files to read; `score` writes *.json",
    )
    parser.add_argument(
        "--first",
        type=date.fromisoformat,
        default=ForecastDates.first,
        help="date of the first step",
    )
    parser.add_argument(
        "--last",
        type=date.fromisoformat,
        default=ForecastDates.last,
        help="no step is dated later",
    )
    parser.add_argument(
        "--period", default=PanelFormat.period, help="the panel's column of week labels"
    )
    add_panel_format_arguments(parser)


def _run_results(spark: SparkSession, args: Namespace) -> Outcome:
    """Step 5: assign dates to the median forecasts and combine them with the actual counts."""
    panel_format = _build_panel_format(args, args.period)
    dates = ForecastDates(args.first, args.last)
    return build_results(
        spark,
        args.forecasts,
        args.panel,
        args.output,
        panel_format,
        name_pattern=args.pattern,
        dates=dates,
    )


def _add_pipeline_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "events", help="Parquet table, or with --csv a file, folder or glob"
    )
    parser.add_argument("output", help="folder in which each step has a subfolder")
    parser.add_argument(
        "--family",
        choices=[SEASONAL, *FAMILIES],
        default=Search.family,
        help="kind of forecaster",
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        help="the events are CSV files, each with its own header",
    )
    _add_column_role_arguments(parser)
    add_cutoff_argument(parser)
    add_length_arguments(parser)
    add_search_arguments(parser)


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run all five steps on an event table or CSV exports. Completed steps are skipped on restart."""
    events = (EventFiles if args.csv else EventTable)(
        args.events, **_get_column_roles(args)
    )
    timeline = Timeline(args.cutoff, args.context, args.horizon)
    if args.family == SEASONAL:
        forecast_seasonally(spark, events, args.output, timeline)
    else:
        forecast_with_tuned_model(
            spark, events, args.output, timeline, build_search_config(args)
        )
