"""Subcommand that runs the built-in queries against a data directory."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallycast.cli.options import Commands, add_command
from tallycast.queries import (
    evaluation,
    exploration,
    forecasting,
    ingestion,
    learning,
    panels,
    quality,
    records,
    upkeep,
)

QUERY_MODULES = (
    ingestion,
    quality,
    panels,
    records,
    exploration,
    forecasting,
    learning,
    evaluation,
    upkeep,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def add_commands(subparsers: Commands) -> None:
    query_subparsers = add_command(subparsers, "query", _query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        parser = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        parser.add_argument("data", help="folder that holds the input tables")
        parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        parser.set_defaults(query=query)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in data quality check, analysis or forecast. `query --help` lists them."""
    result_df = args.query(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
