"""Arguments shared by multiple subcommands."""

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import SparkSession

from tallycast.functions.numbers import MAX_EXACT_DIGITS
from tallycast.models.search import Range
from tallycast.plans.tuning import Search
from tallycast.timeline import Timeline


class Commands(Protocol):
    """The return type of `ArgumentParser.add_subparsers`."""

    def add_parser(self, name: str, **kwargs: object) -> ArgumentParser: ...


def add_command(
    subparsers: Commands, name: str, run: Callable[[SparkSession, Namespace], object]
) -> ArgumentParser:
    """Register a subcommand that calls `run` and uses its docstring as the help text."""
    parser = subparsers.add_parser(
        name,
        help=run.__doc__,
        description=run.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=run)
    return parser


def add_series_name_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--series-name",
        default="series",
        help="what panel, record and forecast files call the series",
    )


def add_panel_format_arguments(parser: ArgumentParser) -> None:
    add_series_name_argument(parser)
    parser.add_argument(
        "--count-digits",
        type=int,
        default=MAX_EXACT_DIGITS,
        help="a longer count is taken as missing",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="fields may hold line breaks, so one task reads each file",
    )


def add_cutoff_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        default=Timeline.cutoff,
        help="label of the first period that is held out",
    )


def add_length_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--context",
        type=int,
        default=Timeline.context,
        help="weeks of history that a model sees",
    )
    parser.add_argument(
        "--horizon", type=int, default=Timeline.horizon, help="weeks to forecast"
    )


def add_search_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--range",
        dest="ranges",
        type=parse_range,
        action="append",
        default=[],
        metavar="NAME=LOW:HIGH[:log]",
        help="replaces the family's range of one setting; whole-number ends keep the setting whole",
    )
    parser.add_argument(
        "--trials", type=int, default=Search.trials, help="most models to fit"
    )
    parser.add_argument(
        "--parallel",
        type=int,
        default=Search.parallel,
        help="trials that share their passes",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=Search.seed,
        help="another seed tries other settings",
    )


def build_search_config(args: Namespace) -> Search:
    return Search(args.family, dict(args.ranges), args.trials, args.parallel, args.seed)


def parse_range(text: str) -> tuple[str, Range]:
    name, _, bounds = text.partition("=")
    try:
        low, high = map(_parse_number, bounds.removesuffix(":log").split(":"))
        return name, Range(low, high, logarithmic=bounds.endswith(":log"))
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text!r} is no range like cells=70:100 or learning_rate=0.0001:0.001:log"
        ) from error


def parse_setting(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    try:
        return name, _parse_number(value)
    except ValueError as error:
        raise ArgumentTypeError(f"{text!r} is no setting like cells=80") from error


def _parse_number(text: str) -> float:
    return int(text) if text.isdecimal() else float(text)
