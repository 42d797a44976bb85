"""Command-line interface: a thin wrapper around the library, with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tallycast
from tallycast.cli import forecasting, reports, upkeep
from tallycast.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallycast", description=tallycast.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (forecasting, upkeep, reports):
        module.add_commands(subparsers)
    return parser
