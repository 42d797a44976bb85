"""Tests for CLI commands as a user would chain them. All exported lines are synthetic test data."""

import csv
import json
from datetime import date

import pytest

from tallycast.cli import build_parser
from tallycast.queries.panels import PANEL_BY_WEEK_SQL, PANEL_BY_YEAR_SQL
from tallycast.queries.upkeep import CURRENT_OFFENSES_SQL
from tallycast.sources.tables import read_table


@pytest.mark.parametrize(
    "text", ["cells", "cells=8", "cells=16:8", "cells=0:8:log", "cells=a:b"]
)
def test_invalid_range_exits_with_error_message(text, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["tune", "train", "test", "output", "--range", text])
    assert "is no range like" in capsys.readouterr().err
