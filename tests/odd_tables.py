"""Small input tables in which nearly every row covers an edge case.

All offenses, addresses and malformed lines are synthetic test data.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
DOUBLES = pa.list_(pa.float64())
LINE_COLUMN_TYPES = {"line_id": LONG, "file_name": TEXT, "line": TEXT}
TABLE_COLUMN_TYPES = {
    "offenses": {
        "offense_id": LONG,
        "incident_id": LONG,
        "offense_category_id": TEXT,
        "reported_date": TIME,
        "precinct_id": LONG,
        "incident_address": TEXT,
        "notes": TEXT,
        "loaded_at": TIME,
    },
    "offense_lines": LINE_COLUMN_TYPES,
    "offense_categories": {"offense_category_id": TEXT, "category_group": TEXT},
    "weekly_counts": {"year_week": TEXT, "series": TEXT, "target": TEXT},
    "series_records": {
        "record_id": LONG,
        "channel": TEXT,
        "series": TEXT,
        "start": TEXT,
        "target": pa.list_(TEXT),
    },
    "series_catalog": {"series": TEXT, "agency_id": LONG, "offense_category_id": TEXT},
    "record_lines": LINE_COLUMN_TYPES,
    "scoring_lines": LINE_COLUMN_TYPES,
    "forecast_records": {
        "forecast_id": LONG,
        "model_name": TEXT,
        "series": TEXT,
        "scored_at": TIME,
        "quantiles": pa.struct({"q10": DOUBLES, "q50": DOUBLES, "q90": DOUBLES}),
    },
    "scheduled_events": {
        "entry_id": LONG,
        "event_name": TEXT,
        "kind": TEXT,
        "first_date": pa.date32(),
        "last_date": pa.date32(),
    },
    "tuning_candidates": {
        "cand_id": LONG,
        "context_length": pa.int32(),
        "season_length": pa.int32(),
    },
    "events": {"event_id": LONG, "ts": TIME, "user_id": LONG},
}

# The last two names sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "café",
    "café",
    'x,"y"\\',
    "two\r\nlines",
    "null",
    "￥",
    "\U0001f600",
]
BAD_COUNTS = [
    None,
    "",
    "NaN",
    "-1.0",
    "1,204.0",
    "<5",
    "7\n",
    " 7",
    "7.5",
    "1e3",
    "1000000000",
    "٣",
]
BAD_LABELS = [None, "", "2018-W07", "18/7", "2018-07\n", "2018-7", "2020-01 "]
WEEKS = sorted(
    {(date(2016, 1, 1) + timedelta(days)).strftime("%Y-%V") for days in range(1837)}
)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, column_types in TABLE_COLUMN_TYPES.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    offenses = _make_offenses(rng)
    return {
        "offenses": offenses,
        "offense_lines": _add_row_numbers(
            ("exports/odd.csv", line) for line in _make_offense_lines(rng)
        ),
        "offense_categories": [
            ("a", "first"),
            ("A", "first"),
            ("", ""),
            ("null", None),
            ("unused", "last"),
        ],
        "weekly_counts": _make_weekly_counts(rng),
        "series_records": _add_row_numbers(_make_series_records(rng)),
        "series_catalog": [
            (name, rng.choice([9, 10, -1]), rng.choice([*EDGE_CASE_NAMES[:4], None]))
            for name in EDGE_CASE_NAMES[:-1]
        ],
        "record_lines": _add_row_numbers(_make_record_lines(rng)),
        "scoring_lines": _add_row_numbers(_make_scoring_lines(rng)),
        "forecast_records": _add_row_numbers(_forecast_records(rng)),
        "scheduled_events": _add_row_numbers(_scheduled_events()),
        "tuning_candidates": _add_row_numbers(
            [
                (155, 52),
                (155, 52),
                (0, 52),
                (8, -1),
                (1, 1),
                (30, 60),
                (2000, 100),
                (40, 7),
            ]
        ),
        "events": [(row[1] or 0, row[3], row[4]) for row in offenses],
    }


def _add_row_numbers(rows) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def _make_offenses(rng: Random) -> list[tuple]:
    year_ends = [
        datetime(year, 12, 28, 23, 59, 59) + timedelta(days)
        for year in range(2015, 2021)
        for days in range(8)
    ]
    dst_gap_time = datetime(2018, 3, 11, 2, 30)
    random_times = [
        datetime(2016, 1, 1) + timedelta(hours=rng.randrange(44000)) for _ in range(250)
    ]
    timestamps = [
        *year_ends,
        dst_gap_time,
        datetime(2020, 1, 1),
        datetime(1999, 1, 1),
        *random_times,
    ]
    rows = []
    for _ in range(900):
        reported_at = rng.choice(timestamps)
        delay = timedelta(rng.choice([-400, 0, 1, 2, 7, 8, 28, 29, 500]))
        loaded_at = datetime.combine(reported_at.date(), datetime.min.time()) + delay
        fields = [
            rng.randrange(300),
            rng.randrange(100),
            rng.choice(EDGE_CASE_NAMES),
            reported_at,
            rng.randrange(3),
        ]
        rows.append(
            (
                *(None if rng.random() < 0.06 else field for field in fields),
                None,
                None,
                loaded_at,
            )
        )
    null_ids_row = (
        None,
        None,
        "never counted",
        dst_gap_time,
        1,
        None,
        None,
        dst_gap_time,
    )
    superseded_row = (
        1,
        1,
        "mistyped",
        datetime(2005, 5, 5),
        1,
        None,
        None,
        datetime(2005, 5, 6),
    )
    load_time_ties = [
        (*row[:2], rng.choice(EDGE_CASE_NAMES), *row[3:]) for row in rows[:80]
    ]
    reloaded_rows = [(*row[:7], row[7] + timedelta(402)) for row in rows[:150]]
    return [
        *rows,
        *rows[:40],
        *load_time_ties,
        *reloaded_rows,
        null_ids_row,
        superseded_row,
    ]


def _make_offense_lines(rng: Random) -> list[str]:
    ids = [
        "1",
        "007",
        "",
        '""',
        '"5"',
        "999999999999999999",
        "9999999999999999999",
        "-1",
        " 1",
        "1.0",
        "٣",
    ]
    categories = [
        "a",
        "A",
        "a ",
        " a",
        "",
        '""',
        '"x,""y""\\"',
        "#a",
        'in"side',
        "null",
    ]
    timestamps = [
        *(
            "2018-03-11 02:30:00",
            '"2016-01-01 00:00:00"',
            "2019-12-30 23:59:59",
            "2020-02-29 12:00:00",
            "",
        ),
        *(
            "3/7/2018 12:05:00 AM",
            "3/7/2018 12:05:00 PM",
            "12/31/2018 11:59:59 PM",
            "03/07/2018 02:05:00 PM",
        ),
        *(
            "2019-02-29 12:00:00",
            "13/1/2018 1:00:00 PM",
            "3/7/2018 14:05:00 PM",
            "2018-03-07 14:05:60",
            "2018-03-07",
        ),
    ]
    field_choices = [
        ids[:5] * 4 + ids,
        ids[:5],
        categories,
        timestamps,
        ids[:5] * 4 + ids,
        ["", "1 Main St", '"2, rear"'],
    ]
    lines = [",".join(map(rng.choice, field_choices)) for _ in range(400)]
    edge_case_lines = [
        "",
        ",,,,,",
        "1,2,a",
        "1,2,a,,3,4,5",
        "," * 30000,
        '1,2,"unclosed,,3,4',
        "OFFENSE_ID,ANYTHING",
    ]
    return [*lines, *lines[:9], *edge_case_lines]


def _make_counts(rng: Random, size: int) -> list[str | None]:
    level = rng.choice([0, 1, 8, 40, 300, 5e8])
    peak_week = rng.choice([0, 26])
    amplitude = rng.choice([0, 0.6, 0.6])

    def make_count(week: int) -> str | None:
        count = level * (
            1
            + amplitude
            * (math.cos((week - peak_week) * math.tau / 52) + rng.random() / 2)
        )
        return (
            rng.choice(BAD_COUNTS)
            if rng.random() < 0.004
            else f"{int(count)}{rng.choice(['', '.0'])}"
        )

    return [make_count(week) for week in range(size)]


def _make_weekly_counts(rng: Random) -> list[tuple]:
    rows = []
    week_ranges = [WEEKS] * 8 + [
        WEEKS[215:],
        WEEKS[:25],
        WEEKS[100:126],
        WEEKS[::2],
        WEEKS[:1],
    ]
    for name, weeks in zip([*EDGE_CASE_NAMES, None], week_ranges):
        counts = _make_counts(rng, len(weeks))
        rows += [
            (week, name, count)
            for week, count in zip(weeks, counts)
            if rng.random() > 0.002
        ]
    restated_rows = [
        (week, name, str(rng.randrange(60))) for week, name, _ in rng.sample(rows, 200)
    ]
    bad_label_rows = [
        (label, rng.choice(EDGE_CASE_NAMES), "3")
        for label in [*BAD_LABELS, "2017-53", "2018-00", "2019-99"]
    ]
    bad_count_rows = [("2019-07", "only dirt", count) for count in BAD_COUNTS]
    null_key_rows = [
        ("2018-77", None, "1"),
        (None, None, None),
        (None, "no weeks", "1"),
    ]
    return [
        *rows,
        *rows[::50],
        *restated_rows,
        *bad_label_rows,
        *bad_count_rows,
        *null_key_rows,
    ]


def _make_series_records(rng: Random) -> list[tuple]:
    rows = []
    train_sizes = [
        209,
        209,
        0,
        1,
        20,
        51,
        52,
        104,
        105,
        207,
        1000,
        130,
        209,
        *[209] * 7,
    ]
    for name, train_size in zip([*EDGE_CASE_NAMES, None, *"bcdefgh"], train_sizes):
        values = _make_counts(rng, train_size + rng.choice([0, 10, 55, 55, 55]))
        start = rng.choice(["2016-01", "2016-53", "2099-40", "2017-53", None])
        rows += [
            ("train", name, start, values[:train_size]),
            ("test", name, start, values),
        ]
    return [
        ("train", "", "2001-01", ["1"]),
        *rows,
        *rows[:2],
        ("train", "copy", "2016-01", rows[-2][3]),
        ("train", "no target", None, None),
        ("test", "no target", None, None),
        ("train", "only dirt", "2016-01", BAD_COUNTS),
        ("test", "only dirt", "2016-01", [*BAD_COUNTS, "4"]),
        ("train", "fell silent", "2016-01", ["9"] * 30 + [None] * 179),
        ("test", "fell silent", "2016-02", ["9"] * 264),
        ("test", "only test", "2016-01", ["2"] * 264),
        ("other", "other channel", "2016-01", ["2"]),
    ]


def _make_malformed_json(line: str) -> list[str]:
    truncated_lines = [line[:-1], line[:40]]
    extra_token_lines = [
        f"[{line}]",
        line + line,
        f"{line},{line}",
        f"{line} x",
        line + "]}",
    ]
    return [
        "",
        "null",
        "5",
        "{}",
        *truncated_lines,
        *extra_token_lines,
        line.replace('"', "'"),
    ]


def _make_record_lines(rng: Random) -> list[tuple]:
    targets = [
        [],
        [None],
        ["26.0", "3"],
        [26, 26.0, -1.5, 1e300],
        [*BAD_COUNTS, 4, True, [1], {"a": 1}],
    ]
    records = [
        {
            "series": series,
            "target": target,
            "start": rng.choice(["2016-01", "", 2016, None]),
        }
        for series in [*EDGE_CASE_NAMES[5:9], EDGE_CASE_NAMES[-1], "", 5, None, ["a"]]
        for target in [*targets, "[1]", {"0": 1}, None]
    ]
    lines = [
        json.dumps(
            record, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        for record in records
    ]
    lines += [
        '\t{ "x" : {"series": 1}, "target" : [ 1 ] , "series" : "a" } ',
        *_make_malformed_json(lines[2]),
    ]
    return [
        (rng.choice(["train/a.json", "test/b/c.json", "bare.json", "/rooted"]), line)
        for line in lines
    ]


def _make_quantile_values(rng: Random, level: float, edge_values: list) -> list:
    size = rng.choice([52] * 8 + [0, 10, 60])
    return [
        (
            rng.choice(edge_values)
            if rng.random() < 0.01
            else round(level * rng.uniform(0.7, 1.3), 1)
        )
        for _ in range(size)
    ]


def _make_scoring_lines(rng: Random) -> list[tuple]:
    levels = ("0.1", "0.5", "0.25")
    records = [
        {
            "series": name,
            "quantiles": {
                level: _make_quantile_values(rng, 20, [None, -1, 1e-7])
                for level in levels
            },
        }
        for name in [*EDGE_CASE_NAMES, "a", "unknown", None, 7]
    ]
    edge_case_medians = [
        {"0.5": [1, "2"]},
        {"0.5": None},
        {"0.5": [3], "mean": 3},
        {"0.5": [True]},
    ]
    for quantiles in [{}, None, [1], {"0.50": [1]}, *edge_case_medians]:
        records.append({"series": "a", "quantiles": quantiles})
    lines = [
        json.dumps(record) for record in [*records, {"series": "a", "error": "failed"}]
    ]
    wrong_suffix_rows = [
        (name, lines[0])
        for name in ("s/a.json.out.tmp", "s/a.JSON.OUT", "s/a.json_out")
    ]
    return [
        *(("s/a.json.out", line) for line in [*lines, *_make_malformed_json(lines[2])]),
        *wrong_suffix_rows,
    ]


def _forecast_records(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(70):
        edge_values = [None, math.nan, math.inf, -math.inf, -2.0, 100.0]
        levels = (("q10", 5), ("q50", 20), ("q90", 45))
        quantiles = {
            name: (
                None
                if rng.random() < 0.04
                else _make_quantile_values(rng, level, edge_values)
            )
            for name, level in levels
        }
        series = rng.choice([*EDGE_CASE_NAMES[1:], "unknown", None])
        scored_at = datetime(2021, 1, rng.randint(1, 3))
        rows.append(
            (
                rng.choice(["m", "M", ""]),
                series,
                scored_at,
                None if rng.random() < 0.04 else quantiles,
            )
        )
    return [*rows, ("never named a series", None, datetime(2021, 1, 1), None)]


def _scheduled_events() -> list[tuple]:
    return [
        ("across New Year", "holiday", date(2018, 12, 29), date(2019, 1, 2)),
        ("repeated", "holiday", date(2018, 12, 29), date(2019, 1, 2)),
        ("overlapping", "political", date(2018, 12, 31), date(2019, 3, 1)),
        ("one day", "holiday", date(2016, 1, 1), None),
        ("in the horizon", "political", date(2020, 1, 2), date(2020, 2, 2)),
        ("other case", "Holiday", date(2019, 12, 30), None),
        ("no kind", None, date(2017, 1, 1), date(2017, 2, 1)),
        ("no first day", "holiday", None, date(2017, 6, 1)),
        ("reversed", "festival", date(2018, 3, 12), date(2018, 3, 10)),
        ("long after", "fair", date(2030, 1, 1), None),
    ]
