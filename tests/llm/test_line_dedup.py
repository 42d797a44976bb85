"""Test line deduplication against a reference implementation that counts every line."""

from collections import defaultdict

import pytest

from tallycast.llm import corpus, queries
from tallycast.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    lower,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_rows_equal, get_physical_plan, run_sql

NOTICES = [
    "All rights reserved",
    "\tALL RIGHTS reserved \r",
    "Éte",
    "éte",
    " all rights reserved",
    "ok",
    " ",
]
ROWS = [
    *make_edge_case_rows(),
    *(
        (doc_id, f"{prose(doc_id, 5)}\n{NOTICES[doc_id % 7]}\n\n{NOTICES[doc_id % 2]}")
        for doc_id in range(16)
    ),
    (20, "twice here\ntwice here\ntwice here"),
    *[(21, "ok\nrow given thrice")] * 3,
    (None, "ok"),
]


def reference_line_dedup(rows, min_documents, min_length, keep_first):
    def normalize_line(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    occurrences_by_line = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for line_number, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_line[normalize_line(line)].append((row, line_number))
    dropped = {
        occurrence
        for text, occurrences in occurrences_by_line.items()
        if len(text) >= min_length
        and len({row for row, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if (row, line_number) not in dropped
        ]
        yield row[0], row[1] and "\n".join(retained_lines), *CONFLICTING_COLUMNS, len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize(
    ("settings", "bits_per_line"),
    [((3, 1, False), 16), ((2, 3, True), 16), ((3, 0, True), 0)],
)
def test_edge_cases_match_reference_regardless_of_filter_size(
    spark, settings, bits_per_line
):
    cleaned_df = drop_repeated_lines(
        make_documents_df(spark, ROWS), *settings, bits_per_line, with_counts=True
    )
    assert_rows_equal(cleaned_df, list(reference_line_dedup(ROWS, *settings)))


def test_shuffle_join_above_broadcast_threshold_matches_reference(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cleaned_df = drop_repeated_lines(
        make_documents_df(spark, ROWS), 3, with_counts=True
    )
    assert "Broadcast" not in get_physical_plan(cleaned_df)
    assert_rows_equal(cleaned_df, list(reference_line_dedup(ROWS, 3, 1, False)))


def test_candidate_filters_have_no_false_negatives_and_few_false_positives(spark):
    rows = [
        (n, "\n".join([f"shared {n % 50}", *(f"own {n} {line}" for line in range(50))]))
        for n in range(100)
    ]
    keys = [
        row.key
        for row in find_candidate_lines(make_documents_df(spark, rows)).collect()
    ]
    assert sum(key.startswith("shared") for key in keys) == 100
    assert len(keys) < 100 + 0.03 * 5000


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    cleaned_df = drop_repeated_lines(make_documents_df(spark, []))
    assert (
        cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        and cleaned_df.collect() == []
    )


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="at least two"):
        drop_repeated_lines(make_documents_df(spark, []), min_documents=1)


def test_deduplicated_lines_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_sql(
        sample_dir, queries.DEDUPLICATED_LINES_SQL, ["documents"]
    )
    result_df = queries.deduplicated_lines(spark, sample_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
