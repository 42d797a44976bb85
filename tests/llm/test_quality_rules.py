"""Test quality counts against a pure Python reference, and each rule on a synthetic text that violates it."""

import re
from collections import Counter

import pytest

from tallycast.llm import queries
from tallycast.llm.quality_rules import (
    COUNT_COLUMNS,
    DEFAULT_RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_quality_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_reference(spark):
    partial_repeat = "a 1 2 3 b 4 5 c a 6 7 8 b 9 0 c"
    texts = [
        "a " * 8,
        "a " * 9,
        partial_repeat,
        "x\n \n \nx\nx \nX",
        f"{prose(1, 9)} # {prose(2)} <|> {prose(1, 9)}",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    counts_df = evaluate_quality(make_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        counts_df, [(doc_id, *reference_quality_stats(text)) for doc_id, text in rows]
    )


def test_each_default_rule_flags_violating_text(spark):
    lines = [prose(seed, 6) for seed in range(12)]
    texts = {
        "too_short": prose(0, 19),
        "repeated_passages": f"{prose(0)} {prose(0)}",
        "odd_word_length": "".join(f"{word:x<15} " for word in prose(0).split()),
        "many_symbols": prose(0).replace(" ", " # ", 10),
        "few_stop_words": " ".join(f"item{i}" for i in range(50)),
        "few_letters": prose(0).replace(" ", " 20.04.2011 "),
        "shouting": prose(0).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in prose(0).split()),
        "duplicate_lines": "\n".join([prose(0), "more", "more", "more", "more"]),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "...\n".join(lines),
    }
    assert list(texts) == [rule.name for rule in DEFAULT_RULES]
    *failing_rows, passing_row = evaluate_quality(
        make_documents_df(spark, list(enumerate([*texts.values(), "\n".join(lines)])))
    ).collect()
    assert all(
        name in row.failed_rules and not row.kept
        for name, row in zip(texts, failing_rows)
    )
    assert passing_row.kept and passing_row.failed_rules == []


def test_threshold_is_inclusive_and_extra_columns_are_preserved(spark):
    rows = [(1, "# # # a b c d e f g"), (2, "# # # # a b c d e f"), (None, None)]
    filtered_df = drop_low_quality(
        make_documents_df(spark, rows),
        [QualityRule("symbols", "symbol_ratio", most=0.3)],
    )
    assert_rows_equal(
        filtered_df,
        [(*rows[0], *CONFLICTING_COLUMNS), (*rows[2], *CONFLICTING_COLUMNS)],
    )


def test_handles_empty_input_and_rules_and_rejects_unknown_measure(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
    assert evaluate_quality(make_documents_df(spark, [(1, "")]), rules=[]).first().kept
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("typo", "wrods", least=1)


def test_query_is_projection_only_and_matches_counts_and_labels(
    spark, sample_dir, sample_rows
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search(
        "Exchange|Generate|Python|Arrow", get_physical_plan(verdicts_df)
    )
    rows = verdicts_df.collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        [(doc_id, *reference_quality_stats(text)) for doc_id, text in sample_rows],
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
