"""Test index searches against a brute-force sliding-window reference implementation."""

import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import postings, queries
from tallycast.llm.decontamination import (
    build_index,
    summarize_contamination,
    drop_contaminated,
    find_matches,
)
from tallycast.llm.words import split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    lower,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_ngram_overlap(rows, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + width])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = words_of(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def reference_phrase_match(text, phrase, slop):
    for start in (pos for pos, word in enumerate(text) if word == phrase[0]):
        remaining_positions = iter(
            range(start, min(len(text), start + len(phrase) + slop))
        )
        positions = [
            next((pos for pos in remaining_positions if text[pos] == word), None)
            for word in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("abc", max_size=30),
    st.text("abcd", min_size=1, max_size=4),
    st.integers(0, 3),
)
def test_find_phrases_matches_reference_with_and_without_slop(text, item, slop):
    index = postings.build_postings(split_words(pa.array([" ".join(text)])))
    phrases = postings.build_item_phrases(
        split_words(pa.array([" ".join(item)])), width=3
    )
    with patch.object(postings, "CANDIDATES_PER_TURN", 4):
        spans = {
            span
            for _, starts, ends in postings.find_phrases(index, phrases, slop)
            for span in zip(starts, ends)
        }
    assert spans == {
        span
        for phrase in (item[:3], item[-3:])
        for span in reference_phrase_match(text, phrase, slop)
    }


def test_blockwise_search_matches_reference_on_edge_cases(spark):
    leaked_words = prose(1, 25).split()
    items = [
        (10, " ".join(leaked_words)),
        (9, "-".join(leaked_words[5:17]).upper()),
        *[(2, "Again again")] * 2,
        (2, "three four"),
        (3, "..."),
        (4, None),
        (None, "one"),
        (5, prose(950, 12)),
        (6, prose(804, 11)),
        (7, prose(801, 10)),
    ]
    split_phrase_rows = [
        (1, " ".join(leaked_words[:6])),
        (2, " ".join(leaked_words[6:12])),
    ]
    rows = [
        *split_phrase_rows,
        (3, f"so {', '.join(leaked_words)}!"),
        (4, " ".join(leaked_words[:10])),
        (5, " ".join(leaked_words[:10])),
        *make_edge_case_rows(),
    ]
    index_df = build_index(make_documents_df(spark, rows))
    matches_df = find_matches(
        index_df, make_documents_df(spark, items, ITEM_SCHEMA), block_bytes=250
    )
    assert_rows_equal(
        summarize_contamination(index_df, matches_df),
        list(reference_ngram_overlap(rows, items)),
    )


def test_persisted_index_supports_phrase_and_proximity_searches(spark, output):
    build_index(
        make_documents_df(
            spark, [(1, "x red fox runs x red sly fox runs"), (2, "fox red runs")]
        ),
        output,
    )
    index_df = spark.read.parquet(output)
    items_df = make_documents_df(spark, [(8, "red fox runs")], ITEM_SCHEMA)
    for slop, expected in (
        (0, [(1, "8", 1, 4)]),
        (1, [(1, "8", 1, 4), (1, "8", 5, 9)]),
    ):
        assert_rows_equal(
            find_matches(index_df, items_df, slop=slop).select(
                "document.doc_id", "item_id", "start", "end"
            ),
            expected,
        )


def test_drop_contaminated_distinguishes_rows_with_duplicate_ids(spark):
    rows = [(1, "a red fox"), (1, "a red hen"), (None, "red fox"), (None, None)]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(8, "red fox")], ITEM_SCHEMA),
    )
    assert_rows_equal(
        clean_df,
        [(1, "a red hen", *CONFLICTING_COLUMNS), (None, None, *CONFLICTING_COLUMNS)],
    )


def test_empty_tables_match_nothing(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []),
            make_documents_df(spark, [(8, "fox")], ITEM_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "fox"), (2, "")]),
            make_documents_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 2
    )


def test_benchmark_contamination_query_matches_reference(
    spark, sample_dir, sample_rows
):
    overlaps = reference_ngram_overlap(
        sample_rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)
