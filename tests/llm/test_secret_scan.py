"""Test secret spans against a Python regex reference. All keys and passwords here are fake test data."""

import hashlib
import re
import string
from random import Random

import pytest

from tallycast.llm import queries
from tallycast.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    samples_from_corpus,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose
from tests.support import assert_rows_equal, create_dataframe, get_physical_plan

SAMPLE_SCHEMA = "sample string, is_random boolean"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
HEX = hashlib.sha1(b"made up").hexdigest()


def reference_secret_scan(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_edge_case_rows(), *((seed, prose(seed)) for seed in range(100))]
    return fit_randomness_model(
        samples_from_corpus(make_documents_df(spark, rows), max_phrases=1000)
    )


def test_known_pattern_spans_use_code_point_offsets(spark):
    texts = [
        f'\U0001f600 é Token = "{HEX}" and again {HEX}',
        "password=short, token=token: abcdefgh, API_KEY':  'abc.def', toKen=abcdefgh, secret:\nabcdefgh",
        f"AKIA{'X' * 15} AKIAAKIA{'7' * 12} passwd=AKIA{'Q' * 16}",
        f"{HEX[:23]} {HEX[:24]}g{HEX.upper()}",
        f"{HEX} " * 5000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    untrained_model = fit_randomness_model(create_dataframe(spark, [], SAMPLE_SCHEMA))
    assert_rows_equal(
        find_secrets(make_documents_df(spark, rows), untrained_model),
        [(doc_id, reference_secret_scan(text)) for doc_id, text in rows],
    )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = Random(0)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(24, 48)))
        for i in range(150)
    ]
    identifiers = [
        "internationalization",
        "getUserAccountByName",
        "MAX_CONNECTION_RETRIES",
        "usr/local/share/documents",
        "annual-report-2019-final",
        "Donaudampfschifffahrt",
        "-" * 40,
        "_" * 40,
        "computeShippingDiscount",
        "AbstractSingletonDecorator",
        *("_".join(prose(seed, 5).split()) for seed in range(200, 300)),
    ]
    rows = [
        (doc_id, f"é {value} here") for doc_id, value in enumerate(keys + identifiers)
    ]
    spans = [
        row.spans
        for row in find_secrets(make_documents_df(spark, rows), model).collect()
    ]
    assert sum(
        doc_spans == [("random", 2, 2 + len(key))]
        for key, doc_spans in zip(keys, spans)
    ) >= 0.97 * len(keys)
    assert [
        value for value, doc_spans in zip(identifiers, spans[len(keys) :]) if doc_spans
    ] == []


def test_random_string_inside_known_span_is_not_reported_twice(spark, model):
    [row] = find_secrets(
        make_documents_df(spark, [(1, f"token: {HEX.upper()} {HEX.upper()}")]), model
    ).collect()
    assert row.spans == [("assign", 0, 47), ("random", 48, 88)]
    assert find_secrets(make_documents_df(spark, []), model).collect() == []


def test_samples_bounded_number_of_documents_across_corpus(spark):
    id_as_letters = "translate(string(id), '0123456789', 'abcdefghij')"
    corpus = spark.range(10_000, 30_000).selectExpr(
        "id AS doc_id", f"concat({id_as_letters}, ' made up') AS text"
    )
    samples = (
        samples_from_corpus(corpus, n_sources=200)
        .filter("endswith(sample, '/made/up')")
        .collect()
    )
    assert 150 < len(samples) < 250 and {row.sample[0] for row in samples} == {"b", "c"}
    assert samples_from_corpus(make_documents_df(spark, [])).isEmpty()


def test_randomness_model_follows_training_labels(spark):
    samples = [
        ("ab" * 200, True),
        ("cd" * 200 + "é", False),
        (None, True),
        ("cd" * 900, None),
        ("", False),
    ]
    result_df = find_secrets(
        make_documents_df(spark, [(1, "ab" * 10), (2, "cd" * 10)]),
        fit_randomness_model(create_dataframe(spark, samples, SAMPLE_SCHEMA)),
    )
    assert_rows_equal(result_df, [(1, [("random", 0, 20)]), (2, [])])


def test_query_matches_reference_without_shuffles_or_python_udfs(
    spark, sample_dir, sample_rows
):
    def summarize_spans(doc_id, spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.secret_spans(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    assert_rows_equal(
        result_df.drop("spans"),
        [
            summarize_spans(doc_id, reference_secret_scan(text))
            for doc_id, text in sample_rows
        ],
    )
