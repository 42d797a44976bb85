"""End-to-end pipeline tests on a corpus with one test case per stage. All texts and insults are synthetic."""

import corpus_pipeline
from tallycast.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    write_corpus,
)

FOOTER = "This line stands under every page."


def write_synthetic_corpus(folder):
    clean = [(seed, f"{prose(seed)}\n{FOOTER}") for seed in range(200)]
    toxic = [
        (seed, f"{prose(seed, 30)} blockhead {prose(seed + 5000, 30)} nitwit")
        for seed in range(200, 260)
    ]
    duplicates = [(300, prose(0)), (301, prose(1).replace("the", "The"))]
    contaminated = (302, f"{prose(302)} {prose(700, 12)}")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic]
    return write_corpus(
        folder,
        [*clean, *toxic, *duplicates, contaminated],
        labels,
        [(1, prose(700, 20))],
    )


def test_each_stage_removes_expected_content_and_handles_edge_cases(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    corpus_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = corpus_df.unionByName(
        make_documents_df(spark, make_edge_case_rows()), allowMissingColumns=True
    )
    columns = [*corpus_df.columns, *CONFLICTING_COLUMNS]
    results = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[stage_name] = docs_df.collect()

    def get_corpus_ids(stage_name):
        return sorted(
            row.doc_id for row in results[stage_name] if row.doc_id in range(1000)
        )

    assert (
        get_corpus_ids("toxicity")
        == get_corpus_ids("line_dedup")
        == [*range(200), 300, 301, 302]
    )
    assert get_corpus_ids("simhash_near_dedup") == [*range(200), 302]
    assert (
        get_corpus_ids("benchmark_decontamination")
        == get_corpus_ids("best_fit_packing")
        == list(range(200))
    )
    clean_rows = [
        row for row in results["benchmark_decontamination"] if row.doc_id in range(200)
    ]
    assert all(
        (row.text, row.n_chars) == (prose(row.doc_id), len(prose(row.doc_id)))
        for row in clean_rows
    )
    # Deduplication drops four edge-case rows: three of the four blank texts and one exact duplicate.
    assert (
        sum(row.piece == 0 for row in results["best_fit_packing"])
        == 200 + len(make_edge_case_rows()) - 4
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
