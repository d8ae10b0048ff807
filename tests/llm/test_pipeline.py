"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import pytest

import corpus_pipeline
from hemline.llm.queries import read_table
from hemline.runtime import materialize
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_random_text,
    make_markov_text,
    table,
    add_conflicting_columns,
)


def test_pipeline_filters_bad_documents_redacts_secrets_and_keeps_clean_documents(
    spark, tmp_path
):
    clean_texts = {id_: make_markov_text(400, id_) for id_ in range(80)}
    bad_texts = {
        100: make_random_text(400, 1),
        101: clean_texts[3],
        102: make_markov_text(405, 4),
        103: make_markov_text(2000, 200),
        104: None,
    }
    bad_texts[105] = f"{make_markov_text(2000, 201)} password=swordfish"
    benchmark_text = ", ".join(bad_texts[103].title().split()[700:710])
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [
                (id_, text, "en", "web", 0)
                for id_, text in (clean_texts | bad_texts).items()
            ],
        ),
        "labels": ("doc_id bigint, quality int", [(id_, 1) for id_ in clean_texts]),
        "benchmark": ("item_id bigint, text string", [(1, benchmark_text)]),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(str(tmp_path / f"{name}.parquet"))

    results_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert results_by_id.keys() & bad_texts.keys() == {105}
    assert results_by_id[
        105
    ].text == f"{make_markov_text(2000, 201)} [REDACTED]" and results_by_id[
        105
    ].n_chars == len(
        results_by_id[105].text
    )
    assert (
        sum(
            id_ in results_by_id and results_by_id[id_].text == text
            for id_, text in clean_texts.items()
        )
        >= 79
    )


@pytest.mark.parametrize("empty", [False, True])
def test_stages_preserve_schema_on_edge_case_duplicate_or_empty_input(
    spark, odd_corpus, empty
):
    edge_case_df = read_table(spark, odd_corpus, "documents")
    docs_df = (
        make_documents(spark, [])
        if empty
        else edge_case_df.union(edge_case_df).union(
            table(spark, DOCUMENTS_SCHEMA, [[None] * 5])
        )
    )
    docs_df = add_conflicting_columns(
        docs_df, "keep", "kept", "spans", "secrets", "epoch"
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus), as_table=True)
    sampled_rows = docs_df.select("doc_id", "epoch").collect()
    assert len(set(sampled_rows)) == len(sampled_rows) and bool(sampled_rows) != empty
