"""Compare the corpus queries with DuckDB reference SQL on standard and edge-case tables."""

import pytest

from hemline.llm import queries
from tests.llm.samples import assert_leading_columns_match_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.CONTAMINATION_COUNTS_SQL,
    queries.url_verdicts: queries.FITTING_SITE_RULES_SQL,
    queries.archived_pages: queries.RESPONSES_AND_REVISITS_SQL,
    queries.near_duplicate_groups: queries.SHINGLE_COMPONENTS_SQL,
    queries.language_model_scores: queries.WORD_COUNT_SCORES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, usual_corpus, query):
    assert_leading_columns_match_sql(
        query(spark, usual_corpus), SQL_BY_QUERY[query], usual_corpus
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_edge_cases_with_large_data_code_paths(
    spark, as_if_large, odd_corpus, query
):
    assert_leading_columns_match_sql(
        query(spark, odd_corpus), SQL_BY_QUERY[query], odd_corpus
    )
