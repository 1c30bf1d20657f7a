"""Tests for the corpus queries against reference SQL on sample, synthetic edge-case and empty tables."""

import pytest

from scoreloom.llm import queries, queries_sql
from scoreloom.runtime import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpus import run_sql_to_arrow

SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.license_mentions: queries_sql.BASE_LICENSE_PHRASES,
}
QUERIES_WITHOUT_SQL = (
    queries.temperature_mix,
    queries.word_piece_counts,
    queries.token_shards,
    queries.simhash_groups,
    queries.toxicity_scores,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(
    spark, sample_dir, corpus_dir, empty_corpus_dir, nothing_is_small, query
):
    data_dirs = (sample_dir, corpus_dir, empty_corpus_dir)
    results = run_concurrently(
        spark,
        [
            lambda data_dir=data_dir: query(spark, data_dir).toArrow()
            for data_dir in data_dirs
        ],
    )
    for data_dir, result in zip(data_dirs, results, strict=True):
        expected = run_sql_to_arrow(SQL_BY_QUERY[query], data_dir)
        assert_same_rows(result.select(range(expected.num_columns)), expected)


def test_empty_tables_produce_no_rows(spark, empty_corpus_dir):
    tasks = [
        lambda query=query: query(spark, empty_corpus_dir).collect()
        for query in QUERIES_WITHOUT_SQL
    ]
    assert run_concurrently(spark, tasks) == [[]] * len(QUERIES_WITHOUT_SQL)
