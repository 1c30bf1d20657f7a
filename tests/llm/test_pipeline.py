"""Tests that each corpus pipeline stage selects the expected rows and that clean documents pass the filters."""

from collections import Counter

import corpus_pipeline
from scoreloom.llm import simhash
from scoreloom.llm.tables import read_table
from scoreloom.llm.token_store import TokenStore
from scoreloom.runtime import materialize
from tests.compare import get_physical_plan, to_pandas
from tests.llm import corpus


def test_each_stage_outputs_expected_documents(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    duplicate_df = docs_df.where("doc_id = 5")
    null_id_df = docs_df.where("doc_id = 6").selectExpr("NULL", "text", "source")
    docs_df = corpus.with_conflicting_columns(
        docs_df.union(duplicate_df).union(null_id_df)
    )
    input_rows = set(docs_df.collect())
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and set(result_df.collect()) <= input_rows
        )
        docs_df = result_df
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))

    non_toxic, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert {row.doc_id for row in input_rows} - set(non_toxic) == {
        None,
        *corpus.TOXIC,
    } and non_toxic[5] == 2
    assert set(non_toxic) - set(deduplicated) == {-7, -6, *corpus.COPIES} and set(
        deduplicated.values()
    ) == {1}
    assert set(deduplicated) - set(decontaminated) == set(corpus.LEAKS)
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 4

    records = to_pandas(
        corpus_pipeline.write_token_store(spark, docs_df, corpus_dir)
    ).sort_values("start")
    assert Counter(records.doc_id) == mixed and records.doc_id.is_monotonic_increasing
    assert list(records.start) == list(records.n_tokens.cumsum() - records.n_tokens)


def test_near_duplicate_edges_avoid_broadcast_joins(spark, corpus_dir, monkeypatch):
    plans = []
    original_connected_components = simhash.connected_components

    def spy_connected_components(edges_df):
        plans.append(get_physical_plan(edges_df))
        return original_connected_components(edges_df)

    monkeypatch.setattr(simhash, "connected_components", spy_connected_components)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert not {row.doc_id for row in deduplicated_df.collect()} & set(corpus.COPIES)
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_end_to_end_run_writes_readable_token_store(spark, sample_dir):
    record = corpus_pipeline.run(spark, sample_dir).first()
    assert (
        len(TokenStore.open(spark, record.store).get(record.doc_id)) == record.n_tokens
    )


def test_empty_tables_produce_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
