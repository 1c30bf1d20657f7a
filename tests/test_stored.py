"""Tests that writes to stored tables are atomic and idempotent on replay."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from scoreloom import runtime
from scoreloom.operators.loans import compute_loan_targets
from scoreloom.operators.run_reports import run_metrics
from scoreloom.runtime import materialize, create_small_dataframe
from scoreloom.sources import stored
from scoreloom.sources.stored import (
    MANIFESTS,
    MAX_PARTS,
    KeyedTable,
    WriterProgress,
    StoredTable,
)
from tests.compare import collect_sorted_tuples


def test_failed_write_preserves_previous_data(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(InterruptedError), table.committing() as output_dir:
        spark.range(5).write.parquet(output_dir)
        raise InterruptedError
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert collect_sorted_tuples(table.replace(spark.range(7, 8))) == [(7,)]


def test_reading_missing_table_raises_unless_schema_is_given(workspace):
    assert collect_sorted_tuples(workspace.table("numbers").read("id bigint")) == []
    with pytest.raises(FileNotFoundError):
        workspace.table("numbers").read()


def test_append_is_idempotent_per_batch(spark, workspace):
    table = workspace.table("numbers")
    for batch_id in (0, 0, 1, 1):
        table.append(
            spark.range(batch_id, batch_id + 1), WriterProgress("stream", batch_id)
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert table.version() == 2


def test_only_replaced_parts_are_listed_for_removal(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(1))
    table.append(spark.range(1))
    replaced_parts = [Path(part).name for part in table.current()]
    assert workspace.superseded() == []
    table.replace(spark.range(1))
    table.append(spark.range(1))
    assert [Path(part).name for part in workspace.superseded()] == replaced_parts


def test_upserts_and_deletes_survive_compaction(spark, workspace):
    table = KeyedTable(replace(workspace.table("keyed"), max_parts=3), ["key"])
    expected = {1: "old", 2: "old"}
    table.replace(
        create_small_dataframe(spark, expected.items(), "key int, value string")
    )
    for key, value in [(1, "new"), (2, None), (3, "added"), (2, "back")]:
        change_df = create_small_dataframe(
            spark, [(key, value, value is None)], "key int, value string, gone boolean"
        )
        table.upsert(change_df, deleted="gone")
        expected[key] = value
        assert collect_sorted_tuples(table.read()) == [
            row for row in expected.items() if row[1]
        ]
    assert len(table.stored.current()) == 2


def test_run_log_preserves_previous_runs_and_is_idempotent(tables, workspace):
    run_log = workspace.run_log
    runs_df = tables.read("model_runs")
    metrics_df = run_metrics(
        tables.read("past_predictions"),
        tables.labels(),
        compute_loan_targets(tables.transactions()),
    )
    metrics_df = materialize(metrics_df)
    previous_run_id = run_log.record(
        "risk", "by hand", {"c": 1}, {"f1": 0.5, "roc_auc": None}
    )
    run_log.record_all(runs_df, metrics_df)
    entries = collect_sorted_tuples(run_log.read())
    run_log.record_all(runs_df, metrics_df)
    assert collect_sorted_tuples(run_log.read()) == entries
    assert [entry[3:] for entry in entries if entry[0] == previous_run_id] == [
        ("metric", "f1", 0.5, None),
        ("param", "c", None, "1"),
    ]


def test_compaction_preserves_rows_and_writer_progress(spark, workspace):
    table = replace(workspace.table("numbers"), max_parts=3)
    for batch_id in (*range(9), 2):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            WriterProgress("stream", batch_id),
        )
        assert len(table.current()) <= 3
    assert collect_sorted_tuples(table.read()) == [(batch_id,) for batch_id in range(9)]
    assert len(table.superseded()) == 9 - len(table.current())


def test_file_system_calls_do_not_grow_with_commit_count(workspace, monkeypatch):
    table = workspace.table("numbers")
    mock_df = MagicMock()
    call_counts = []
    hadoop_path_spy = MagicMock(wraps=runtime.hadoop_path)
    mock_load = MagicMock()
    monkeypatch.setattr(StoredTable, "_load", mock_load)
    for module in (runtime, stored):
        monkeypatch.setattr(module, "hadoop_path", hadoop_path_spy)
    for batch_id in range(200):
        hadoop_path_spy.reset_mock()
        table.append(mock_df, WriterProgress("stream", batch_id))
        table.read()
        call_counts.append(hadoop_path_spy.call_count)
        assert not any("*" in call.args[1] for call in hadoop_path_spy.call_args_list)
    assert max(call_counts) == call_counts[1]
    assert max(len(call.args[0]) for call in mock_load.call_args_list) == MAX_PARTS
    assert sum(part.writes for part in table.manifest().parts) == 200


@pytest.mark.parametrize("hint", ["1", "", "torn"])
def test_finds_latest_version_with_stale_or_corrupt_hint(spark, workspace, hint):
    table = workspace.table("numbers")
    for _ in range(3):
        with table.committing():
            pass
    runtime.write_file(spark, f"{table.folder}/{MANIFESTS}/hint", hint.encode())
    assert table.version() == 3
