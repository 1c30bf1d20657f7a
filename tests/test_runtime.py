"""Tests for scratch tables in the cluster's shared directory and for concurrent actions."""

from types import SimpleNamespace

import pytest

from scoreloom.runtime import (
    keep_only_result,
    materialize,
    path_exists,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)


def test_scratch_tables_are_written_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
        ]
        files = [file for df in scoped_dfs for file in df.inputFiles()]
        assert all(path_exists(spark, file) for file in files)
    assert not any(path_exists(spark, file) for file in files)
    assert unscoped_df.count() == 3


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 1")

    assert keep_only_result(spark, compute).count() == 3
    assert not any(
        path_exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )
