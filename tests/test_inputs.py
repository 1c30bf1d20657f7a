"""Tests for reading raw input files, using synthetic data with deliberately malformed records."""

from pathlib import Path

import pandas as pd
import pytest

from scoreloom.plans.ingest import ingest_exports
from scoreloom.queries.profiling import describe_csv_exports, infer_csv_schema
from scoreloom.schema import LEDGER_TYPES, ROW_ORDER
from scoreloom.sources.inputs import read_ledger, table_path
from tests import brute_force
from tests.compare import column, collect_sorted_tuples


@pytest.fixture
def lines(made_up_dir) -> pd.DataFrame:
    return pd.read_parquet(table_path(made_up_dir, "txn_export_lines"))


@pytest.fixture
def small_splits(configure) -> None:
    configure("spark.sql.files.maxPartitionBytes", 700)


def test_ingests_files_split_across_partitions(
    lines, workspace, tmp_path, small_splits
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, file_lines in lines.sort_values("line_id").groupby("file_name").line_text:
        (export_dir / name).write_bytes("\n".join(file_lines).encode())

    ingest_exports(str(export_dir), workspace)
    ingested = ingest_exports(str(export_dir), workspace)
    expected = brute_force.parse_export_records(lines)
    assert (
        collect_sorted_tuples(ingested.outcomes(), "file_name", "record_no") == expected
    )
    assert ("broken.csv", 6, "c5,ten,0", "bad_number") in collect_sorted_tuples(
        ingested.quarantine
    )
    valid_rows = [record[3:] for record in expected if record[2] is None]
    assert collect_sorted_tuples(ingested.as_ledger(), ROW_ORDER) == [
        (row_order, *row) for row_order, row in enumerate(valid_rows, start=1)
    ]


def test_infers_csv_schema(spark, made_up_dir, lines):
    assert collect_sorted_tuples(
        infer_csv_schema(spark, made_up_dir)
    ) == brute_force.infer_export_column_types(lines)


@pytest.mark.parametrize("folder", ["sample_dir", "made_up_dir", "empty_dir"])
def test_numeric_column_summary_statistics(spark, request, configure, folder):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = request.getfixturevalue(folder)
    expected = brute_force.summarize_export_columns(
        pd.read_parquet(table_path(data_dir, "txn_export_lines"))
    )
    assert collect_sorted_tuples(describe_csv_exports(spark, data_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_ingest_reports_hidden_files_and_reads_default_partition(
    workspace, tmp_path, caplog
):
    partition_dir = tmp_path / "exports" / "file_name=__HIVE_DEFAULT_PARTITION__"
    partition_dir.mkdir(parents=True)
    for name in ("part-0", ".part-1", "../_late.csv", "../_SUCCESS"):
        (partition_dir / name).write_text("Amount\n5\n")
    outcomes_df = (
        ingest_exports(str(partition_dir.parent), workspace)
        .outcomes()
        .select("file_name", "reject_reason", "amount")
    )
    assert collect_sorted_tuples(outcomes_df) == [
        ("", None, 5),
        (".part-1", "hidden_file", None),
        ("_late.csv", "hidden_file", None),
    ]
    assert "_late.csv" in caplog.text


def test_csv_ledger_preserves_file_order_and_extra_columns(
    spark, tmp_path, small_splits
):
    path = tmp_path / "ledger.csv"
    path.write_text(
        "Amount,BranchCode,CountryCode\n"
        + "".join(f"{amount},b,007\n" for amount in range(500))
    )
    ledger_df = read_ledger(spark, str(path), "csv")
    assert ledger_df.dtypes == [*LEDGER_TYPES.items(), ("BranchCode", "string")]
    assert collect_sorted_tuples(
        ledger_df.select(ROW_ORDER, "amount", "country_code")
    ) == [(n + 1, n, "007") for n in range(500)]


def test_csv_ledger_supports_multiline_fields(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_text('Memo,Amount\n"two\nlines",1\n"a ""word""",2\n')
    assert column(
        read_ledger(spark, str(path), "multiline-csv"), "memo", ROW_ORDER
    ) == ["two\nlines", 'a "word"']


def test_csv_ledger_parses_numeric_null_markers_and_rejects_invalid_numbers(
    spark, tmp_path
):
    path = tmp_path / "ledger.csv"
    path.write_text(
        "Amount,FraudResult,CountryCode\nnan,1.0,NA\nN/A,,\n-2.5,NULL,null\n"
    )
    ledger_df = read_ledger(spark, str(path), "csv").select(
        ROW_ORDER, "amount", "fraud_result", "country_code"
    )
    assert collect_sorted_tuples(ledger_df) == [
        (1, None, 1, "NA"),
        (2, None, None, None),
        (3, -2.5, None, "null"),
    ]
    path.write_text("Amount\nplenty\n")
    with pytest.raises(Exception, match="Cannot read 'plenty' as double"):
        read_ledger(spark, str(path), "csv").collect()


def test_csv_ledger_rejects_mismatched_headers(spark, tmp_path):
    for name, header in {"a.csv": "Amount,Value", "b.csv": "Value,Amount"}.items():
        Path(tmp_path, name).write_text(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_ledger(spark, str(tmp_path), "csv").collect()


def test_parquet_ledger_row_order_defaults_to_file_order(spark, tmp_path):
    path = str(tmp_path / "ledger")
    spark.range(0, 30, 1, 3).selectExpr(
        "double(id) AS amount", "named_struct('a b', id) AS nested"
    ).write.parquet(path)
    ledger_df = read_ledger(spark, path)
    assert collect_sorted_tuples(
        ledger_df.select(ROW_ORDER, "amount", "nested.`a b`")
    ) == [(n + 1, n, n) for n in range(30)]
