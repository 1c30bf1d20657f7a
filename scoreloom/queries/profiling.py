"""Exploratory profiles of the raw ledger and of the raw CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import outliers, profile
from scoreloom.operators.value_counts import ValueCounts, count_values, unpivot_values
from scoreloom.plans.profile import (
    COUNTED_COLUMNS,
    DESCRIBED_COLUMNS,
    PLOTTED_COLUMNS,
    profile_ledger,
)
from scoreloom.queries.tables import Tables
from scoreloom.schema import CUSTOMER_ID, ROW_ORDER
from scoreloom.sources.csv_exports import describe_numeric_columns, infer_column_types
from scoreloom.sources.workspace import Workspace


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions in file order."""
    return profile.preview(Tables(spark, data_dir).ledger(), ROW_ORDER)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger column's data type, non-null count and null count."""
    return profile.column_overview(_read_ledger_columns(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's count, mean, standard deviation, min, max and exact quartiles."""
    counts = _count_numeric_values(
        _read_ledger_columns(spark, data_dir), DESCRIBED_COLUMNS
    )
    return profile.describe(counts, outliers.fit_fences(counts))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the ledger."""
    return profile.count_duplicates(_read_ledger_columns(spark, data_dir))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount, value and pricing strategy with 30 equal-width bins."""
    ledger = _read_ledger_columns(spark, data_dir)
    return profile.histogram(
        unpivot_values(ledger, profile.cast_numeric_columns(ledger, PLOTTED_COLUMNS))
    )


def profile_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for amount, value and pricing strategy."""
    counts = _count_numeric_values(
        _read_ledger_columns(spark, data_dir), PLOTTED_COLUMNS
    )
    return outliers.box_plot_report(counts, outliers.fit_fences(counts))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the profiled categorical columns, ranked by descending frequency."""
    return profile.frequencies(
        count_values(
            _read_ledger_columns(spark, data_dir), texts=COUNTED_COLUMNS, reused=False
        )
    )


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each profiled categorical column."""
    return profile.cardinality(
        _read_ledger_columns(spark, data_dir).select(*COUNTED_COLUMNS)
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every ledger column, including IDs and free text."""
    return profile.approximate_cardinality(_read_ledger_columns(spark, data_dir))


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of amount, value and pricing strategy."""
    ledger = _read_ledger_columns(spark, data_dir)
    return profile.correlations(
        ledger, profile.cast_numeric_columns(ledger, PLOTTED_COLUMNS)
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plotted column's IQR fences and outlier count under the ``coded`` and ``usual`` (Tukey) rules."""
    counts = _count_numeric_values(
        _read_ledger_columns(spark, data_dir), PLOTTED_COLUMNS
    )
    return outliers.fence_report(counts, outliers.fit_fences(counts))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions outside each plotted column's ``coded`` fences (Q1 +/- 1.5 * IQR)."""
    ledger = Tables(spark, data_dir).ledger()
    fences = outliers.fit_fences(_count_numeric_values(ledger, PLOTTED_COLUMNS))
    return outliers.find_outliers(
        ledger,
        profile.cast_numeric_columns(ledger, PLOTTED_COLUMNS),
        fences,
        ROW_ORDER,
        CUSTOMER_ID,
    )


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return one summary row per column."""
    return profile_ledger(
        Tables(spark, data_dir).ledger(), Workspace.fresh(spark, "profile")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV export to help detect schema drift."""
    return infer_column_types(
        Tables(spark, data_dir).read("txn_export_lines"), order="line_id"
    )


def describe_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each raw CSV export's all-numeric columns, regardless of column name."""
    return describe_numeric_columns(
        Tables(spark, data_dir).read("txn_export_lines"), order="line_id"
    )


def _read_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).ledger().drop(ROW_ORDER)


def _count_numeric_values(ledger: DataFrame, columns: Sequence[str]) -> ValueCounts:
    return count_values(ledger, profile.cast_numeric_columns(ledger, columns))
