"""Data profiling report for a raw ledger."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoreloom.operators import outliers, profile
from scoreloom.operators.value_counts import ValueCounts, count_values
from scoreloom.runtime import run_concurrently
from scoreloom.schema import LEDGER_TYPES, ROW_ORDER
from scoreloom.sources.workspace import Workspace

DESCRIBED_COLUMNS = (
    "amount",
    "txn_value",
    "country_code",
    "pricing_strategy",
    "fraud_result",
)
PLOTTED_COLUMNS = ("amount", "txn_value", "pricing_strategy")
COUNTED_COLUMNS = (
    "currency_code",
    "product_category",
    "country_code",
    "channel_id",
    "pricing_strategy",
    "fraud_result",
    "provider_id",
)


def profile_ledger(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the workspace's ``profile`` report and return one summary row per column.

    The report is written in a single commit with one Parquet directory per section, so all sections describe the same
    input. Extra numeric columns outside the ledger schema are profiled along with the declared ones.
    """
    with workspace.tables("profile").committing() as output_dir:
        sections = _write_sections(raw_df, output_dir)

    outlier_counts = (
        sections["iqr_fences"]
        .filter(col("fence_rule") == "coded")
        .select("column_name", "outlier_count")
    )
    is_measure = col("column_name").isin(*PLOTTED_COLUMNS) | ~col("column_name").isin(
        *LEDGER_TYPES
    )
    return (
        sections["profile_columns"]
        .join(sections["distinct_counts"], "column_name")
        .join(sections["profile_describe"].filter(is_measure), "column_name", "left")
        .join(outlier_counts, "column_name", "left")
        .withColumn(
            "duplicate_rows",
            sections["profile_duplicates"].select("duplicate_rows").scalar(),
        )
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "duplicate_rows",
            "mean",
            "std",
            "min_value",
            "median",
            "max_value",
            "outlier_count",
        )
    )


def read_section(workspace: Workspace, section: str) -> DataFrame:
    """Read one section of the current report."""
    return workspace.tables("profile").read_all({section: None})[0]


def _write_sections(raw_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the report sections concurrently. The distribution sections reuse value counts from a single scan."""
    spark = raw_df.sparkSession
    ledger_df = raw_df.drop(ROW_ORDER)
    text_columns = {("text", name): col(name) for name in COUNTED_COLUMNS}
    numeric_columns = profile.cast_numeric_columns(
        ledger_df, DESCRIBED_COLUMNS
    ) | profile.infer_numeric_columns(ledger_df.drop(*LEDGER_TYPES))
    counts = count_values(ledger_df, numeric_columns, text_columns)
    numeric_counts = counts.only(numeric_columns)
    plot_counts = counts.only(PLOTTED_COLUMNS)
    category_counts = ValueCounts(
        counts.only(text_columns).table,
        {name: counts.series["text", name] for name in COUNTED_COLUMNS},
    )
    fences = outliers.fit_fences(numeric_counts)
    plot_fences = {name: fences[name] for name in PLOTTED_COLUMNS if name in fences}

    builders = {
        "distinct_counts": partial(profile.cardinality, ledger_df),
        "profile_duplicates": partial(profile.count_duplicates, ledger_df),
        "profile_value_counts": partial(profile.frequencies, category_counts),
        "preview_rows": partial(profile.preview, raw_df, ROW_ORDER),
        "profile_columns": partial(profile.column_overview, ledger_df),
        "profile_describe": partial(profile.describe, numeric_counts, fences),
        "profile_histogram": partial(profile.histogram, plot_counts),
        "profile_box": partial(outliers.box_plot_report, plot_counts, plot_fences),
        "profile_correlation": partial(
            profile.correlations,
            ledger_df,
            profile.cast_numeric_columns(ledger_df, PLOTTED_COLUMNS),
        ),
        "iqr_fences": partial(outliers.fence_report, plot_counts, plot_fences),
    }

    def write_section(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        df.write.parquet(f"{output_dir}/{name}")
        return name, spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    sections = dict(
        run_concurrently(
            spark,
            [
                lambda name=name: write_section(name, builders[name]())
                for name in builders
            ],
        )
    )
    cardinality_df = sections["distinct_counts"].filter(
        col("column_name").isin(*COUNTED_COLUMNS)
    )
    return dict(
        [*sections.items(), write_section("profile_cardinality", cardinality_df)]
    )
