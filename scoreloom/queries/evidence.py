"""Quantile binning, weight of evidence (WoE) and feature selection by information value (IV)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.models.preprocessor import classifier_preprocessor
from scoreloom.operators import woe
from scoreloom.operators.columns import ensure_columns
from scoreloom.operators.drift import population_stability
from scoreloom.operators.enrichment import select_binned_series, binned_features
from scoreloom.operators.features import customer_features
from scoreloom.operators.splits import NUM_FOLDS, with_stratified_folds
from scoreloom.operators.value_counts import ValueCounts, count_values
from scoreloom.plans.prepare import publish_iv_report
from scoreloom.queries.tables import Tables
from scoreloom.runtime import materialize, create_small_dataframe
from scoreloom.schema import CATEGORICAL_FEATURES, CUSTOMER_ID, LABEL, NUMERIC_FEATURES
from scoreloom.sources.workspace import Workspace

_WOE_COLUMNS = ("total", "bad", "good", "bad_pct", "good_pct", "woe", "iv")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decile bins and their customer counts for each median-imputed numeric feature."""
    counts = count_values(
        customer_features(Tables(spark, data_dir).transactions()), NUMERIC_FEATURES
    )
    bins = woe.compute_bin_woe(counts, woe.fit_bins(counts))
    return bins.select(
        "feature", "bin", "lower_edge", "upper_edge", col("total").alias("customers")
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE per decile bin for each numeric customer feature."""
    counts = _count_customer_values(Tables(spark, data_dir))
    return woe.compute_bin_woe(counts, woe.fit_bins(counts)).select(
        "feature", "bin", *_WOE_COLUMNS
    )


def woe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-level WoE for each value of the seven categorical features."""
    counts = count_values(
        Tables(spark, data_dir).customers(), texts=CATEGORICAL_FEATURES, label=LABEL
    )
    return woe.compute_category_woe(counts).select("feature", "category", *_WOE_COLUMNS)


def approx_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE over all labelled transactions, using approximate decile edges and exact bin counts."""
    tables = Tables(spark, data_dir)
    enrichment = tables.enrichment()
    edges = binned_features(enrichment.estimate_quantiles(woe.edge_fractions()))
    values = select_binned_series(
        enrichment.with_labels(tables.labels()).list_features(label=LABEL)
    )
    bins = woe.compute_bin_woe(values, woe.bins_from_quantiles(edges))
    return bins.select(
        "feature", "bin", "lower_edge", "upper_edge", "total", "bad", "woe", "iv"
    )


def iv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a CSV report ranking the numeric features by IV over all labelled transactions."""
    tables = Tables(spark, data_dir)
    counts = (
        tables.enrichment().with_labels(tables.labels()).count_features(label=LABEL)
    )
    return publish_iv_report(
        select_binned_series(counts), Workspace.fresh(spark, "iv-report")
    )


def iv_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's customer-level IV and, if selected, its index in the feature vector."""
    woe_fits = woe.fit_woe(_count_customer_values(Tables(spark, data_dir)))
    slots = {
        name: slot for slot, name in enumerate(woe.select_features_by_iv(woe_fits))
    }
    rows = [
        (name, fit.iv, name in slots, slots.get(name)) for name, fit in woe_fits.items()
    ]
    return create_small_dataframe(
        spark, rows, "feature string, iv double, selected boolean, slot int"
    )


def fold_iv_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit WoE with each fold held out and report each numeric feature's IV and whether it is selected."""
    customers = with_stratified_folds(
        Tables(spark, data_dir).customers().drop(*CATEGORICAL_FEATURES)
    )
    counts = count_values(
        customers, NUMERIC_FEATURES, label=LABEL, fold="fold"
    ).without_each_fold(NUM_FOLDS)
    woe_fits = woe.fit_woe(
        counts.only(key for key in counts.series if key[0] < NUM_FOLDS)
    )
    selected = woe.select_features_by_iv(woe_fits)
    rows = [
        (*key, fit.rows, len(fit.weights), fit.iv, key in selected)
        for key, fit in woe_fits.items()
    ]
    schema = "fold int, feature string, train_customers bigint, bins int, iv double, selected boolean"
    return create_small_dataframe(spark, rows, schema)


def woe_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode each request's ten numeric features using weights fitted on customers."""
    tables = Tables(spark, data_dir)
    encoded = woe.with_numeric_woe(
        tables.request_features(), woe.fit_woe(_count_customer_values(tables))
    )
    woe_schema = {f"{name}_woe": "double" for name in NUMERIC_FEATURES}
    return (
        ensure_columns(encoded, woe_schema)
        .select("request_id", *woe_schema)
        .fillna(0.0)
    )


def woe_encode_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode each request's seven categorical features, using 0 for null or unseen values."""
    tables = Tables(spark, data_dir)
    category_woe = materialize(
        woe.compute_category_woe(
            count_values(tables.customers(), texts=CATEGORICAL_FEATURES, label=LABEL)
        )
    )
    encoded = woe.with_category_woe(
        tables.request_features(), category_woe, CATEGORICAL_FEATURES
    )
    return encoded.select(
        "request_id", *(f"{name}_woe" for name in CATEGORICAL_FEATURES)
    )


def preprocess_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse classifier feature matrix, with one row per customer and WoE value or active one-hot entry."""
    customers = materialize(Tables(spark, data_dir).customers())
    model = classifier_preprocessor().fit(customers)
    return model.entries(customers, CUSTOMER_ID)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) between training customers and requests."""
    tables = Tables(spark, data_dir)
    customer_counts = count_values(
        customer_features(tables.transactions()), NUMERIC_FEATURES
    )
    request_counts = count_values(
        tables.request_features(), woe.get_binning_columns(NUMERIC_FEATURES)
    )
    return population_stability(customer_counts, request_counts)


def _count_customer_values(tables: Tables) -> ValueCounts:
    return count_values(tables.customers(), NUMERIC_FEATURES, label=LABEL)
