"""Imputation, scaling and one-hot encoding of transaction features."""

from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from scoreloom.models.preprocessor import Preprocessor, PreprocessorModel
from scoreloom.operators.categories import (
    fit_modes,
    fit_vocabularies,
    with_one_hot_slots,
)
from scoreloom.operators.columns import ensure_columns
from scoreloom.operators.enrichment import Enrichment
from scoreloom.operators.scaling import fill_missing, fit_medians
from scoreloom.operators.value_counts import count_values
from scoreloom.plans.prepare import PREPROCESSOR
from scoreloom.queries.tables import Tables
from scoreloom.runtime import create_small_dataframe
from scoreloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, ROW_ORDER
from scoreloom.sources.workspace import Workspace

PERCENTILES = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90)
_Z_SCORES = {f"{name}_z": "double" for name in NUMERIC_FEATURES}
_SLOTS = {f"{name}_slot": "int" for name in CATEGORICAL_FEATURES}


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numeric features of every transaction, imputing missing values with the exact median."""
    enrichment = Tables(spark, data_dir).enrichment()
    medians = fit_medians(enrichment.count_features().only(NUMERIC_FEATURES))
    imputed_columns = [
        fill_missing(name, medians.get(name)).alias(name) for name in NUMERIC_FEATURES
    ]
    return enrichment.rows().select(ROW_ORDER, *imputed_columns)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven categorical features of every transaction, imputing missing values with the mode."""
    df = Tables(spark, data_dir).ledger().select(ROW_ORDER, *CATEGORICAL_FEATURES)
    modes = fit_modes(count_values(df, texts=CATEGORICAL_FEATURES, reused=False))
    return df.withColumns(
        {name: coalesce(name, lit(mode)) for name, mode in modes.items()}
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numeric features of every transaction as z-scores, preserving nulls."""
    enrichment = Tables(spark, data_dir).enrichment()
    scalers = enrichment.fit_z_scores()
    scaled_df = enrichment.rows().withColumns(
        {f"{name}_z": scaler.apply(name) for name, scaler in scalers.items()}
    )
    return ensure_columns(scaled_df, _Z_SCORES).select(ROW_ORDER, *_Z_SCORES)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every transaction's categorical features, returning the active indices and the vector width."""
    df = Tables(spark, data_dir).ledger()
    vocabularies = fit_vocabularies(count_values(df, texts=CATEGORICAL_FEATURES))
    width = sum(vocabulary.size for vocabulary in vocabularies.values())
    encoded_df = ensure_columns(with_one_hot_slots(df, vocabularies), _SLOTS)
    return encoded_df.select(ROW_ORDER, *_SLOTS, lit(width).alias("width"))


def preprocessor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the plain preprocessor, then return its fitted state for each feature vector index."""
    return _fit_and_reload_preprocessor(
        spark, Tables(spark, data_dir).enrichment()
    ).layout(spark)


def preprocess_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regressors' feature matrix from imputed values: z-scores followed by one-hot indices."""
    enrichment = Tables(spark, data_dir).enrichment()
    return _build_feature_matrix(
        _fit_preprocessor(enrichment), enrichment.rows(), ROW_ORDER
    )


def preprocess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming requests with the saved plain preprocessor. Unseen categories get no one-hot index."""
    tables = Tables(spark, data_dir)
    enrichment = tables.enrichment()
    return _build_feature_matrix(
        _fit_and_reload_preprocessor(spark, enrichment),
        tables.request_features(enrichment.customers),
        "request_id",
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles and quartiles of the ten numeric features without shuffling the transactions."""
    quantiles_by_feature = (
        Tables(spark, data_dir)
        .enrichment()
        .estimate_quantiles([Fraction(percent, 100) for percent in PERCENTILES])
    )
    rows = [
        (name, percent, quantiles.size, estimate)
        for name, quantiles in quantiles_by_feature.items()
        if name in NUMERIC_FEATURES
        for percent, estimate in zip(PERCENTILES, quantiles.values, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, pct int, value_count bigint, estimate double"
    )


def _fit_preprocessor(enrichment: Enrichment) -> PreprocessorModel:
    return Preprocessor().fit_counts(enrichment.count_features(CATEGORICAL_FEATURES))


def _fit_and_reload_preprocessor(
    spark: SparkSession, enrichment: Enrichment
) -> PreprocessorModel:
    store = Workspace.fresh(spark, "preprocessor").models
    store.save(PREPROCESSOR, PipelineModel([_fit_preprocessor(enrichment)]))
    return store.load(PREPROCESSOR).stages[0]


def _build_feature_matrix(
    model: PreprocessorModel, df: DataFrame, key: str
) -> DataFrame:
    encoded_df = ensure_columns(model.encode(df), _Z_SCORES | _SLOTS)
    return encoded_df.select(key, *_Z_SCORES, *_SLOTS, lit(model.width).alias("width"))
