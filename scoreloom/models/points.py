"""Convert a fitted logistic classifier into an auditable scorecard with points per bin and category."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from scoreloom.functions.lookups import constant_array
from scoreloom.functions.scores import CODED_SCALE, ScoreScale
from scoreloom.models.learners import logistic_coefficients
from scoreloom.operators.scorecard_terms import INTERCEPT
from scoreloom.runtime import create_small_dataframe

_TERM_SCHEMA = "feature string, level string, woe double, coefficient double"


def build_points_table(
    spark: SparkSession, model: PipelineModel, scale: ScoreScale = CODED_SCALE
) -> DataFrame:
    """Return one row per scorecard term, or no rows for a constant model.

    The ``points`` of the terms that match a customer sum to that customer's unrounded score.
    """
    preprocessor, *stages = model.stages
    terms_df = create_small_dataframe(spark, [], _TERM_SCHEMA)
    if fitted_params := logistic_coefficients(stages):
        intercept, coefficients = fitted_params
        bin_terms = [
            (name, str(bin_index), woe, coefficients[slot])
            for slot, (name, encoding) in enumerate(preprocessor.selected.items())
            for bin_index, woe in enumerate(encoding.weights)
        ]
        indicators_df = preprocessor.layout(spark).filter(col("category").isNotNull())
        coefficient = get(constant_array(coefficients, "double"), col("slot"))
        terms_df = create_small_dataframe(
            spark, [(INTERCEPT, INTERCEPT, None, intercept), *bin_terms], _TERM_SCHEMA
        ).union(indicators_df.select("feature", "category", lit(None), coefficient))
    log_odds = col("coefficient") * coalesce("woe", lit(1.0))
    base_points = when(col("feature") == INTERCEPT, scale.offset).otherwise(0.0)
    return terms_df.withColumns(
        {"log_odds": log_odds, "points": base_points - scale.factor * log_odds}
    )
