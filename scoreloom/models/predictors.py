"""Apply trained models or fallback rules to a DataFrame containing the 17 features."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from scoreloom.functions.numbers import finite_or_null
from scoreloom.functions.scores import (
    CODED_SCALE,
    ScoreScale,
    clip,
    response_error,
    response_fields,
)
from scoreloom.models.derivation import split_feature_stages
from scoreloom.models.learners import PREDICTION, PROBABILITIES
from scoreloom.models.tree_scoring import build_tree_scorer
from scoreloom.operators.requests import REASON

RAW_OUTPUTS = ("probability", "raw_amount", "raw_duration")


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with a classifier's probability of label 1 or a regressor's prediction."""
    scored_df = model.transform(df)
    prediction = (
        vector_to_array(col(PROBABILITIES))[1]
        if PROBABILITIES in scored_df.columns
        else col(PREDICTION)
    )
    return scored_df.withColumn(output_col, prediction).drop(
        *(set(scored_df.columns) - set(df.columns))
    )


def predict_each(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Add one prediction column per model, as in ``predict``, named after its key in ``models``.

    Feature derivation stages are skipped, so ``df`` must already contain the features. Boosted trees score whole
    batches in one step, and the input is encoded only once for tree models that share a preprocessor.
    """
    tree_predictions, encoded_cols = {}, set()
    for output_col, pipeline in models.items():
        _, model = split_feature_stages(pipeline)
        if scorer := build_tree_scorer(model):
            preprocessor = model.stages[0]
            if preprocessor.uid not in encoded_cols:
                df = preprocessor.copy(
                    {preprocessor.outputCol: preprocessor.uid}
                ).as_fields(df)
                encoded_cols.add(preprocessor.uid)
            tree_predictions[output_col] = scorer(preprocessor.uid)
        else:
            df = predict(model, df, output_col)
    return df.withColumns(tree_predictions).drop(*encoded_cols)


class Predictors(ABC):
    """Base class for predicting the risk probability, loan amount and loan duration."""

    name: str
    scale: ScoreScale

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``RAW_OUTPUTS`` columns."""

    def respond(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the key, the unrounded probability, the six response fields and a ``fallback`` flag.

        ``reject_reason`` is set when the outputs cannot form a valid response, e.g. when an offer overflows its column.
        """
        outputs = [col(name) for name in RAW_OUTPUTS]
        fields = response_fields(*outputs, self.scale)
        fields |= {
            "fallback": lit(isinstance(self, AmountRulePredictors)),
            REASON: response_error(*outputs),
        }
        return self.predict(df).select(
            key_col, "probability", *(expr.alias(name) for name, expr in fields.items())
        )


@dataclass(frozen=True)
class ModelPredictors(Predictors):
    """Predictors backed by a risk classifier and two loan regressors, named after the classifier.

    Feature derivation stages are skipped because a request's statistics come from the stored history.
    """

    name: str
    risk: PipelineModel
    amount: PipelineModel
    duration: PipelineModel
    scale: ScoreScale = CODED_SCALE

    def predict(self, df: DataFrame) -> DataFrame:
        return predict_each(
            dict(
                zip(RAW_OUTPUTS, (self.risk, self.amount, self.duration), strict=True)
            ),
            df,
        )


@dataclass(frozen=True)
class AmountRulePredictors(Predictors):
    """Rule-based fallback that uses only the amount, for when no models can be loaded.

    Risk starts at 1% and rises by one percentage point per 100 of amount. Both offers, including the duration, are 80%
    of the amount, or 100 if the amount is missing.
    """

    name: str = "fallback"
    scale: ScoreScale = CODED_SCALE

    def predict(self, df: DataFrame) -> DataFrame:
        amount = finite_or_null("amount")
        risk = clip(0.01 + coalesce(amount, lit(0.0)) / 10_000, 0.0001, 0.99)
        offer = coalesce(0.8 * amount, lit(100.0))
        return df.withColumns(dict(zip(RAW_OUTPUTS, (risk, offer, offer), strict=True)))
