"""Model persistence by name. Each model is a full Spark ML pipeline that includes its fitted encoders."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from scoreloom.functions.scores import CODED_SCALE, ScoreScale
from scoreloom.models.predictors import (
    AmountRulePredictors,
    ModelPredictors,
    Predictors,
)
from scoreloom.operators.loans import LOAN_TARGETS
from scoreloom.runtime import run_concurrently
from scoreloom.sources.stored import CommitFolder

logger = logging.getLogger(__name__)

CLASSIFIER_PREFERENCE = ("boosted", "logistic")


@dataclass(frozen=True)
class ModelStore:
    """A directory of versioned models. Saves are atomic, so scoring never loads a partially written model.

    A ``strict`` store skips only models that were never saved, and raises if a saved model cannot be read.
    """

    spark: SparkSession
    folder: str
    strict: bool = False

    def versions(self, name: str) -> CommitFolder:
        """Return the commit directory containing a model's saved versions."""
        return CommitFolder(self.spark, f"{self.folder}/{name}")

    def save(self, name: str, model: PipelineModel) -> None:
        """Save ``model`` as the latest version under ``name``."""
        with self.versions(name).committing() as commit_dir:
            model.save(commit_dir)

    def load(self, name: str) -> PipelineModel:
        """Load the latest version of the named model using only its saved files."""
        return PipelineModel.load(self.versions(name).latest())

    def first_readable(self, *names: str) -> tuple[str, PipelineModel] | None:
        """Return ``(name, model)`` for the first model that loads, or None. Skipped models are logged."""
        for name in names:
            try:
                return name, self.load(name)
            except FileNotFoundError as error:
                logger.info("%s", error)
            except Exception as error:
                if self.strict:
                    raise
                logger.warning(
                    "Model %r in %s cannot be read: %s", name, self.folder, error
                )
        return None

    def load_for_scoring(self) -> list[tuple[str, PipelineModel] | None]:
        """Load the preferred readable classifier and both loan regressors, with None for any unavailable model."""
        candidates = [CLASSIFIER_PREFERENCE, *((target,) for target in LOAN_TARGETS)]
        return run_concurrently(
            self.spark,
            [lambda names=names: self.first_readable(*names) for names in candidates],
        )

    def predictors(self, scale: ScoreScale = CODED_SCALE) -> Predictors:
        """Return the three scoring models. If any is unavailable, fall back to the amount rules for all three."""
        models = self.load_for_scoring()
        if not all(models):
            logger.warning(
                "The models in %s are incomplete; falling back to the amount rules.",
                self.folder,
            )
            return AmountRulePredictors(scale=scale)
        (classifier_name, risk_model), (_, amount_model), (_, duration_model) = models
        return ModelPredictors(
            classifier_name, risk_model, amount_model, duration_model, scale
        )
