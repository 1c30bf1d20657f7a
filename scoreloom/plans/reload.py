"""Model store validation: check which models are loaded for scoring and that a save/load round trip preserves them."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scoreloom.models.classifiers import train_classifier
from scoreloom.models.learners import UNTUNED_BOOSTED, Boosted, Logistic
from scoreloom.models.predictors import RAW_OUTPUTS, ModelPredictors
from scoreloom.models.regressors import train_loan_models
from scoreloom.operators.columns import ensure_columns
from scoreloom.operators.loans import LOAN_TARGETS
from scoreloom.runtime import run_concurrently
from scoreloom.schema import CUSTOMER_ID
from scoreloom.sources.model_store import ModelStore

PRE_SAVE_COLUMNS = ("probability_before", "amount_before", "duration_before")


def train_untuned(
    customers: DataFrame,
    transactions: DataFrame,
    boosted_learner: Boosted = UNTUNED_BOOSTED,
) -> dict[str, PipelineModel]:
    """Train all four models on materialized labelled customers and clean transactions; return them by model name."""
    training_tasks = [
        partial(train_classifier, customers, Logistic()),
        partial(train_classifier, customers, boosted_learner),
        partial(train_loan_models, transactions, boosted_learner),
    ]
    logistic_model, boosted_model, loan_result = run_concurrently(
        customers.sparkSession, training_tasks
    )
    return {
        Logistic.name: logistic_model,
        Boosted.name: boosted_model,
        **loan_result.models,
    }


def score_with_reloaded_models(
    customers: DataFrame,
    store: ModelStore,
    original_models: Mapping[str, PipelineModel],
) -> DataFrame:
    """Score customers with both the models reloaded from the store and the in-memory ``original_models``.

    ``model_used`` names the loaded classifier. The amount rules have no original model, so their ``*_before``
    columns are null.
    """
    reloaded = store.predictors()
    if reloaded.name in original_models:
        original = ModelPredictors(
            reloaded.name,
            *(original_models[name] for name in (reloaded.name, *LOAN_TARGETS))
        )
        customers = original.predict(customers).withColumnsRenamed(
            dict(zip(RAW_OUTPUTS, PRE_SAVE_COLUMNS, strict=True))
        )
    scored_df = reloaded.predict(
        ensure_columns(customers, dict.fromkeys(PRE_SAVE_COLUMNS, "double"))
    )
    return scored_df.select(
        CUSTOMER_ID,
        lit(reloaded.name).alias("model_used"),
        *RAW_OUTPUTS,
        *PRE_SAVE_COLUMNS
    )
