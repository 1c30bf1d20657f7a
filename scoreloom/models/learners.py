"""Learner configurations that fit Spark ML stages on a DataFrame with a feature vector column.

Fitting returns the stages that follow the preprocessor in a saved pipeline. Each learner type fits its whole
hyperparameter grid at once so that candidates can share work.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import ClassVar, NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    PCA,
    PCAModel,
    SQLTransformer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from scoreloom.models.boosting import Examples, boost
from scoreloom.models.preprocessor import VECTOR
from scoreloom.models.tree_models import BoostedClassifier, BoostedRegressor, as_model
from scoreloom.operators.splits import ClassCounts
from scoreloom.runtime import for_iterating, run_concurrently
from scoreloom.schema import LABEL

logger = logging.getLogger(__name__)

Stages = list[Transformer]

PREDICTION = "_prediction"
PROBABILITIES = "_probabilities"
_CLASSIFIER_COLUMNS = {
    "predictionCol": PREDICTION,
    "probabilityCol": PROBABILITIES,
    "rawPredictionCol": "_margins",
}

MAX_SOLVER_ITERATIONS = 1_000
# Spark's default tolerance stops the solver while probabilities are still off in the fourth digit.
SOLVER_TOLERANCE = 1e-13
# PCA output is dense, so cap the rotated dimensions to bound the per-row cost regardless of vector width.
ROTATED_POSITIONS = 128
ANCHOR_DISTANCE = 1e12
# Per-core memory budget shared by concurrent solvers, each of which caches its own dense copy of the training data.
SOLVER_BYTES_PER_CORE = 256 << 20
# The pure-JVM LAPACK keeps static state, so concurrent decompositions can fail to converge.
_ROTATION_LOCK = Lock()


class TrainingSet(NamedTuple):
    """Feature vectors of size ``width``, their class counts, and the sizes of their trailing ``one_hot`` blocks."""

    vectors: DataFrame
    classes: ClassCounts
    width: int
    one_hot: Sequence[int] = ()


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression.

    Minimizes ``c`` times the total log loss plus half the sum of squared coefficients. The intercept is not penalized.
    """

    name: ClassVar[str] = "logistic"
    # Whether cross-validation scores a fold even if its training folds contain only one class.
    scores_untrained_folds: ClassVar[bool] = False
    # Whether training sets share passes over the data, so the refit on all folds is best batched with the fold fits.
    shares_passes: ClassVar[bool] = False
    # Whether the model is tree-based. Trees train on plain arrays and predict from dense vectors.
    has_trees: ClassVar[bool] = False

    c: float = 1.0

    @staticmethod
    def fit_grid(
        grid: Sequence["Logistic"],
        vectors_df: DataFrame,
        class_counts: ClassCounts,
        width: int,
    ) -> list[Stages]:
        """Fit each grid candidate on feature vectors of size ``width``.

        One-hot blocks and related amounts are nearly collinear, which would cost the solver six to ten times as many
        passes. To avoid this, all candidates share one PCA rotation, which changes neither the penalty nor the optimum.
        Rotated vectors are dense, so the input is stored unrotated and transformed as each solver reads it.
        """
        if not (class_counts.has_both and width):
            return [constant(class_counts.bad / max(class_counts.rows, 1))] * len(grid)
        train_df = for_iterating(vectors_df.select(VECTOR, LABEL), class_counts.rows)
        rotation = _fit_rotation(train_df.select(VECTOR), width)
        rotated_df = rotation.transform(train_df).select(
            "_rotated", LABEL, lit(1.0).alias("weight")
        )

        def fit_candidate(candidate: Logistic) -> Stages:
            estimator = LogisticRegression(
                featuresCol="_rotated",
                labelCol=LABEL,
                weightCol="weight",
                regParam=1 / (candidate.c * class_counts.rows),
                standardization=False,
                maxIter=MAX_SOLVER_ITERATIONS,
                tol=SOLVER_TOLERANCE,
                **_CLASSIFIER_COLUMNS,
            )
            anchors_df = _build_scale_anchors(
                rotated_df.sparkSession, width, candidate.c, class_counts
            )
            return [*rotation.stages, estimator.fit(rotated_df.union(anchors_df))]

        max_solvers = _max_concurrent_solvers(
            TrainingSet(vectors_df, class_counts, width)
        )
        return run_concurrently(
            rotated_df.sparkSession,
            [partial(fit_candidate, candidate) for candidate in grid],
            max_solvers,
        )

    @staticmethod
    def fit_sets(
        grid: Sequence["Logistic"], datasets: Sequence[TrainingSet]
    ) -> list[list[Stages]]:
        """Run ``fit_grid`` on each training set, concurrently if they are small and sequentially otherwise."""
        tasks = [
            partial(
                Logistic.fit_grid, grid, dataset.vectors, dataset.classes, dataset.width
            )
            for dataset in datasets
        ]
        return run_concurrently(
            datasets[0].vectors.sparkSession,
            tasks,
            min(map(_max_concurrent_solvers, datasets)) // len(grid),
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with up to 32 leaves per tree and at least 20 rows per leaf."""

    name: ClassVar[str] = "boosted"
    scores_untrained_folds: ClassVar[bool] = True
    shares_passes: ClassVar[bool] = True
    has_trees: ClassVar[bool] = True

    trees: int = 100
    learning_rate: float = 0.1

    @staticmethod
    def fit_grid(
        grid: Sequence["Boosted"],
        vectors_df: DataFrame,
        class_counts: ClassCounts,
        width: int,
        one_hot_sizes: Sequence[int] = (),
    ) -> list[Stages]:
        """Fit each grid candidate using log loss and balanced class weights.

        Only the largest ensemble is trained for each learning rate; smaller ones are obtained by truncating it.
        """
        return Boosted.fit_sets(
            grid, [TrainingSet(vectors_df, class_counts, width, one_hot_sizes)]
        )[0]

    @staticmethod
    def fit_sets(
        grid: Sequence["Boosted"], datasets: Sequence[TrainingSet]
    ) -> list[list[Stages]]:
        """Fit the grid on each training set as in ``fit_grid``, sharing passes over the data."""
        spark = datasets[0].vectors.sparkSession
        learning_rates = sorted({candidate.learning_rate for candidate in grid})
        trainable_sets = {
            index: Examples(
                vectors_df,
                class_counts.rows,
                VECTOR,
                width,
                one_hot_sizes,
                [LABEL] * len(learning_rates),
                class_counts.weights,
            )
            for index, (vectors_df, class_counts, width, one_hot_sizes) in enumerate(
                datasets
            )
            if class_counts.has_both and width
        }
        ensembles = boost(
            list(trainable_sets.values()),
            max(candidate.trees for candidate in grid),
            learning_rates,
        )
        ensembles_by_set = dict(zip(trainable_sets, ensembles, strict=True))

        def build_stages(index: int) -> list[Stages]:
            _, class_counts, width, _ = datasets[index]
            if index not in ensembles_by_set:
                return [
                    constant(
                        0.5 if class_counts.has_both else float(class_counts.bad > 0)
                    )
                ] * len(grid)
            models = [
                as_model(spark, BoostedClassifier, ensemble, width)
                for ensemble in ensembles_by_set[index]
            ]
            return [
                [
                    _truncate_ensemble(
                        spark,
                        models[learning_rates.index(candidate.learning_rate)],
                        candidate,
                    )
                ]
                for candidate in grid
            ]

        return run_concurrently(
            spark, [partial(build_stages, index) for index in range(len(datasets))]
        )

    def fit_regressors(
        self,
        vectors_df: DataFrame,
        target_cols: Sequence[str],
        row_count: int,
        width: int,
        one_hot_sizes: Sequence[int] = (),
    ) -> list[Stages]:
        """Fit one squared-error regressor per target in shared passes. With no training rows, each predicts 0."""
        if not row_count:
            return [constant(0.0)] * len(target_cols)
        examples = Examples(
            vectors_df, row_count, VECTOR, width, one_hot_sizes, target_cols
        )
        (ensembles,) = boost(
            [examples], self.trees, [self.learning_rate] * len(target_cols)
        )
        params = {
            "featuresCol": VECTOR,
            "predictionCol": PREDICTION,
            "stepSize": float(self.learning_rate),
        }
        return [
            [
                as_model(
                    vectors_df.sparkSession, BoostedRegressor, ensemble, width, **params
                )
            ]
            for ensemble in ensembles
        ]


Classifier = Logistic | Boosted

UNTUNED_BOOSTED = Boosted()
LOGISTIC_GRID = tuple(Logistic(c) for c in (0.01, 0.1, 1.0, 10.0))
BOOSTED_GRID = tuple(
    Boosted(num_trees, rate) for rate in (0.05, 0.1) for num_trees in (100, 200)
)


def constant(value: float) -> Stages:
    """Return stages that always predict ``value``, for training data with nothing to learn from."""
    logger.warning(
        "The training rows have nothing to learn from; the model always predicts %s.",
        value,
    )
    return [
        SQLTransformer(
            statement=f"SELECT *, double({value}) AS {PREDICTION} FROM __THIS__"
        )
    ]


def logistic_coefficients(stages: Stages) -> tuple[float, list[float]] | None:
    """Return the intercept and unrotated per-slot coefficients of ``Logistic`` stages, or None for a constant model."""
    *rotation_stages, model = stages
    if isinstance(model, SQLTransformer):
        return None
    coefficients = model.coefficients.toArray().copy()
    for components in (
        stage.pc.toArray() for stage in rotation_stages if isinstance(stage, PCAModel)
    ):
        coefficients[: len(components)] = components @ coefficients[: len(components)]
    return model.intercept, coefficients.tolist()


def _max_concurrent_solvers(dataset: TrainingSet) -> int:
    num_cores = dataset.vectors.sparkSession.sparkContext.defaultParallelism
    dense_bytes = 8 * dataset.classes.rows * min(dataset.width, ROTATED_POSITIONS)
    return num_cores * SOLVER_BYTES_PER_CORE // max(dense_bytes, 1)


def _fit_rotation(vectors_df: DataFrame, width: int) -> PipelineModel:
    """Fit a PCA rotation of the first ``ROTATED_POSITIONS`` dimensions, leaving any remaining ones sparse."""
    stages = [PCA(k=width, inputCol=VECTOR, outputCol="_rotated")]
    if unrotated_indices := list(range(ROTATED_POSITIONS, width)):
        stages = [
            VectorSlicer(
                inputCol=VECTOR,
                outputCol="_first",
                indices=list(range(ROTATED_POSITIONS)),
            ),
            VectorSlicer(inputCol=VECTOR, outputCol="_rest", indices=unrotated_indices),
            PCA(k=ROTATED_POSITIONS, inputCol="_first", outputCol="_axes"),
            VectorAssembler(inputCols=["_axes", "_rest"], outputCol="_rotated"),
        ]
    with _ROTATION_LOCK:
        return Pipeline(stages=stages).fit(vectors_df)


def _build_scale_anchors(
    spark: SparkSession, width: int, c: float, class_counts: ClassCounts
) -> DataFrame:
    """Build two synthetic rows of opposite sign that precondition the solver.

    The solver divides each dimension by its standard deviation, so it overshoots on low-variance dimensions where the
    penalty dominates the data. The anchors have huge values and tiny weights, so they add variance to every dimension
    without adding to the loss. The added variance matches the penalty, which evens out the curvature.
    """
    bad_rate = class_counts.bad / class_counts.rows
    weight = 1 / (2 * c * bad_rate * (1 - bad_rate) * ANCHOR_DISTANCE**2)
    vector = array_to_vector(array_repeat(col("id") * ANCHOR_DISTANCE, width))
    return spark.range(-1, 2, 2, numPartitions=1).select(vector, lit(0), lit(weight))


def _truncate_ensemble(
    spark: SparkSession, model: BoostedClassifier, learner: Boosted
) -> BoostedClassifier:
    """Keep the first ``learner.trees`` trees, using a public JVM constructor that has no Python wrapper."""
    java_model = model._java_obj
    num_trees = learner.trees
    constructor = getattr(spark._jvm, model.java_class)
    truncated = BoostedClassifier(
        constructor(
            model.uid,
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
    )
    return truncated._set(
        featuresCol=VECTOR,
        maxIter=num_trees,
        stepSize=learner.learning_rate,
        **_CLASSIFIER_COLUMNS,
    )
