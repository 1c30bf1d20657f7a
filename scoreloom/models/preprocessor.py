"""Spark ML stage that encodes feature columns into a feature vector.

The vector contains, in order: the weight of evidence (WoE) of the ``woeCols`` selected by information value (IV); the
other ``numericCols``, median-imputed and standardized; and the ``categoricalCols``, mode-imputed and one-hot encoded.
Features with no values at fit time are dropped, and missing columns are treated as all null.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
)

from scoreloom.functions.lookups import constant_array
from scoreloom.operators import woe
from scoreloom.operators.categories import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    fit_vocabularies,
    with_one_hot_slots,
)
from scoreloom.operators.columns import ensure_columns
from scoreloom.operators.scaling import ScalingParams, fit_filled_z_scores
from scoreloom.operators.value_counts import ValueCounts, count_values
from scoreloom.runtime import run_concurrently, create_small_dataframe
from scoreloom.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, to_ddl

VECTOR = "features"
# Wider vectors stay sparse so that the per-row cost does not grow with vocabulary size.
MAX_DENSE_WIDTH = 256
LAYOUT_TYPES = {
    "slot": "int",
    "feature": "string",
    "category": "string",
    "fill_value": "double",
    "mean": "double",
    "scale": "double",
    "is_fill": "boolean",
}


class Preprocessor(
    Estimator, HasLabelCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits all encodings in one scan of the training data. Only ``woeCols`` require the label."""

    numericCols = Param(
        Params._dummy(), "numericCols", "numeric features", TypeConverters.toListString
    )
    categoricalCols = Param(
        Params._dummy(), "categoricalCols", "categories", TypeConverters.toListString
    )
    woeCols = Param(
        Params._dummy(),
        "woeCols",
        "numeric features to weigh, not scale",
        TypeConverters.toListString,
    )
    bins = Param(
        Params._dummy(),
        "bins",
        "quantile bins per weighed feature",
        TypeConverters.toInt,
    )
    minShare = Param(
        Params._dummy(),
        "minShare",
        "floor of a bin's share of a class",
        TypeConverters.toFloat,
    )
    ivThreshold = Param(
        Params._dummy(),
        "ivThreshold",
        "least information value kept",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        *,
        numericCols: Sequence[str] = NUMERIC_FEATURES,
        categoricalCols: Sequence[str] = CATEGORICAL_FEATURES,
        woeCols: Sequence[str] = (),
        bins: int = woe.NUM_BINS,
        minShare: float = woe.MIN_SHARE,
        ivThreshold: float = woe.IV_THRESHOLD,
        labelCol: str = LABEL,
        outputCol: str = VECTOR,
    ):
        super().__init__()
        self._set(
            numericCols=numericCols,
            categoricalCols=categoricalCols,
            woeCols=woeCols,
            bins=bins,
            minShare=minShare,
            ivThreshold=ivThreshold,
            labelCol=labelCol,
            outputCol=outputCol,
        )

    def count(self, df: DataFrame, fold_col: str | None = None) -> ValueCounts:
        """Compute the value counts used to fit every encoding."""
        woe_cols, scaled_cols, categorical_cols = self._roles()
        numeric_exprs = {
            **woe.get_binning_columns(woe_cols),
            **{name: col(name) for name in scaled_cols},
        }
        label_col = self.getLabelCol() if woe_cols else None
        return count_values(
            _ensure_feature_columns(df, numeric_exprs, categorical_cols),
            numeric_exprs,
            categorical_cols,
            label_col,
            fold_col,
        )

    def fit_counts(self, counts: ValueCounts) -> "PreprocessorModel":
        """Fit from precomputed counts covering at least this stage's features, so that other fits can share the scan."""
        (model,) = self._fit_samples(
            counts, [{name: name for names in self._roles() for name in names}]
        )
        return model

    def fit_without_each_fold(
        self, df: DataFrame, num_folds: int, fold_col: str = "fold"
    ) -> list["PreprocessorModel"]:
        """Fit one model per held-out fold and a final one on all rows, in the same passes as a single fit."""
        counts = self.count(df, fold_col)
        samples = [
            {name: (held_out_fold, name) for name in counts.series}
            for held_out_fold in range(num_folds + 1)
        ]
        return self._fit_samples(counts.without_each_fold(num_folds), samples)

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        return self.fit_counts(self.count(dataset))

    def _roles(self) -> tuple[list[str], list[str], list[str]]:
        woe_cols = self.getOrDefault(self.woeCols)
        scaled_cols = [
            name for name in self.getOrDefault(self.numericCols) if name not in woe_cols
        ]
        return woe_cols, scaled_cols, self.getOrDefault(self.categoricalCols)

    def _fit_samples(
        self, counts: ValueCounts, samples: list[dict]
    ) -> list["PreprocessorModel"]:
        """Fit one model per sample, where each sample maps feature names to their series keys in ``counts``."""
        column_groups = self._roles()
        woe_counts, scaling_counts, category_counts = (
            counts.only(keys[name] for keys in samples for name in names)
            for names in column_groups
        )
        encodings = run_concurrently(
            counts.table.sparkSession,
            [
                lambda: woe.fit_woe(
                    woe_counts,
                    self.getOrDefault(self.bins),
                    self.getOrDefault(self.minShare),
                ),
                lambda: fit_filled_z_scores(scaling_counts),
                lambda: fit_vocabularies(category_counts),
            ],
        )

        def build_model(keys: dict) -> PreprocessorModel:
            sample_encodings = (
                {
                    name: encodings_by_key[keys[name]]
                    for name in names
                    if keys[name] in encodings_by_key
                }
                for names, encodings_by_key in zip(
                    column_groups, encodings, strict=True
                )
            )
            return PreprocessorModel(
                *sample_encodings, self.getOrDefault(self.ivThreshold)
            )._set(outputCol=self.getOutputCol())

        return [build_model(keys) for keys in samples]


def classifier_preprocessor() -> Preprocessor:
    """Create the preprocessor for classifiers, which WoE-encodes all ten numeric features."""
    return Preprocessor(woeCols=NUMERIC_FEATURES)


class PreprocessorModel(Model, HasOutputCol, MLReadable, MLWritable):
    """Fitted feature encodings. ``evidence`` also retains features below the IV threshold, for reporting."""

    dense = Param(
        Params._dummy(),
        "dense",
        "whether a narrow vector is written out in full",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        evidence: dict[str, woe.WoeEncoding],
        scalings: dict[str, ScalingParams],
        vocabularies: dict[str, Vocabulary],
        iv_threshold: float,
    ):
        super().__init__()
        self._setDefault(dense=False)
        self.evidence = evidence
        self.scalings = scalings
        self.vocabularies = vocabularies
        self.iv_threshold = iv_threshold
        self.selected = woe.select_features_by_iv(evidence, iv_threshold)
        self.numeric_width = len(self.selected) + len(scalings)
        self.one_hot = [vocabulary.size for vocabulary in vocabularies.values()]
        self.width = self.numeric_width + sum(self.one_hot)

    def for_trees(self) -> "PreprocessorModel":
        """Return a copy with dense output enabled: trees read hundreds of slots per row, and sparse reads need a search."""
        return self.copy({self.dense: True})

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as plain columns: ``<feature>_woe``, ``<feature>_z`` and ``<category>_slot``."""
        features_df = _ensure_feature_columns(
            df, [*self.selected, *self.scalings], self.vocabularies
        )
        woe_df = woe.with_numeric_woe(features_df, self.selected)
        scaled_df = woe_df.withColumns(
            {
                f"{name}_z": scaling.apply(name)
                for name, scaling in self.scalings.items()
            }
        )
        return with_one_hot_slots(
            scaled_df, self.vocabularies, self.numeric_width, fill_missing=True
        )

    def as_arrays(self, df: DataFrame) -> DataFrame:
        """Encode like ``transform``, but output each vector as plain ``indices`` and ``values`` arrays.

        This avoids building vector objects and allows predicate pushdown, which ``VectorAssembler`` blocks.
        """
        indices = [*map(lit, range(self.numeric_width))]
        values = [*map(col, self._numbers())]
        for name, first_slot in self._first_slots().items():
            indices.append(coalesce(f"{name}_slot", lit(first_slot)))
            values.append(col(f"{name}_slot").isNotNull().cast("double"))
        arrays = struct(array(*indices), array(*values)).cast(
            "struct<indices:array<int>, values:array<double>>"
        )
        return self._without_steps(
            self.encode(df).withColumn(self.getOutputCol(), arrays), df
        )

    def as_fields(self, df: DataFrame) -> DataFrame:
        """Encode as a struct with one field per numeric value and one per categorical feature's slot (-1 if unseen).

        Boosting trains on this format. It has half as many values as ``as_arrays``, and Python workers receive them
        already in columnar form.
        """
        slots = (
            coalesce(f"{name}_slot", lit(-1)).alias(f"{name}_slot")
            for name in self.vocabularies
        )
        fields = struct(*self._numbers(), *slots)
        return self._without_steps(
            self.encode(df).withColumn(self.getOutputCol(), fields), df
        )

    def entries(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the vectors in long format, with one row per numeric slot and per active one-hot indicator."""
        numeric_cols = [
            *((name, f"{name}_woe") for name in self.selected),
            *((name, f"{name}_z") for name in self.scalings),
        ]
        entries = [
            (slot, name, None, col(column))
            for slot, (name, column) in enumerate(numeric_cols)
        ]
        for name, vocabulary in self.vocabularies.items():
            category = coalesce(col(name).cast("string"), lit(vocabulary.mode))
            entries.append((col(f"{name}_slot"), name, category, 1.0))
        entry_type = (
            "struct<slot: int, feature: string, category: string, encoded: double>"
        )
        entry_array = array(
            *(struct(*map(lit, entry)).cast(entry_type) for entry in entries)
        ).cast(f"array<{entry_type}>")
        return (
            self.encode(df)
            .select(key_col, inline(entry_array))
            .filter(col("slot").isNotNull())
        )

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector slot, with its fitted parameters."""
        numeric_rows = [
            (name, None, encoding.fill, None, None, None)
            for name, encoding in self.selected.items()
        ]
        numeric_rows += [
            (name, None, scaling.fill, scaling.mean, scaling.scale, None)
            for name, scaling in self.scalings.items()
        ]
        layout_dfs = [
            create_small_dataframe(
                spark,
                [(slot, *row) for slot, row in enumerate(numeric_rows)],
                to_ddl(LAYOUT_TYPES),
            )
        ]
        for name, first_slot in self._first_slots().items():
            vocabulary = self.vocabularies[name]
            layout_dfs.append(
                vocabulary.entries(spark).select(
                    (col("index") + first_slot).alias("slot"),
                    lit(name).alias("feature"),
                    "category",
                    (col("category") == vocabulary.mode).alias("is_fill"),
                )
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layout_dfs
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_dense = self.getOrDefault(self.dense) and 0 < self.width <= MAX_DENSE_WIDTH
        return self._without_steps(
            (self._written_out if is_dense else self._assembled)(self.encode(dataset)),
            dataset,
        )

    def _numbers(self) -> list[str]:
        return [
            *(f"{name}_woe" for name in self.selected),
            *(f"{name}_z" for name in self.scalings),
        ]

    def _without_steps(self, vectors_df: DataFrame, input_df: DataFrame) -> DataFrame:
        return vectors_df.drop(
            *(set(vectors_df.columns) - {*input_df.columns, self.getOutputCol()})
        )

    def _written_out(self, encoded_df: DataFrame) -> DataFrame:
        # The no-op filter excludes this projection from whole-stage codegen, whose method would be too large to compile.
        blocks = [
            F.filter(constant_array([], "double"), isnotnull),
            array(*self._numbers()).cast("array<double>"),
        ]
        # Slice each one-hot block from a zero-padded array with a single 1. An unseen value's slice ends just before the 1.
        for name, first_slot in self._first_slots().items():
            size = self.vocabularies[name].size
            start = coalesce(first_slot + size + 1 - col(f"{name}_slot"), lit(1))
            blocks.append(
                F.slice(
                    constant_array([0] * size + [1] + [0] * size, "double"), start, size
                )
            )
        vector = array_to_vector(concat(*blocks))
        metadata = {"ml_attr": {"num_attrs": self.width}}
        return encoded_df.select(
            "*", vector.alias(self.getOutputCol(), metadata=metadata)
        )

    def _assembled(self, encoded_df: DataFrame) -> DataFrame:
        # Unseen values map to an extra last index, which OneHotEncoder drops. Declaring the cardinality in the column
        # metadata saves the encoder a pass over the data.
        index_cols = []
        for name, first_slot in self._first_slots().items():
            unseen_index = self.vocabularies[name].size
            index = coalesce(col(f"{name}_slot") - first_slot, lit(unseen_index))
            metadata = {"ml_attr": {"type": "nominal", "num_vals": unseen_index + 1}}
            index_cols.append(index.alias(f"_{name}_index", metadata=metadata))
        encoded_df = encoded_df.select("*", *index_cols)
        indicator_cols = [f"_{name}_indicators" for name in self.vocabularies]
        if indicator_cols:
            encoder = OneHotEncoder(
                inputCols=[f"_{name}_index" for name in self.vocabularies],
                outputCols=indicator_cols,
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_cols = [*self._numbers(), *indicator_cols]
        return VectorAssembler(
            inputCols=input_cols, outputCol=self.getOutputCol()
        ).transform(encoded_df)

    def _first_slots(self) -> dict[str, int]:
        slots, first_slot = {}, self.numeric_width
        for name, vocabulary in self.vocabularies.items():
            slots[name] = first_slot
            first_slot += vocabulary.size
        return slots

    def write(self) -> MLWriter:
        """Return a writer that saves the model state as JSON and large vocabularies as Parquet."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for models saved with ``write``."""
        return _ModelReader()


def _ensure_feature_columns(
    df: DataFrame, numeric_cols: Iterable[str], categorical_cols: Iterable[str]
) -> DataFrame:
    return ensure_columns(
        df,
        dict.fromkeys(numeric_cols, "double")
        | dict.fromkeys(categorical_cols, "string"),
    )


class _ModelWriter(MLWriter):
    def __init__(self, model: PreprocessorModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        state = {
            "evidence": {
                name: asdict(encoding) for name, encoding in model.evidence.items()
            },
            "scalings": {
                name: asdict(scaling) for name, scaling in model.scalings.items()
            },
            "vocabularies": {
                name: asdict(replace(vocabulary, table=None))
                for name, vocabulary in model.vocabularies.items()
            },
            "iv_threshold": model.iv_threshold,
        }
        DefaultParamsWriter.saveMetadata(
            model, path, self.sparkSession, extraMetadata={"state": state}
        )
        for name, vocabulary in model.vocabularies.items():
            if vocabulary.values is None:
                vocabulary.table.write.parquet(f"{path}/vocabularies/{name}")


class _ModelReader(MLReader):
    def load(self, path: str) -> PreprocessorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        state = metadata["state"]

        def load_vocabulary(name: str, fields: dict) -> Vocabulary:
            if fields["values"] is None:
                reader = self.sparkSession.read.schema(VOCABULARY_SCHEMA)
                fields["table"] = reader.parquet(f"{path}/vocabularies/{name}")
            return Vocabulary(**fields)

        model = PreprocessorModel(
            {
                name: woe.WoeEncoding(**fields)
                for name, fields in state["evidence"].items()
            },
            {
                name: ScalingParams(**fields)
                for name, fields in state["scalings"].items()
            },
            {
                name: load_vocabulary(name, fields)
                for name, fields in state["vocabularies"].items()
            },
            state["iv_threshold"],
        )
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
