"""Modes and vocabularies for categorical features. Strings are compared exactly and sorted by code point."""

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from scoreloom.functions.lookups import lookup_value
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.ranking import with_position
from scoreloom.operators.value_counts import ValueCounts
from scoreloom.runtime import materialize, create_small_dataframe

MAX_INLINE_VALUES = 256
VOCABULARY_SCHEMA = "category string, index int"


@dataclass(frozen=True)
class Vocabulary:
    """The sorted distinct values and the mode of a categorical feature.

    A small vocabulary is stored in ``values`` and applied as an inline expression. A large one is stored in ``table``
    and applied with a join, so there is no limit on cardinality.
    """

    size: int
    mode: str
    values: list[str] | None = None
    table: DataFrame | None = None

    def with_index(
        self, df: DataFrame, value: Column, output_col: str, offset: int = 0
    ) -> DataFrame:
        """Add the value's vocabulary index, starting at ``offset``. Null and unseen values map to null."""
        if self.values is not None:
            index_lookup = {
                category: index
                for index, category in enumerate(self.values, start=offset)
            }
            return df.withColumn(output_col, lookup_value(index_lookup, value, "int"))
        index_lookup = self.table.select(
            col("category").alias("_category"),
            (col("index") + offset).alias(output_col),
        )
        return skew_safe_join(
            df.withColumn("_category", value), index_lookup, "_category"
        ).drop("_category")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per vocabulary value, with ``category`` and ``index`` columns."""
        if self.values is None:
            return self.table
        return create_small_dataframe(
            spark, zip(self.values, range(self.size), strict=True), VOCABULARY_SCHEMA
        )


def fit_modes(counts: ValueCounts) -> dict[Hashable, str]:
    """Return the mode of each string series that has a non-null value, breaking ties by the smallest value."""
    return {
        key: row["mode"]
        for key, (row,) in counts.collect(_sizes_and_modes(counts)).items()
    }


def fit_vocabularies(
    counts: ValueCounts, max_inline: int = MAX_INLINE_VALUES
) -> dict[Hashable, Vocabulary]:
    """Fit a vocabulary for each string series that has a non-null value.

    Only vocabularies with at most ``max_inline`` values are collected to the driver.
    """
    summaries = {
        key: row for key, (row,) in counts.collect(_sizes_and_modes(counts)).items()
    }
    small_vocab_counts = counts.only(
        key for key, summary in summaries.items() if summary["size"] <= max_inline
    )
    large_vocab_counts = counts.only(
        summaries.keys() - small_vocab_counts.series.keys()
    )
    inline_rows = small_vocab_counts.collect(_count_by_category(small_vocab_counts))
    indexed_df = (
        with_position(_count_by_category(large_vocab_counts), ["series"], ["text"])
        if large_vocab_counts.series
        else None
    )

    vocabularies = {}
    for key, summary in summaries.items():
        if key in inline_rows:
            storage_kwargs = {"values": sorted(row["text"] for row in inline_rows[key])}
        else:
            entries_df = indexed_df.filter(col("series") == counts.series[key])
            storage_kwargs = {
                "table": materialize(
                    entries_df.selectExpr("text AS category", "int(position) AS index")
                )
            }
        vocabularies[key] = Vocabulary(
            summary["size"], summary["mode"], **storage_kwargs
        )
    return vocabularies


def with_one_hot_slots(
    df: DataFrame,
    vocabularies: dict[str, Vocabulary],
    first_slot: int = 0,
    fill_missing: bool = False,
) -> DataFrame:
    """One-hot encode in sparse form by adding ``<category>_slot``, the vector index of the active indicator.

    Vocabularies occupy consecutive slots starting at ``first_slot``. Unseen values get a null slot, as do nulls
    unless ``fill_missing`` imputes them with the mode.
    """
    for name, vocabulary in vocabularies.items():
        value = coalesce(
            col(name).cast("string"), lit(vocabulary.mode if fill_missing else None)
        )
        df = vocabulary.with_index(df, value, f"{name}_slot", first_slot)
        first_slot += vocabulary.size
    return df


def _count_by_category(counts: ValueCounts) -> DataFrame:
    return (
        counts.table.filter(col("text").isNotNull())
        .groupBy("series", "text")
        .agg(F.sum("rows").alias("rows"))
    )


def _sizes_and_modes(counts: ValueCounts) -> DataFrame:
    mode = F.min(struct(-col("rows"), "text"))["text"]
    return (
        _count_by_category(counts)
        .groupBy("series")
        .agg(count("*").alias("size"), mode.alias("mode"))
    )
