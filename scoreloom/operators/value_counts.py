"""Value counts for many columns, computed in a single scan.

Medians, quantile bins, moments, modes, vocabularies and weights of evidence are all derived from these counts, so
fitting any number of them reads the input once. Partial aggregation reduces even a heavily skewed value to one row
per task.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, sequence, stack, when

from scoreloom.functions.lookups import constant_array
from scoreloom.functions.numbers import finite_or_null
from scoreloom.runtime import materialize
from scoreloom.schema import quote_identifier

Columns = Iterable[str] | Mapping[Hashable, Column]


@dataclass(frozen=True)
class ValueCounts:
    """Value counts for several series, where a series is a column or a subset of one.

    ``table`` has the columns ``series``, ``number``, ``text``, ``rows`` and ``bad`` (the count of rows with label 1).
    Missing values are counted under a null number and text. ``series`` maps each key to its series ID in that table.
    """

    table: DataFrame
    series: Mapping[Hashable, int]

    def only(self, keys: Iterable[Hashable]) -> "ValueCounts":
        """Filter the counts to the given series keys."""
        selected_series = {key: self.series[key] for key in keys}
        return ValueCounts(
            self.table.filter(
                self.constant(dict.fromkeys(selected_series, True), "boolean")
            ),
            selected_series,
        )

    def union(self, other: "ValueCounts") -> "ValueCounts":
        """Append the series of ``other``. The two sets of keys must be disjoint."""
        offset = max(self.series.values(), default=-1) + 1
        table = self.table.unionByName(
            other.table.withColumn("series", col("series") + offset)
        )
        return ValueCounts(
            table,
            {
                **self.series,
                **{key: series_id + offset for key, series_id in other.series.items()},
            },
        )

    def counted(self, reused: bool = True) -> "ValueCounts":
        """Aggregate to one row per distinct value, materializing the result unless ``reused`` is false."""
        grouped = self.table.groupBy(*self.table.drop("rows", "bad").columns)
        counts_df = grouped.agg(F.sum("rows").alias("rows"), F.sum("bad").alias("bad"))
        return ValueCounts(materialize(counts_df) if reused else counts_df, self.series)

    def constant(self, values: Mapping[Hashable, object], data_type: str) -> Column:
        """Return a column that looks up each row's series in ``values``, with null for absent keys."""
        values_by_id = [None] * (max(self.series.values(), default=-1) + 1)
        for key, value in values.items():
            values_by_id[self.series[key]] = value
        return get(constant_array(values_by_id, data_type), col("series"))

    def name(self) -> Column:
        """Return each row's series key as a string column."""
        return self.constant({key: str(key) for key in self.series}, "string")

    def collect(self, summary_df: DataFrame) -> dict[Hashable, list[Row]]:
        """Collect summary rows grouped by series key, in key order. The row count per series must be bounded."""
        rows_by_id: dict[int, list[Row]] = {}
        for row in summary_df.collect() if self.series else ():
            rows_by_id.setdefault(row["series"], []).append(row)
        return {
            key: rows_by_id[series_id]
            for key, series_id in self.series.items()
            if series_id in rows_by_id
        }

    def without_each_fold(self, num_folds: int) -> "ValueCounts":
        """Return cross-validation counts keyed by ``(left_out_fold, key)``; fold ``num_folds`` excludes no rows."""
        stride = max(self.series.values()) + 1
        exploded_df = self.table.withColumn(
            "left_out", explode(sequence(lit(0), lit(num_folds)))
        )
        table = exploded_df.filter(col("left_out") != col("fold")).withColumn(
            "series", col("left_out") * stride + col("series")
        )
        series = {
            (fold, key): fold * stride + series_id
            for fold in range(num_folds + 1)
            for key, series_id in self.series.items()
        }
        return ValueCounts(table.drop("left_out", "fold"), series)


def unpivot_values(
    df: DataFrame,
    numbers: Columns = (),
    texts: Columns = (),
    label: str | None = None,
    fold: str | None = None,
    weight: str | None = None,
) -> ValueCounts:
    """Lazily unpivot the given columns to one row per cell, each counting as ``weight`` input rows."""
    numbers, texts = _as_mapping(numbers), _as_mapping(texts)
    null_number = lit(None).cast("double")
    null_text = lit(None).cast("string")
    cells = [(finite_or_null(value), null_text) for value in numbers.values()]
    cells += [(null_number, value.cast("string")) for value in texts.values()]
    stack_args = [
        expr for series_id, cell in enumerate(cells) for expr in (lit(series_id), *cell)
    ]
    row_weight = col(weight) if weight else lit(1)
    table = df.select(
        *([col(fold).alias("fold")] if fold else []),
        stack(lit(len(cells)), *stack_args).alias("series", "number", "text"),
        row_weight.alias("rows"),
        (when(col(label) == 1, row_weight).otherwise(0) if label else lit(0)).alias(
            "bad"
        ),
    )
    return ValueCounts(
        table, {key: series_id for series_id, key in enumerate([*numbers, *texts])}
    )


def count_values(
    df: DataFrame,
    numbers: Columns = (),
    texts: Columns = (),
    label: str | None = None,
    fold: str | None = None,
    reused: bool = True,
) -> ValueCounts:
    """Compute value counts for numeric and string columns, given by name or as keyed expressions.

    The counts are materialized unless ``reused`` is false. If ``fold`` is given, each fold is counted separately.
    """
    return unpivot_values(df, numbers, texts, label, fold).counted(reused)


def count_correlated_values(
    df: DataFrame,
    numbers: Iterable[Sequence[str]] = (),
    texts: Iterable[Sequence[str]] = (),
) -> ValueCounts:
    """Compute value counts like ``count_values``, for groups of correlated columns in a materialized DataFrame.

    Each group is pre-aggregated by its value combinations, so a row costs one lookup per group instead of per column.
    """

    def count_combinations(columns: Sequence[str]) -> DataFrame:
        return df.groupBy(*map(quote_identifier, columns)).agg(
            count("*").alias("_rows")
        )

    group_counts = [
        unpivot_values(count_combinations(group), numbers=group, weight="_rows")
        for group in numbers
    ]
    group_counts += [
        unpivot_values(count_combinations(group), texts=group, weight="_rows")
        for group in texts
    ]
    return reduce(ValueCounts.union, group_counts).counted()


def _as_mapping(columns: Columns) -> Mapping[Hashable, Column]:
    return (
        columns
        if isinstance(columns, Mapping)
        else {name: col(quote_identifier(name)) for name in columns}
    )
