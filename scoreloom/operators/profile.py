"""Exploratory data profiling. Non-finite numbers are treated as null, and strings are compared exactly."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    count,
    count_if,
    covar_pop,
    desc,
    every,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from scoreloom.functions.numbers import (
    DECIMAL,
    finite_or_null,
    parse_decimal,
    parse_digits,
    has_multiple_values,
)
from scoreloom.functions.scores import clip
from scoreloom.operators.columns import (
    nullify_non_finite,
    numeric_columns,
    text_columns,
)
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.outliers import Fences, fence_columns
from scoreloom.operators.ranking import with_position, with_weighted_position
from scoreloom.operators.scaling import weighted_moments
from scoreloom.operators.sieve import Sieve
from scoreloom.operators.value_counts import ValueCounts, count_values
from scoreloom.runtime import materialize, shuffle_partitions, create_small_dataframe
from scoreloom.schema import quote_identifier

PREVIEW_ROWS = 5
HISTOGRAM_BINS = 30
# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4%.
SKETCH_PRECISION = 16


def cast_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Cast the columns to double. String values are parsed only if they consist entirely of digits."""
    string_cols = text_columns(rows)
    return {
        name: parse_digits(F.col(name)) if name in string_cols else finite_or_null(name)
        for name in columns
    }


def infer_numeric_columns(rows: DataFrame) -> dict[str, Column]:
    """Return numeric columns, and string columns whose non-empty values are all decimals, cast to double."""
    string_cols = {
        name: nullif(F.col(quote_identifier(name)), lit(""))
        for name in text_columns(rows)
    }
    decimal_checks = [
        every(when(col.isNotNull(), col.rlike(DECIMAL))) for col in string_cols.values()
    ]
    is_decimal = dict(
        zip(
            string_cols,
            rows.agg(*decimal_checks).first() if string_cols else (),
            strict=True,
        )
    )
    numeric_cols = {
        name: finite_or_null(quote_identifier(name)) for name in numeric_columns(rows)
    }
    return numeric_cols | {
        name: parse_decimal(col)
        for name, col in string_cols.items()
        if is_decimal[name]
    }


def preview(rows: DataFrame, order: str, size: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order``, with a 1-based row number in ``place``.

    Only the ordering column is fully scanned. The resulting upper bound lets the second scan skip nearly all row groups.
    """
    (upper_bound,) = (
        rows.select(order).orderBy(order).limit(size).agg(F.max(order)).first()
    )
    preview_df = nullify_non_finite(
        rows.filter(F.col(order) <= upper_bound).orderBy(order).limit(size)
    )
    row_number = F.row_number().over(Window.orderBy(order)).alias("place")
    return preview_df.select(
        order, row_number, *map(quote_identifier, rows.drop(order).columns)
    )


def column_overview(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, kind, and null and non-null counts."""
    numeric_cols = numeric_columns(rows)
    agg_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            lit("numeric" if name in numeric_cols else "text").alias("kind"),
            count("*").alias("row_count"),
            count(quote_identifier(name)).alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    null_count = F.col("row_count") - F.col("non_null_count")
    overview = _aggregate_to_rows(nullify_non_finite(rows), agg_structs)
    return overview.withColumns(
        {
            "null_count": null_count,
            "null_share": try_divide(null_count, F.col("row_count")),
        }
    )


def describe(counts: ValueCounts, fences: Mapping[str, Fences]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric series."""
    value_count = F.col("size")
    quartiles = fence_columns(counts, fences, "q1", "median", "q3")
    moments = weighted_moments(
        counts, {key: series_fences.median for key, series_fences in fences.items()}
    )
    return _join_all_series(counts, moments).select(
        "column_name",
        coalesce(value_count, lit(0)).alias("value_count"),
        "mean",
        sqrt(try_divide(F.col("variance") * value_count, value_count - 1)).alias("std"),
        F.col("low").alias("min_value"),
        *(value.alias(name) for name, value in quartiles.items()),
        F.col("high").alias("max_value"),
    )


def describe_groups(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Like ``describe``, for any number of groups. ``counts`` holds the frequency (``rows``) per group and ``number``.

    Values are ranked in parallel across range partitions, so no single task gets a huge group or too many groups.
    """
    value = F.col("number")
    frequency = F.col("rows")
    group_size = F.col("group_size")

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(F.col("position"), F.col("position") + frequency - 1),
                value,
            )
        )

    def quantile(probability: float) -> Column:
        position = probability * (group_size - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        weight = position % 1
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    ranked_df = with_weighted_position(
        counts, group_cols, ["number"], "rows"
    ).withColumn("series", struct(*group_cols))
    summary = ranked_df.groupBy("series", "group_size").agg(
        (F.sum(value * frequency) / group_size).alias("mean"),
        F.min(value).alias("min_value"),
        *(
            quantile(probability).alias(name)
            for name, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items()
        ),
        F.max(value).alias("max_value"),
    )
    summary = materialize(summary.withColumn("key", to_json("series")))
    counts_with_mean = skew_safe_join(
        counts.withColumn("key", to_json(struct(*group_cols))),
        summary.select("key", "mean"),
        "key",
    )
    sum_of_squares = counts_with_mean.groupBy("key").agg(
        F.sum(frequency * (value - F.col("mean")) ** 2).alias("squares")
    )
    stddev = when(
        F.col("min_value") < F.col("max_value"),
        sqrt(F.col("squares") / (group_size - 1)),
    ).when(group_size > 1, 0.0)
    stat_cols = (
        group_size.alias("value_count"),
        "mean",
        stddev.alias("std"),
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )
    return summary.join(sum_of_squares, "key").select("series.*", *stat_cols)


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts and the number of duplicate groups.

    Row hashes are counted first, so only rows that share a hash are shuffled and compared in full.
    """
    columns = [quote_identifier(name) for name in rows.columns]
    hashed_df = nullify_non_finite(rows).withColumn("_hash", xxhash64(*columns))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
    candidates, _ = Sieve.of(duplicate_hashes, "_hash").split(hashed_df)
    duplicate_groups = (
        candidates.groupBy(columns)
        .agg(count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    duplicate_counts = duplicate_groups.agg(
        coalesce(F.sum(F.col("_copies") - 1), lit(0)).alias("rows"),
        count("*").alias("groups"),
    )
    return duplicate_counts.withColumn(
        "row_count", rows.agg(count("*")).scalar()
    ).select(
        "row_count",
        (F.col("row_count") - F.col("rows")).alias("distinct_rows"),
        F.col("rows").alias("duplicate_rows"),
        F.col("groups").alias("repeated_groups"),
    )


def histogram(counts: ValueCounts, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width, left-closed bins over each series' range, including empty bins.

    The last bin includes the maximum. A constant series uses a range of 0.5 on either side of its value.
    """
    values = counts.table.filter(F.col("number").isNotNull())
    min_max = counts.collect(
        values.groupBy("series").agg(F.min("number"), F.max("number"))
    )
    ranges = {
        key: [low, high] if low < high else [low - 0.5, high + 0.5]
        for key, ((_, low, high),) in min_max.items()
    }
    low, high = (get(counts.constant(ranges, "array<double>"), i) for i in (0, 1))

    bin_index = least(
        floor(try_divide(bins * (F.col("number") - low), high - low)), lit(bins - 1)
    ).cast("int")
    empty_bins = [(counts.series[key], i, 0) for key in ranges for i in range(bins)]
    bin_counts = (
        values.select("series", bin_index.alias("bin"), "rows")
        .union(
            create_small_dataframe(
                values.sparkSession, empty_bins, "series int, bin int, rows bigint"
            )
        )
        .groupBy("series", "bin")
        .agg(F.sum("rows").alias("value_count"))
    )
    return bin_counts.select(
        counts.name().alias("column_name"),
        "bin",
        (low + F.col("bin") * (high - low) / bins).alias("lower_edge"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("upper_edge"),
        "value_count",
    )


def frequencies(counts: ValueCounts) -> DataFrame:
    """Return value counts for each string series, with a 1-based rank (``place``) by descending count, then value."""
    values = counts.table.filter(F.col("text").isNotNull()).select(
        "series", "text", "rows"
    )
    return with_position(values, ["series"], [desc("rows"), "text"]).select(
        counts.name().alias("column_name"),
        F.col("text").alias("category"),
        F.col("rows").alias("value_count"),
        (F.col("position") + 1).cast("int").alias("place"),
    )


def cardinality(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact count of distinct non-null values."""
    float_cols = [
        name for name, data_type in rows.dtypes if data_type in ("double", "float")
    ]
    counts = count_values(
        rows,
        float_cols,
        [name for name in rows.columns if name not in float_cols],
        reused=False,
    )
    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    distinct_counts = counts.table.groupBy("series").agg(
        count_if(is_not_null).alias("distinct_count")
    )
    return (
        _join_all_series(counts, distinct_counts)
        .select("column_name", "distinct_count")
        .fillna(0)
    )


def approximate_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, shuffling only HLL sketches."""
    cleaned_df = nullify_non_finite(rows)
    # Hash the values first, because HLL sketches ignore empty strings and support only a few types.
    hashed_df = cleaned_df.select(
        *(
            when(F.col(name).isNotNull(), xxhash64(name)).alias(name)
            for name in rows.columns
        )
    )
    # Merge sketches in two stages, because a single task could not handle one sketch per input split.
    num_partitions = shuffle_partitions(rows.sparkSession)
    sketch_aggs = [
        struct(
            count(name).alias("filled"),
            hll_sketch_agg(name, SKETCH_PRECISION).alias("sketch"),
        ).alias(name)
        for name in rows.columns
    ]
    partial_sketches = hashed_df.groupBy(
        pmod(spark_partition_id(), lit(num_partitions)).alias("_merger")
    ).agg(*sketch_aggs)
    agg_structs = [
        struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(F.col(name)["filled"]), lit(0)).alias("non_null_count"),
            hll_sketch_estimate(hll_union_agg(F.col(name)["sketch"])).alias(
                "approx_distinct"
            ),
        )
        for name in rows.columns
    ]
    return _aggregate_to_rows(partial_sketches, agg_structs)


def correlations(rows: DataFrame, numbers: Mapping[str, Column]) -> DataFrame:
    """Return the long-form Pearson correlation matrix over pairwise-complete rows. Constant columns give null."""
    agg_structs = []
    for left_col, right_col in combinations_with_replacement(numbers, 2):
        both_non_null = F.col(left_col).isNotNull() & F.col(right_col).isNotNull()
        x = when(both_non_null, F.col(left_col))
        y = when(both_non_null, F.col(right_col))
        pearson = (
            lit(1.0)
            if left_col == right_col
            else try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )
        is_defined = (
            has_multiple_values(x)
            & has_multiple_values(y)
            & finite_or_null(pearson).isNotNull()
        )
        stat_cols = (
            count(x).alias("pair_count"),
            when(is_defined, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
        for a, b in dict.fromkeys([(left_col, right_col), (right_col, left_col)]):
            agg_structs.append(
                struct(lit(a).alias("column_a"), lit(b).alias("column_b"), *stat_cols)
            )
    return _aggregate_to_rows(
        rows.select(*(value.alias(name) for name, value in numbers.items())),
        agg_structs,
    )


def _aggregate_to_rows(rows: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass and explode them into one row each."""
    return rows.agg(array(*agg_structs).alias("cells")).select(inline("cells"))


def _join_all_series(counts: ValueCounts, summary: DataFrame) -> DataFrame:
    """Left join every series and its ``column_name`` to ``summary``, leaving null statistics for unmatched series."""
    series_names = create_small_dataframe(
        summary.sparkSession, counts.series.items(), "column_name string, series int"
    )
    return series_names.join(broadcast(summary), "series", "left")
