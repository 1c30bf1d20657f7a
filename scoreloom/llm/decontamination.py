"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from scoreloom.llm.positional_index import PositionalIndex
from scoreloom.llm.spread import skew_join
from scoreloom.llm.texts import ID, TEXT, alphanumeric_words, evaluate_once
from scoreloom.runtime import materialize
from scoreloom.schema import quote_identifier

WINDOW_WORDS = 10


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    item_col: str = "item_id",
    text_col: str = TEXT,
) -> DataFrame:
    """Return one row per indexed document with its benchmark matches.

    Searches for every n-gram of ``window`` words in each item; shorter items are matched in full. ``slop`` is the
    number of extra words allowed within a match. The result has ``doc_id``, ``n_words``, the sorted match ``spans``,
    ``n_hit`` (the number of words they cover), the sorted matching ``items``, and ``contaminated``.

    Documents and items with null or empty text never match. An item with a null id contributes spans but is omitted
    from ``items``. Duplicate rows in either table count once. If the benchmark is empty, no document is contaminated.
    """
    ngrams = materialize(item_windows(benchmark, window, item_col, text_col))
    matches = skew_join(materialize(index.search(ngrams, slop)), ngrams, "words", ID)
    matches_by_doc = matches.groupBy(ID).agg(
        array_sort(collect_set(struct("start", "end"))).alias("spans"),
        array_sort(collect_set("item")).alias("items"),
    )
    report = index.document_lengths().join(matches_by_doc, ID, "left")
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "items")}
    )
    return report.withColumn(
        "n_hit", _count_covered_positions(col("spans"))
    ).withColumn("contaminated", size("spans") > 0)


def item_windows(
    benchmark: DataFrame, window: int, item_col: str = "item_id", text_col: str = TEXT
) -> DataFrame:
    """Explode each ``item`` into distinct n-grams (``words``) of length ``window``. Shorter items are kept whole."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    ngrams = explode(
        evaluate_once(alphanumeric_words(col(quote_identifier(text_col))), build_ngrams)
    ).alias("words")
    return (
        benchmark.select(col(quote_identifier(item_col)).alias("item"), ngrams)
        .filter(size("words") > 0)
        .distinct()
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    return aggregate(
        spans, struct(lit(0).alias("total"), lit(0).alias("reach")), merge_span
    )["total"].cast("long")
