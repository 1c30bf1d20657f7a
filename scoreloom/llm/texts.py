"""Input schema and word tokenization rules shared by all operators."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    translate,
    when,
)

from scoreloom.operators.sieve import Sieve
from scoreloom.schema import quote_identifier

ID, TEXT = "doc_id", "text"

# Matches a run of anything but ASCII control characters, whitespace and punctuation. Expects lowercased text.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches a run of anything but ASCII whitespace, consistent with ``bytes.split``.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"

SLAB_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")


def select_id_and_text(
    rows: DataFrame, id_col: str = ID, text_col: str = TEXT, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Drops null ids and replaces null text with an empty string."""
    text = coalesce(col(quote_identifier(text_col)).cast("string"), lit(""))
    return rows.select(
        col(quote_identifier(id_col)).cast("long").alias(ID),
        text.alias(TEXT),
        *extra_cols
    ).dropna(subset=ID)


def apply_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replace the rows of each ``doc_id`` in ``copy_counts`` with that many ``copies`` (possibly zero) of one row.

    Rows with other ids pass through unchanged, without a shuffle. ``copy_counts`` is read twice, so materialize it.
    """
    keyed = docs.select(
        col(ID).cast("long").alias(ID), struct("*").alias("row")
    ).dropna(subset=ID)
    candidates, unchanged = Sieve.of(copy_counts, ID).split(keyed)
    is_first = row_number().over(Window.partitionBy(ID).orderBy(ID)) == 1
    copies = (
        when(col("copies").isNull(), 1)
        .when(is_first, col("copies").cast("int"))
        .otherwise(0)
    )
    with_counts = candidates.join(copy_counts, ID, "left").withColumn("copies", copies)
    replicated = with_counts.select("row", explode(array_repeat(lit(0), "copies")))
    return unchanged.select("row.*").union(replicated.select("row.*"))


def as_bytes(corpus: DataFrame) -> DataFrame:
    """Cast ``text`` to UTF-8 bytes so that Python tasks can skip decoding it."""
    return corpus.withColumn(TEXT, col(TEXT).cast("binary"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Uses the much faster ``lower`` for pure ASCII text, where the result is the same."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(lowercased)


def alphanumeric_words(text: Column) -> Column:
    """Split text into words, ignoring ASCII case and punctuation."""
    return regexp_extract_all(ascii_lower(text), lit(ALPHANUMERIC_WORD), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a loop over an array."""
    return transform(array(value), lambda x: func(x))[0]


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in chunks of about 1 MB, to bound memory on large texts."""
    start = 0
    while start < len(text):
        delimiter = _WHITE_SPACE.search(text, start + SLAB_BYTES)
        end = delimiter.end() if delimiter else len(text)
        yield text[start:end].split()
        start = end
