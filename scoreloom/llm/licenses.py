"""License scanning by diagonal voting, implemented with DataFrame operations only.

Each word n-gram shared by a document and a template votes for the diagonal ``document position - template position``.
An exact copy puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are merged into candidate spans, which are then verified by edit distance.
"""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    from_json,
    get,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode_outer,
    rpad,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from scoreloom.llm.license_templates import TEMPLATES, LicenseTemplate
from scoreloom.llm.texts import (
    ALPHANUMERIC_WORD,
    ID,
    TEXT,
    alphanumeric_words,
    select_id_and_text,
)
from scoreloom.runtime import materialize

NGRAM_SIZE = 3
# Caps the size of the broadcast n-gram table. Large enough for the full texts of all common licenses.
MAX_TEMPLATE_WORDS = 2_000_000

# For edit distance, each distinct template word maps to a code point starting here; all other words map to a space.
_FIRST_SYMBOL, _OTHER_WORD = 0x10000, " "
_TEMPLATE_TYPE = "array<struct<template: int, label: string, words: array<string>, symbols: string, max_edits: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    ngram_size: int = NGRAM_SIZE,
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return one row per document with ``n_words``, ``matches``, sorted distinct ``labels`` and the best ``score``.

    Each match has ``start`` and exclusive ``end`` word offsets, a ``template`` index, a ``label`` and a ``score`` of
    ``1 - word edits / template words``. A word not covered by any shared n-gram counts as an edit. All occurrences are
    reported, including overlapping ones, sorted by start. ASCII case and punctuation are ignored.

    Null and empty texts have no words, no matches and a score of 0. Duplicate rows produce one output row, and empty
    input produces none.
    """
    template_df = _build_template_table(docs.sparkSession, templates, ngram_size)
    ngrams = materialize(
        _find_matching_ngrams(
            select_id_and_text(docs, id_col, text_col), template_df, ngram_size
        )
    )
    votes = ngrams.filter(col("gram") == col("template_gram"))
    spans = _verify_candidates(
        _merge_diagonals(votes).join(broadcast(template_df), "template"), ngram_size
    )

    match = struct("start", "end", "template", "label", "score").alias("match")
    rows = ngrams.select(ID, "n_words").unionByName(
        spans.select(ID, match), allowMissingColumns=True
    )
    report = rows.groupBy(ID).agg(
        F.max("n_words").alias("n_words"),
        array_sort(collect_list("match")).alias("matches"),
    )
    return report.withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    rows = []
    for index, (label, text, min_score) in enumerate(templates):
        words = re.findall(ALPHANUMERIC_WORD, text.encode().lower().decode())
        if not 1 <= ngram_size <= len(words) or not 0 < min_score <= 1:
            raise ValueError(
                f"A template needs at least {ngram_size} words and a score above 0 and up to 1: {text!r}"
            )
        symbol_map = {
            word: chr(_FIRST_SYMBOL + rank)
            for rank, word in enumerate(dict.fromkeys(words))
        }
        symbols = "".join(map(symbol_map.get, words))
        max_edits = math.floor(round((1 - min_score) * len(words), 9))
        rows.append(
            {
                "template": index,
                "label": label,
                "words": words,
                "symbols": symbols,
                "max_edits": max_edits,
            }
        )
    if sum(len(row["words"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), _TEMPLATE_TYPE))
    )


def _explode_ngrams(
    df: DataFrame, ngram_size: int, *keep_cols: Column | str
) -> tuple[DataFrame, list[str]]:
    """Explode ``words`` into one n-gram per ``position``, and return the DataFrame and its word column names.

    A text with no words still produces one row. Trailing n-grams are incomplete, so they never match.
    """
    word_cols = [f"word_{offset}" for offset in range(ngram_size)]
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    ngrams = df.select(
        *keep_cols, posexplode_outer(arrays_zip(*shifted)).alias("position", "gram")
    )
    return (
        ngrams.select("*", "gram.*")
        .drop("gram")
        .withColumn("gram_hash", xxhash64(*word_cols)),
        word_cols,
    )


def _find_matching_ngrams(
    corpus: DataFrame, template_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Find the n-grams whose hash occurs in a template, in a single pass over the texts.

    Each document's first n-gram is also retained to carry its word count.
    """
    template_ngrams, word_cols = _explode_ngrams(
        template_df, ngram_size, "template", "max_edits"
    )
    template_ngrams = template_ngrams.dropna(subset=word_cols).select(
        "gram_hash",
        "template",
        "max_edits",
        col("position").alias("template_position"),
        concat_ws(" ", *word_cols).alias("template_gram"),
    )
    texts = corpus.select(ID, alphanumeric_words(col(TEXT)).alias("words"))
    ngrams, _ = _explode_ngrams(
        texts.withColumn("n_words", size("words").cast("long")),
        ngram_size,
        ID,
        "n_words",
    )
    joined = ngrams.join(broadcast(template_ngrams), "gram_hash", "left")
    filtered = joined.filter(
        col("template").isNotNull() | (coalesce("position", lit(0)) == 0)
    )
    return filtered.withColumn("gram", concat_ws(" ", *word_cols)).drop(
        "gram_hash", *word_cols
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into candidate spans, each with its sorted ``votes``.

    Two diagonals are merged if they are at most ``max_edits`` apart and their votes appear in the same order in the
    document and the template. Separate copies of the same passage never satisfy the ordering condition.
    """
    vote = struct("position", "template_position")
    diagonal = (col("position") - col("template_position")).alias("diagonal")
    diagonals = votes.groupBy(ID, "template", "max_edits", diagonal).agg(
        collect_set(vote).alias("votes")
    )

    window = Window.partitionBy(ID, "template").orderBy("diagonal")
    first_vote = array_min("votes")

    def lag_diff(value: Column) -> Column:
        return value.cast("long") - lag(value).over(window)

    is_near = lag_diff(col("diagonal")) <= col("max_edits")
    continues_span = is_near & (
        lag_diff(first_vote["position"]) * lag_diff(first_vote["template_position"]) > 0
    )
    return (
        diagonals.withColumn("opens", ~coalesce(continues_span, lit(False)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(ID, "template", "span")
        .agg(array_sort(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_candidates(candidates: DataFrame, ngram_size: int) -> DataFrame:
    """Encode each span with its template's symbols, and keep it if it is within the allowed edit distance."""

    def encode_vote(vote: Column, index: Column) -> Column:
        num_words = coalesce(
            get("votes", index + 1)["position"] - vote["position"], lit(ngram_size)
        )
        return rpad(
            substring("symbols", vote["template_position"] + 1, ngram_size),
            num_words,
            _OTHER_WORD,
        )

    spans = candidates.withColumns(
        {
            "start": array_min("votes.position"),
            "end": array_max("votes.position") + ngram_size,
            "edits": levenshtein(
                array_join(transform("votes", encode_vote), ""), col("symbols")
            ),
        }
    )
    is_long_enough = col("end") - col("start") >= size("words") - col("max_edits")
    verified = spans.filter(is_long_enough & (col("edits") <= col("max_edits")))
    return verified.withColumn("score", 1 - col("edits") / size("words"))
