"""Temperature sampling to rebalance the sources of a corpus within a token budget.

A source's weight is its share of the tokens raised to an exponent and normalised. Exponent 1 preserves the original
distribution, and exponent 0 weights all sources equally.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from scoreloom.llm.spread import skew_join
from scoreloom.llm.texts import ID, WHITESPACE_DELIMITED_WORD, TEXT, select_id_and_text
from scoreloom.runtime import SEED, materialize
from scoreloom.schema import quote_identifier

BLOCK_TOKENS = 16_384
BISECTION_ITERATIONS = 50
# Running totals are computed within each of a permutation's 2 ** STRETCH_BITS hash ranges, then offset by prior ranges.
STRETCH_BITS = 16


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the sampling exponent.

    ``entropy`` selects the largest exponent whose weights reach this fraction of the maximum entropy.
    ``max_epochs`` limits how often any source is repeated and takes precedence if the two conflict; on its own,
    it yields the most uniform mixture within the limit. ``budget_tokens`` defaults to the size of the corpus.
    """

    entropy: float | None = None
    max_epochs: float | None = None
    budget_tokens: int | None = None

    def __post_init__(self) -> None:
        if self.entropy is None and self.max_epochs is None:
            raise ValueError("Give a target entropy, a repetition limit or both")
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError(
                f"The target entropy is a share from 0 to 1, not {self.entropy}"
            )
        if self.budget_tokens is not None and self.budget_tokens < 0:
            raise ValueError(f"The budget cannot be negative: {self.budget_tokens}")


@dataclass(frozen=True)
class Mixture:
    """The solved exponent, source weights and sampled documents of a mixture.

    ``sources`` has one row per ``source`` with its ``source_tokens``, ``weight`` and token ``quota``. ``draws`` has
    one row for each time a document is sampled: ``doc_id``, ``source``, ``n_tokens``, ``weight``, ``epoch``
    (zero-based), ``block`` and ``position``. Position runs from 0 to 1 within each source, so reading ``draws`` in
    ascending position order maintains the source proportions throughout.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget,
    *,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = SEED,
    id_col: str = ID,
    source_col: str = "source",
    text_col: str = TEXT,
    tokens_col: str | None = None,
) -> Mixture:
    """Solve for the source weights, and sample documents until every source reaches its token quota.

    Each source's documents are hashed into blocks of about ``block_tokens`` tokens, and the blocks are reshuffled
    every epoch. Within a source, no document repeats until all have been sampled, and the quota is exceeded by less
    than one document. The sample depends only on the seed and the input rows, not on their partitioning.

    Token counts come from ``tokens_col``, or default to the number of whitespace-delimited words. Null is a valid
    source. Documents with null or empty text, or without a positive token count, are never sampled. Duplicate rows
    count as separate documents, ties are broken by id, and empty input produces an empty mixture with exponent 1.
    """
    n_tokens = (
        col(quote_identifier(tokens_col))
        if tokens_col
        else regexp_count(quote_identifier(text_col), lit(WHITESPACE_DELIMITED_WORD))
    )
    # Wrap the source in a struct for a null-safe join key: unlike nulls, structs containing null compare equal.
    source_key = struct(
        col(quote_identifier(source_col)).cast("string").alias("source")
    ).alias("origin")
    sizes = select_id_and_text(
        docs,
        id_col,
        tokens_col or text_col,
        source_key,
        n_tokens.cast("long").alias("n_tokens"),
    )
    sizes = materialize(sizes.drop(TEXT)).filter(col("n_tokens") > 0)
    totals = sizes.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))

    # Safe to collect: n tokens allow only about sqrt(2n) distinct totals, regardless of the number of sources.
    tokens, counts = (
        np.array(sorted(totals.groupBy("source_tokens").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    budget = (
        int(tokens @ counts) if target.budget_tokens is None else target.budget_tokens
    )
    exponent = solve_exponent(tokens, counts, budget, target)

    weight = F.pow("source_tokens", exponent) / float(counts @ tokens**exponent or 1)
    sources = materialize(
        totals.withColumns(
            {"weight": weight, "quota": F.round(weight * budget).cast("long")}
        )
    )
    samples = _sample_documents(
        skew_join(sizes, sources, "origin", ID), block_tokens, seed
    )
    return Mixture(
        exponent,
        sources.select("origin.source", "source_tokens", "weight", "quota"),
        samples,
    )


def solve_exponent(
    tokens: np.ndarray, counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Find the exponent that satisfies ``target``, given ``counts[i]`` sources with ``tokens[i]`` tokens each.

    Entropy and the smallest source's epoch count both decrease as the exponent increases, so each constraint is solved
    by bisection.
    """
    if not len(tokens):
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (counts @ tokens**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -counts @ (weights * np.log(weights)) >= target.entropy * math.log(
            counts.sum()
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / tokens).max() <= target.max_epochs

    exponent = (
        0.0
        if target.entropy is None
        else _bisect(meets_entropy_target, safe=0.0, wanted=1.0)
    )
    if target.max_epochs is None:
        return exponent
    if budget > target.max_epochs * (tokens @ counts):
        raise ValueError(
            f"No mix of {budget} tokens stays within {target.max_epochs} epochs"
        )
    return _bisect(is_within_epoch_limit, safe=1.0, wanted=exponent)


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies ``predicate``, which must be true at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(BISECTION_ITERATIONS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _sample_documents(docs: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    epochs = ceil(col("quota") / col("source_tokens"))
    blocks = ceil(col("source_tokens") / block_tokens)
    candidates = (
        docs.filter(col("quota") > 0)
        .withColumn("block", pmod(xxhash64(lit(seed), ID), blocks))
        .withColumn("epoch", explode(sequence(lit(0), epochs.cast("int") - 1)))
        .withColumn("block_order", xxhash64(lit(seed), "origin", "epoch", "block"))
        .withColumn("stretch", shiftright("block_order", 64 - STRETCH_BITS))
    )
    range_cols = ["origin", "epoch", "stretch"]
    range_offset = _preceding_token_count(
        Window.partitionBy("origin", "epoch").orderBy("stretch")
    )
    offsets = (
        candidates.groupBy(range_cols)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(*range_cols, range_offset.alias("offset"))
    )
    window = Window.partitionBy(range_cols).orderBy(
        "block_order", xxhash64("block_order", ID), ID, "n_tokens"
    )
    consumed = (
        col("epoch") * col("source_tokens")
        + col("offset")
        + _preceding_token_count(window)
    )
    samples = (
        candidates.join(offsets, range_cols)
        .withColumn("spent", consumed)
        .filter(col("spent") < col("quota"))
    )
    position = (col("spent") / col("quota")).alias("position")
    return samples.select(
        ID, "origin.source", "n_tokens", "weight", "epoch", "block", position
    )


def _preceding_token_count(window: WindowSpec) -> Column:
    return coalesce(
        F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
