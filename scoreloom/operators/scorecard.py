"""Additive scorecards, where each term that matches a row contributes to its log odds of default."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from scoreloom.functions.lookups import constant_array
from scoreloom.functions.scores import (
    CODED_SCALE,
    HIGHEST_SCORE,
    ScoreScale,
    risk_fields,
)
from scoreloom.operators.scorecard_terms import (
    SCORE_COMPONENTS,
    match_by_expression,
    match_by_join,
    filter_valid_terms,
)
from scoreloom.runtime import materialize
from scoreloom.schema import FEATURES

MAX_INLINE_TERMS = 500


@dataclass(frozen=True)
class Scorecard:
    """A snapshot of scorecard terms: a list for small scorecards, or a DataFrame applied by join for large ones."""

    terms: list[Row] | DataFrame
    scale: ScoreScale = CODED_SCALE

    @classmethod
    def from_terms(
        cls, terms: DataFrame, scale: ScoreScale = CODED_SCALE
    ) -> "Scorecard":
        """Build a scorecard from a table of terms. See ``scorecard_terms`` for the matching rules."""
        valid_df = filter_valid_terms(terms)
        collected_terms = valid_df.take(MAX_INLINE_TERMS + 1)
        return cls(
            (
                collected_terms
                if len(collected_terms) <= MAX_INLINE_TERMS
                else materialize(valid_df)
            ),
            scale,
        )

    def respond(self, rows: DataFrame, key: str) -> DataFrame:
        """Score rows containing the 17 features, returning the key, ``probability``, risk flag, score and band."""
        log_odds = sum(col(name) for name in SCORE_COMPONENTS)
        scored_df = self._log_odds(rows, key).select(
            key, (1 / (1 + exp(-log_odds))).alias("probability")
        )
        return scored_df.withColumns(risk_fields(col("probability"), self.scale))

    def reasons(self, rows: DataFrame, key: str, top_n: int = 3) -> DataFrame:
        """Return the ``top_n`` features that lowered each row's score most, with points lost. Ties break by name."""
        contributions = array(
            *(
                struct((-col(name)).alias("gain"), lit(name).alias("feature"))
                for name in FEATURES
            )
        )
        top_reasons_df = self._log_odds(rows, key).select(
            key, posexplode(F.slice(sort_array(contributions), 1, top_n))
        )
        return top_reasons_df.filter(col("col.gain") < 0).select(
            key,
            (col("pos") + 1).alias("place"),
            "col.feature",
            (-col("col.gain")).alias("log_odds"),
            (-col("col.gain") * self.scale.factor).alias("points_lost"),
        )

    def _log_odds(self, rows: DataFrame, key: str) -> DataFrame:
        match_terms = (
            match_by_join if isinstance(self.terms, DataFrame) else match_by_expression
        )
        return match_terms(rows, key, self.terms)


def with_score_percentile(scored_df: DataFrame) -> DataFrame:
    """Add the fraction of scored rows with a strictly lower ``credit_score``, using a histogram of the 551 scores."""
    histogram = dict(
        scored_df.dropna(subset="credit_score")
        .groupBy("credit_score")
        .count()
        .collect()
    )
    total = sum(histogram.values()) or 1
    percentiles = [
        sum(n for other_score, n in histogram.items() if other_score < score) / total
        for score in range(HIGHEST_SCORE + 1)
    ]
    return scored_df.withColumn(
        "share_below", get(constant_array(percentiles, "double"), col("credit_score"))
    )
