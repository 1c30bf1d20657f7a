"""Convert a probability of default to a credit score, a risk band and the six-field scoring response."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import bround, greatest, least, lit, log, rint, when

from scoreloom.functions.numbers import finite_or_null

# Minimum score of each band, ordered from lowest to highest risk.
RISK_BANDS = (
    (750, "Very Low Risk"),
    (650, "Low Risk"),
    (550, "Medium Risk"),
    (450, "High Risk"),
)
WORST_BAND = "Very High Risk"

LOWEST_SCORE, HIGHEST_SCORE = 300, 850
PROBABILITY_EPSILON = 1e-6
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class ScoreScale:
    """A log-odds scale: ``base_score`` at good-to-bad odds of ``base_odds``, with fixed points to double the odds."""

    base_odds: float
    base_score: float = 600
    points_to_double: float = 50

    @property
    def factor(self) -> float:
        """Points per unit of log odds."""
        return self.points_to_double / math.log(2)

    @property
    def offset(self) -> float:
        """The score at even odds."""
        return self.base_score - self.factor * math.log(self.base_odds)


# The default scale maps a 95% risk to 600, so any risk below about 37% gets the maximum score.
CODED_SCALE = ScoreScale(base_odds=1 / 19)
# The conventional scale maps a 5% risk to 600.
DOCUMENTED_SCALE = ScoreScale(base_odds=19)
SCALES = {"coded": CODED_SCALE, "documented": DOCUMENTED_SCALE}


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Callers must guard against null, which would return ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def is_probability(value: Column) -> Column:
    """Check whether the value is in [0, 1]. Returns false for NaN and null for null."""
    return value.between(0.0, 1.0)


def credit_score(probability: Column, scale: ScoreScale = CODED_SCALE) -> Column:
    """Compute an integer score from 300 to 850 with half-even rounding, or null for an invalid probability."""
    clipped_prob = clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    points = rint(scale.offset + scale.factor * log((1 - clipped_prob) / clipped_prob))
    return when(
        is_probability(probability),
        clip(points, LOWEST_SCORE, HIGHEST_SCORE).cast("int"),
    )


def risk_band(score: Column) -> Column:
    """Map a score to its risk band name."""
    band = when(score.isNull(), None)
    for min_score, name in RISK_BANDS:
        band = band.when(score >= min_score, name)
    return band.otherwise(WORST_BAND)


def is_high_risk(probability: Column, inclusive: bool = False) -> Column:
    """Apply the decision threshold. Exactly 0.5 is low risk in scoring and high risk in evaluation (``inclusive``)."""
    return (
        probability >= DECISION_THRESHOLD
        if inclusive
        else probability > DECISION_THRESHOLD
    )


def risk_fields(
    probability: Column, scale: ScoreScale = CODED_SCALE
) -> dict[str, Column]:
    """Derive the high-risk flag, credit score and risk band from an unrounded probability."""
    score = credit_score(probability, scale)
    return {
        "is_high_risk": is_high_risk(probability).cast("int"),
        "credit_score": score,
        "risk_band": risk_band(score),
    }


def response_fields(
    probability: Column,
    amount: Column,
    duration: Column,
    scale: ScoreScale = CODED_SCALE,
) -> dict[str, Column]:
    """Build the six response fields from raw model outputs. Rounding is half-even and loan offers are not clipped."""
    return {
        "risk_probability": bround(probability, 4),
        **risk_fields(probability, scale),
        "loan_amount": bround(amount, 2),
        "loan_duration": _round_to_long(duration),
    }


def response_error(probability: Column, amount: Column, duration: Column) -> Column:
    """Return an error code for invalid raw model outputs, or null if they are valid."""
    is_invalid_offer = (
        finite_or_null(amount).isNull() | _round_to_long(duration).isNull()
    )
    return when(
        is_probability(probability), when(is_invalid_offer, "bad_offer")
    ).otherwise("bad_probability")


def _round_to_long(value: Column) -> Column:
    return when((value >= -(2.0**63)) & (value < 2.0**63), rint(value).cast("bigint"))
