"""Credit scoring on Spark: from raw payment transactions to risk labels, models, scores and loan offers."""

__version__ = "0.1.0"
