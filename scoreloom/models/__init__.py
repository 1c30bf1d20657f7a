"""Spark ML pipelines: preprocessing, estimators, hyperparameter tuning and prediction."""
