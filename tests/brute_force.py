"""Naive single-machine reference implementations used to verify the library's results."""

import csv
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd

from scoreloom.schema import SOURCE_COLUMN_NAMES

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
_NUMBER_FIELDS = {
    "Amount": (_DECIMAL, float),
    "Value": (_DECIMAL, float),
    "FraudResult": (_INTEGER, int),
}


def roc_area(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels != 1])).mean()
            + 1
        )
        / 2
    )


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute R-squared as one minus the ratio of the mean squared error to the variance of the actual values."""
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit by Newton's method and return the unpenalized intercept followed by the L2-regularized coefficients."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = predict_probabilities(features, weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return logistic regression probabilities. ``weights`` holds the intercept followed by the coefficients."""
    return 1 / (1 + np.exp(-(weights[0] + features @ weights[1:])))


def parse_export_records(lines: pd.DataFrame) -> list[tuple]:
    """Parse raw CSV exports into tuples of file name, position, reject reason and the 14 transaction columns."""
    records = []
    for file_name, (header, *rows) in _split_exports(lines).items():
        for position, fields in enumerate(rows, start=1):
            cells = {
                column: text
                for column, text in zip(header, fields, strict=False)
                if text
            }
            parsers = {
                column: _NUMBER_FIELDS[column]
                for column in cells.keys() & _NUMBER_FIELDS.keys()
            }
            if len(fields) != len(header):
                reason, cells = "bad_shape", {}
            elif not all(
                re.fullmatch(pattern, cells[column])
                for column, (pattern, _) in parsers.items()
            ):
                reason, cells = "bad_number", {}
            else:
                reason, cells = None, cells | {
                    column: parse(cells[column])
                    for column, (_, parse) in parsers.items()
                }
            records.append(
                (
                    file_name,
                    position,
                    reason,
                    *map(cells.get, SOURCE_COLUMN_NAMES.values()),
                )
            )
    return records


def infer_export_column_types(lines: pd.DataFrame) -> list[tuple]:
    """Return the file name, position, name, non-empty count and narrowest type of each raw CSV export column."""
    columns = []
    for file_name, (header, *rows) in _split_exports(lines).items():
        for index, column in enumerate(header):
            cells = [
                fields[index]
                for fields in rows
                if len(fields) == len(header) and fields[index]
            ]
            patterns = {
                "empty": "",
                "integer": _INTEGER,
                "decimal": _DECIMAL,
                "text": "(?s).*",
            }
            dtype = next(
                dtype
                for dtype, regex in patterns.items()
                if all(re.fullmatch(regex, cell) for cell in cells)
            )
            columns.append((file_name, index + 1, column, len(cells), dtype))
    return columns


def summarize_export_columns(lines: pd.DataFrame) -> list[tuple]:
    """Summarize each numeric CSV export column: file name, position, name and eight statistics of its finite values."""
    files, summaries = _split_exports(lines), []
    for file_name, position, column, _, dtype in infer_export_column_types(lines):
        if dtype in ("integer", "decimal"):
            header, *rows = files[file_name]
            values = pd.Series(
                [
                    float(row[position - 1] or "nan")
                    for row in rows
                    if len(row) == len(header)
                ]
            )
            stats = values[np.isfinite(values)].describe()
            summaries.append(
                (
                    file_name,
                    position,
                    column,
                    *(None if np.isnan(stat) else stat for stat in stats),
                )
            )
    return summaries


def _split_exports(lines: pd.DataFrame) -> dict[str, list[list[str]]]:
    lines_by_file = lines.sort_values("line_id").groupby("file_name")["line_text"]
    cleaned = {
        name: [line.removeprefix("\ufeff").rstrip("\r") for line in texts]
        for name, texts in lines_by_file
    }
    return {
        name: [next(csv.reader([line])) for line in texts if line]
        for name, texts in cleaned.items()
    }
