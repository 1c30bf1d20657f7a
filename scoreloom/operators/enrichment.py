"""Fit transformations on all 17 transaction features without joining transactions to customers.

Customer statistics are identical across a customer's transactions, so they are counted once per customer and weighted
by row count. The transactions are shuffled only when the enriched rows themselves are requested.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from scoreloom.operators import features
from scoreloom.operators.features import AMOUNT_STDDEV
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.quantiles import (
    Quantiles,
    approximate_quantiles,
    exact_quantiles,
)
from scoreloom.operators.scaling import (
    ScalingParams,
    fit_weighted_z_scores,
    fit_z_scores,
)
from scoreloom.operators.value_counts import ValueCounts, unpivot_values
from scoreloom.runtime import materialize, run_concurrently
from scoreloom.schema import (
    CUSTOMER_ID,
    CUSTOMER_STATS,
    DATE_PARTS,
    MONETARY_COLUMNS,
    NUMERIC_FEATURES,
)

T = TypeVar("T")

TXN_ROWS = "txn_rows"
_TXN_NUMERIC_FEATURES = (*MONETARY_COLUMNS, *DATE_PARTS)
_BINNED_STDDEV = "binned_spread"


def customer_aggregates() -> list[Column]:
    """Return the per-customer aggregate expressions that ``Enrichment`` requires."""
    return [*features.amount_statistics(), count("*").alias(TXN_ROWS)]


@dataclass(frozen=True)
class Enrichment:
    """Clean transactions paired with a materialized table of their ``customer_aggregates``."""

    transactions: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Enrichment":
        """Build an ``Enrichment`` from clean transactions, materializing the per-customer aggregates."""
        return cls(
            transactions,
            materialize(features.per_customer(transactions, *customer_aggregates())),
        )

    def with_labels(self, labels: DataFrame) -> "Enrichment":
        """Join labels to both the transactions and the customers, defaulting missing labels to 0.

        The customers are materialized again, because their join would get very few tasks if it shared a plan with the
        transactions.
        """
        customers = materialize(features.label_customers(self.customers, labels))
        return Enrichment(features.attach_labels(self.transactions, labels), customers)

    def rows(self) -> DataFrame:
        """Return the transactions with all 17 features."""
        customer_stats = self.customers.select(CUSTOMER_ID, *CUSTOMER_STATS)
        return features.with_date_parts(
            skew_safe_join(self.transactions, customer_stats, CUSTOMER_ID)
        )

    def list_features(
        self, categorical_cols: Sequence[str] = (), label: str | None = None
    ) -> ValueCounts:
        """Lazily unpivot the numeric features and ``categorical_cols`` of all transactions."""
        txn_values = unpivot_values(
            features.with_date_parts(self.transactions),
            _TXN_NUMERIC_FEATURES,
            categorical_cols,
            label,
        )
        return txn_values.union(self._customer_values(label))

    def count_features(
        self, categorical_cols: Sequence[str] = (), label: str | None = None
    ) -> ValueCounts:
        """Count and materialize the values from ``list_features``, for fits that need multiple passes."""
        return self.list_features(categorical_cols, label).counted()

    def fit_z_scores(self) -> dict[str, ScalingParams]:
        """Fit scaling parameters for each numeric feature on its non-missing values across all transactions."""
        return self._fit_both(
            partial(
                fit_z_scores,
                features.with_date_parts(self.transactions),
                _TXN_NUMERIC_FEATURES,
            ),
            partial(
                fit_weighted_z_scores,
                unpivot_values(self.customers, CUSTOMER_STATS, weight=TXN_ROWS),
            ),
        )

    def estimate_quantiles(
        self, probabilities: Sequence[Fraction]
    ) -> dict[str, Quantiles]:
        """Estimate quantiles of the numeric features using sketches built in one pass over the transactions.

        Sketches do not support weights, so customer statistics use exact quantiles from the much smaller customer table.
        """
        txn_values = unpivot_values(
            features.with_date_parts(self.transactions), _TXN_NUMERIC_FEATURES
        )
        customer_values = unpivot_values(
            self.customers, _statistic_columns(), weight=TXN_ROWS
        )
        return self._fit_both(
            lambda: approximate_quantiles(txn_values, probabilities),
            lambda: exact_quantiles(customer_values, probabilities),
        )

    def _fit_both(
        self,
        fit_txn_features: Callable[[], dict],
        fit_customer_features: Callable[[], dict],
    ) -> dict:
        txn_results, customer_results = run_concurrently(
            self.transactions.sparkSession, [fit_txn_features, fit_customer_features]
        )
        return txn_results | customer_results

    def _customer_values(self, label: str | None) -> ValueCounts:
        """Unpivot the customer statistics, counting each transaction with a null customer ID as a missing value."""
        null_customer_count = self.transactions.filter(col(CUSTOMER_ID).isNull()).agg(
            count("*").alias(TXN_ROWS)
        )
        customer_stats = self.customers.unionByName(
            null_customer_count, allowMissingColumns=True
        )
        return unpivot_values(
            customer_stats, _statistic_columns(), label=label, weight=TXN_ROWS
        )


def binned_features(by_feature: Mapping[str, T]) -> dict[str, T]:
    """Select an ``Enrichment``'s numeric feature results for binning, using the rounded standard deviation."""
    source_keys = {
        name: _BINNED_STDDEV if name == AMOUNT_STDDEV else name
        for name in NUMERIC_FEATURES
    }
    return {
        name: by_feature[key] for name, key in source_keys.items() if key in by_feature
    }


def select_binned_series(values: ValueCounts) -> ValueCounts:
    """Select the ``binned_features`` series from the output of ``list_features`` or ``count_features``."""
    return ValueCounts(values.table, binned_features(values.series)).only(
        NUMERIC_FEATURES
    )


def _statistic_columns() -> dict[str, Column]:
    """Return the customer statistics, with the standard deviation both raw (for scaling) and rounded (for binning)."""
    return {name: col(name) for name in CUSTOMER_STATS} | {
        _BINNED_STDDEV: features.binning_value(AMOUNT_STDDEV)
    }
