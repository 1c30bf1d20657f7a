"""Column expressions that inline small fitted state (bin edges, weights, vocabularies) to avoid a join."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

from scoreloom.schema import quote_identifier


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. It is sent to the JVM as one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_value(
    mapping: Mapping[str, object], key: Column, result_type: str
) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no exact match."""
    return from_json(lit(json.dumps(mapping)), f"map<string, {result_type}>")[key]


def step_function(
    column: str, edges: Sequence[float], bin_values: Sequence[float]
) -> Column:
    """Return ``bin_values[i]`` where ``edges[i - 1] < value <= edges[i]``, using binary search. Nulls propagate.

    There is one more bin than there are edges, since the first and last bins are unbounded.
    """
    value_sql = quote_identifier(column)

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return f"double('{bin_values[low]}')"
        mid = (low + high) // 2
        return f"if({value_sql} <= double('{edges[mid]}'), {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return expr(f"if({value_sql} is null, null, {build_search_sql(0, len(edges))})")


def count_below(array_column: str, value_column: str, max_length: int) -> Column:
    """Count the array elements less than a value, for arrays of at most ``max_length`` elements.

    The comparisons are unrolled because a higher-order function would disable whole-stage code generation.
    """
    array_sql = quote_identifier(array_column)
    value_sql = quote_identifier(value_column)
    return expr(
        _pairwise_sum_sql(
            [
                f"if(get({array_sql}, {index}) < {value_sql}, 1, 0)"
                for index in range(max_length)
            ]
            or ["0"]
        )
    )


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms pairwise, to keep the expression tree shallow."""
    mid = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:mid])} + {_pairwise_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
