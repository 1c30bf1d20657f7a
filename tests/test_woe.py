"""Weight of evidence (WoE) and information value (IV) results match hand-calculated values."""

import math

import pytest
from pytest import approx

from scoreloom.operators import woe
from scoreloom.operators.value_counts import count_values
from scoreloom.runtime import create_small_dataframe
from tests.compare import column, collect_sorted_tuples

LN_3, LN_MILLION = math.log(3), math.log(1e6)


def fit(spark, values, labels, bins=2) -> woe.WoeEncoding:
    df = create_small_dataframe(spark, zip(values, labels, strict=True), "x int, y int")
    return woe.fit_woe(count_values(df, ["x"], label="y"), bins)["x"]


@pytest.mark.parametrize(
    ("values", "labels", "edges", "weights", "iv"),
    [
        pytest.param(
            range(1, 9),
            [0, 0, 0, 1, 0, 1, 1, 1],
            [1, 4.5, 8],
            [LN_3, -LN_3],
            LN_3,
            id="ordinary",
        ),
        pytest.param(
            range(1, 6),
            [0, 0, 0, 1, 1],
            [1, 3, 5],
            [LN_MILLION, -LN_MILLION],
            27.630993,
            id="pure bins",
        ),
        pytest.param([7] * 4, [0, 1, 0, 1], [7], [], 0, id="constant"),
        pytest.param(range(1, 5), [0] * 4, [1, 2.5, 4], [0, 0], 0, id="one class"),
    ],
)
def test_fit_woe_with_two_bins(spark, values, labels, edges, weights, iv):
    encoding = fit(spark, values, labels)
    assert (encoding.edges, encoding.weights, encoding.iv) == (
        edges,
        approx(weights),
        approx(iv),
    )


def test_empty_bins_are_retained_with_zero_woe(spark):
    assert fit(spark, [0, 8], [0, 1], bins=4).weights == approx(
        [LN_MILLION, 0, 0, -LN_MILLION]
    )


def test_bins_are_right_inclusive_and_out_of_range_values_have_zero_woe(spark):
    encoding = woe.WoeEncoding(
        edges=[1.0, 4.5, 8.0], fill=5.0, rows=8, weights=[2.0, -3.0], iv=0.5
    )
    df = create_small_dataframe(
        spark, enumerate([0.5, 1.0, 4.5, 4.75, 8.0, 9.0, None]), "id int, x double"
    )
    assert column(woe.with_numeric_woe(df, {"x": encoding}), "x_woe", "id") == [
        0,
        2,
        2,
        -3,
        -3,
        0,
        -3,
    ]


def test_iv_threshold_is_inclusive_and_iv_is_stored_in_column_metadata(spark):
    df = create_small_dataframe(
        spark, [(1.0, 1.0, 1.0)], "weak double, edge double, strong double"
    )
    iv_by_feature = {"weak": 0.019, "edge": 0.02, "strong": 0.4}
    encodings = {
        name: woe.WoeEncoding([0.0, 2.0], 1.0, 1, [0.1], iv)
        for name, iv in iv_by_feature.items()
    }
    assert list(woe.select_features_by_iv(encodings)) == ["edge", "strong"]
    encoded_schema = woe.with_numeric_woe(df, encodings).schema
    assert {
        name: encoded_schema[f"{name}_woe"].metadata[woe.IV_METADATA]
        for name in iv_by_feature
    } == iv_by_feature


def test_null_categories_count_toward_totals_only(spark):
    df = create_small_dataframe(
        spark, [("a", 0), ("a", 0), ("a", 1), (None, 1)], "x string, y int"
    )
    woe_df = woe.compute_category_woe(count_values(df, texts=["x"], label="y"))
    assert collect_sorted_tuples(
        woe_df.select("category", "good_pct", "bad_pct", "woe")
    ) == [("a", 1.0, 0.5, approx(math.log(2)))]
