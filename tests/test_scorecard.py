"""Tests that inline scorecard expressions and the join fallback for large scorecards give the same results."""

from math import inf, nan

import pytest

from scoreloom.operators import scorecard
from scoreloom.operators.columns import select_features
from scoreloom.queries import scoring, scoring_sql
from scoreloom.runtime import create_small_dataframe
from tests import made_up
from tests.compare import assert_same_rows, run_sql_to_arrow, collect_sorted_tuples


@pytest.mark.parametrize("max_inline", [scorecard.MAX_INLINE_TERMS, 0])
def test_range_bounds_and_overlaps(spark, monkeypatch, max_inline):
    monkeypatch.setattr(scorecard, "MAX_INLINE_TERMS", max_inline)
    valid_ranges = [
        (None, 0.0, 0.1),
        (0.0, 5.0, 0.25),
        (2.0, 5.0, 0.5),
        (7.0, inf, 0.3),
    ]
    invalid_ranges = [
        (6.0, 1.0, 9.0),
        (3.0, 3.0, 9.0),
        (nan, None, 9.0),
        (None, nan, 9.0),
        (None, None, inf),
    ]
    terms = [
        {"feature": "amount", "above": low, "up_to": high, "log_odds": log_odds}
        for low, high, log_odds in valid_ranges + invalid_ranges
    ]
    model = scorecard.Scorecard.from_terms(
        made_up.create_input_df(spark, "scorecard_terms", terms)
    )

    amounts_df = create_small_dataframe(
        spark,
        enumerate([-0.0, 0.0, 2.0, 3.0, 5.0, 7.0, 1e300, None]),
        "id int, amount double",
    )
    reasons_df = model.reasons(select_features(amounts_df, "id"), "id")
    assert collect_sorted_tuples(reasons_df.select("id", "log_odds")) == [
        (0, 0.1),
        (1, 0.1),
        (2, 0.25),
        (3, 0.75),
        (4, 0.75),
        (6, 0.3),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "made_up_dir"])
def test_join_based_scoring_matches_reference_sql(spark, monkeypatch, request, folder):
    monkeypatch.setattr(scorecard, "MAX_INLINE_TERMS", 0)
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        scoring.scorecard_requests(spark, data_dir),
        run_sql_to_arrow(scoring_sql.SCORECARD_RESULTS, data_dir),
    )


def test_unmatched_terms_do_not_change_results_with_extreme_log_odds(spark):
    ranges = [
        (0.0, 2.0, 1e20),
        (1.0, 9.0, 0.1),
        (1.0, 3.0, -1e20),
        *[(4.0, 5.0, 1e308)] * 2,
        (9.0, 99.0, 5e-324),
    ]
    terms = [
        {"feature": "amount", "above": low, "up_to": high, "log_odds": log_odds}
        for low, high, log_odds in ranges
    ]
    terms += [
        {"feature": "channel_id", "category": "", "log_odds": log_odds}
        for log_odds in (1e20, 0.3, -1e20)
    ]
    unmatched_terms = [
        {"feature": "product_id", "category": f"unused {i}", "log_odds": 1.0}
        for i in range(501)
    ]
    rows = [(i, i + 0.5, "" if i % 2 else None) for i in range(10)]
    features_df = select_features(
        create_small_dataframe(spark, rows, "id int, amount double, channel_id string"),
        "id",
    )

    inline_model, join_model = (
        scorecard.Scorecard.from_terms(
            made_up.create_input_df(spark, "scorecard_terms", term_rows)
        )
        for term_rows in (terms, terms + unmatched_terms)
    )
    assert isinstance(inline_model.terms, list) and not isinstance(
        join_model.terms, list
    )
    assert collect_sorted_tuples(
        join_model.respond(features_df, "id")
    ) == collect_sorted_tuples(inline_model.respond(features_df, "id"))
    assert collect_sorted_tuples(
        join_model.reasons(features_df, "id")
    ) == collect_sorted_tuples(inline_model.reasons(features_df, "id"))
