"""Tests for request validation and history lookup. Bodies are synthetic, and most are intentionally invalid."""

import logging

import pytest
from pyspark.sql.functions import raise_error

from scoreloom.models.predictors import AmountRulePredictors
from scoreloom.operators.requests import REASON, REQUEST, REQUEST_FIELDS, parse_requests
from scoreloom.plans import score
from scoreloom.plans.score import (
    REJECTS,
    publish_history,
    read_scoring_results,
    score_requests,
)
from tests import made_up
from tests.compare import column, collect_sorted_tuples

REQUIRED_FIELDS = (
    '"CustomerId": "c1", "Amount": 10, "TransactionStartTime": "2025-04-01T10:00:00Z"'
)


def build_request_body(*extra_fields: str) -> str:
    return "{" + ", ".join([REQUIRED_FIELDS, *extra_fields]) + "}"


def requests(spark, bodies):
    rows = [
        {REQUEST: request_id, "received_at": made_up.APRIL_START, "body_json": body}
        for request_id, body in enumerate(bodies)
    ]
    return made_up.create_input_df(spark, "score_requests", rows)


def test_rejection_reason_is_first_validation_error(spark):
    expected_reasons = {
        build_request_body(): None,
        build_request_body(
            '"Amount": "1.5e2"', '"Value": null', '"Extra": {"a": 1, "a": 2}'
        ): None,
        **dict.fromkeys(
            [
                None,
                "",
                "5",
                "null",
                f"[{build_request_body()}]",
                build_request_body()[:-1],
                build_request_body() * 2,
                build_request_body() + "}",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                build_request_body().replace('"', "'"),
                build_request_body('"Extra": NaN'),
                build_request_body() + ', "_seal": 1',
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                f"{build_request_body()}, {build_request_body()}",
                build_request_body() + ', {"_seal": 1}]',
                build_request_body() + "]",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                "{}",
                build_request_body().lower(),
                build_request_body('"CustomerId": 1.5', '"Amount": 0'),
            ],
            "no_customer",
        ),
        **{
            build_request_body(f'"Amount": {invalid}'): "bad_amount"
            for invalid in ("0", "-1", "null", "true", '" 5"', '"NaN"', "1e999")
        },
        **{
            build_request_body(f'"Value": {invalid}'): "bad_value"
            for invalid in ('""', '"many"', "[1]", "false", "-1e999")
        },
        **{
            build_request_body(f'"TransactionStartTime": {invalid}'): "bad_time"
            for invalid in ("null", '"2025-04-31 10:00:00"', "20250401")
        },
    }
    parsed_df = parse_requests(requests(spark, expected_reasons))
    assert (
        dict(zip(expected_reasons, column(parsed_df, REASON, REQUEST), strict=True))
        == expected_reasons
    )
    assert collect_sorted_tuples(
        parsed_df.dropna(subset=REASON).select(*REQUEST_FIELDS).distinct()
    ) == [(None,) * len(REQUEST_FIELDS)]


def test_text_fields_accept_only_strings_and_integers(spark):
    expected_by_literal = {
        "256": "256",
        "-7": "-7",
        "9" * 40: "9" * 40,
        '" a "': " a ",
        '""': "",
        '"\\"b\\""': '"b"',
    }
    unsupported_literals = ["1.0", "1e2", "1e999", "true", "false", "[1]", "{}", "null"]
    expected_by_literal |= dict.fromkeys(unsupported_literals) | {
        f'"{literal}"': literal for literal in unsupported_literals
    }
    parsed_df = parse_requests(
        requests(
            spark,
            [
                build_request_body(f'"CountryCode": {literal}')
                for literal in expected_by_literal
            ],
        )
    )
    assert column(parsed_df, "country_code", REQUEST) == list(
        expected_by_literal.values()
    )


def test_unreadable_history_is_empty_for_reports_but_fails_scoring(
    spark, workspace, caplog
):
    requests_df = requests(spark, [build_request_body(), "{"])
    with workspace.history.stored.committing() as output_dir:
        requests_df.select("body_json").write.text(output_dir)
    with caplog.at_level(logging.WARNING):
        assert workspace.history_or_empty().isEmpty()
    assert "every customer is unknown" in caplog.text
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        score_requests(requests_df, AmountRulePredictors(), workspace)
    assert not workspace.answers.exists()


def test_failed_publish_preserves_previous_results(
    spark, tables, workspace, monkeypatch
):
    bodies = [
        build_request_body(),
        "{",
        build_request_body('"CustomerId": "stranger"'),
        build_request_body('"Amount": 2e19'),
    ]
    publish_history(tables.ledger(), workspace)
    score_requests(requests(spark, bodies), AmountRulePredictors(), workspace)

    monkeypatch.setattr(
        score,
        "rejections",
        lambda df, _: df.filter(raise_error("planned stop").cast("boolean")),
    )
    with pytest.raises(Exception, match="planned stop"):
        score_requests(
            requests(spark, [build_request_body()] * 4),
            AmountRulePredictors(),
            workspace,
        )
    reasons = column(read_scoring_results(workspace.answers), REASON, REQUEST)
    assert reasons == [None, "malformed", "unknown_customer", "bad_offer"]
    assert (
        column(*workspace.answers.read_all({REJECTS: None}), "body_json", REQUEST)
        == bodies[1:]
    )
