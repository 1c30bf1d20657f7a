"""Tests that diagonal voting matches only exact and lightly edited license texts. All notices here are synthetic."""

import random

import pytest
from pytest import approx

from scoreloom.llm.license_templates import NOTICES, LicenseTemplate
from scoreloom.llm.licenses import scan_licenses
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import create_documents_df

WORDS = [f"w{i}" for i in range(20)]


def collect_matches(
    spark, texts: list[list[str]], templates: list[LicenseTemplate]
) -> list[list[tuple]]:
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(map(" ".join, texts))), templates
    ).orderBy("doc_id")
    return [
        [(match.start, match.end, match.label, match.score) for match in row.matches]
        for row in result_df.collect()
    ]


def test_exact_phrases_match_brute_force_scan(spark, only_native):
    rng = random.Random(9)
    phrases = ["aaa", "abab", "abcab", "bbbbb"]
    texts = ["".join(rng.choices("aabbc", k=rng.randrange(200))) for _ in range(30)]
    expected = [
        [
            (pos, pos + len(phrase), phrase, 1.0)
            for pos in range(len(text))
            for phrase in phrases
            if text.startswith(phrase, pos)
        ]
        for text in texts
    ]
    assert (
        collect_matches(
            spark,
            list(map(list, texts)),
            [LicenseTemplate(phrase, " ".join(phrase)) for phrase in phrases],
        )
        == expected
    )


def test_fuzzy_matching_tolerates_only_small_edits(spark):
    cases = [
        (["x", *WORDS, *WORDS], [(1, 21, 1.0), (21, 41, 1.0)]),
        ([*WORDS[:8], "x", *WORDS[9:]], [(0, 20, 0.95)]),
        ([*WORDS[:8], "x", "y", *WORDS[8:]], [(0, 22, 0.9)]),
        ([*WORDS[:8], *WORDS[11:]], [(0, 17, 0.85)]),
        ([*WORDS[:5], "x", *WORDS[5:12], *WORDS[13:]], [(0, 20, 0.9)]),
        ([*WORDS[:10], *["x"] * 6, *WORDS[10:]], []),
        ([*WORDS[10:], *WORDS[:10]], []),
        (WORDS[:14], []),
    ]
    actual = collect_matches(
        spark,
        [text for text, _ in cases],
        [LicenseTemplate("own", " ".join(WORDS), 0.75)],
    )
    assert actual == [
        [(start, end, "own", approx(score)) for start, end, score in spans]
        for _, spans in cases
    ]


def test_default_templates_handle_edge_cases(spark):
    edited_notice = NOTICES[0].text.replace("any person", "anyone").upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        *[(4, "All rights reserved; CC-BY-NC")] * 2,
        (5, edited_notice),
        (None, edited_notice),
    ]
    result_df = scan_licenses(
        create_documents_df(
            spark, [*rows, (6, "word " * 200_000 + "under the MIT license")]
        )
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_words", "labels", "score")
    ) == [
        (1, 0, [], 0),
        (2, 0, [], 0),
        (3, 2, [], 0),
        (4, 6, ["all-rights-reserved", "cc-by-nc"], 1),
        (5, 28, ["mit"], approx(1 - 2 / 29)),
        (6, 200_004, ["mit"], 1),
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("mit", "MIT License")]
        )
