"""Tests for phrase and proximity search, using a brute-force scan as the reference."""

import random

import pytest

from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.positional_index import PositionalIndex
from scoreloom.runtime import create_small_dataframe
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import create_documents_df


def scan(words: list[str], phrase: tuple[str, ...], slop: int) -> list[tuple[int, int]]:
    spans = []
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for pos in range(start, min(len(words), start + len(phrase) + slop)):
            if words[pos] == remaining[0] and remaining.pop(0) and not remaining:
                spans.append((start, pos + 1))
                break
    return spans


@pytest.mark.parametrize(("slop", "lists", "block_words"), [(0, 2, 80), (2, 3, 1000)])
def test_search_matches_brute_force_scan(
    spark, tmp_path, only_native, nothing_is_small, slop, lists, block_words
):
    rng = random.Random(4)
    texts = [rng.choices("aaaabbcde", k=rng.randrange(60)) for _ in range(40)]
    phrases = {tuple(rng.choices("aabbcdez", k=rng.randint(1, 6))) for _ in range(40)}
    docs_df = create_documents_df(spark, enumerate(map(", ".join, texts)))
    PositionalIndex.build(docs_df, str(tmp_path))

    phrases_df = create_small_dataframe(
        spark,
        [(None,), ([],), *[(list(phrase),) for phrase in phrases] * 2],
        "words array<string>",
    )
    result_df = PositionalIndex.open(docs_df, str(tmp_path)).search(
        phrases_df, slop, lists, block_words
    )
    expected = [
        (list(phrase), doc_id, *span)
        for phrase in phrases
        for doc_id, text in enumerate(texts)
        for span in scan(text, phrase, slop)
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_find_contamination_handles_edge_cases(spark, tmp_path, only_native):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "A b, c d x")] * 2,
        (4, "x " * 100_000 + "b c d"),
        (5, "É"),
        (6, "é"),
    ]
    items = [
        *[("first", "a b c d")] * 2,
        ("second", "B C D"),
        (None, "é"),
        ("blank", "?"),
        ("null", None),
    ]
    index = PositionalIndex.build(
        create_documents_df(spark, [*rows, (None, "é")]), str(tmp_path)
    )
    result_df = find_contamination(
        index,
        create_documents_df(spark, items, "item_id string, text string"),
        window=3,
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_hit", "items", "spans", "contaminated")
    ) == [
        (1, 0, 0, [], [], False),
        (2, 0, 0, [], [], False),
        (3, 5, 4, ["first", "second"], [(0, 3), (1, 4)], True),
        (4, 100_003, 3, ["first", "second"], [(100_000, 100_003)], True),
        (5, 1, 0, [], [], False),
        (6, 1, 1, [], [(0, 1)], True),
    ]
