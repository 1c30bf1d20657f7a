"""Tests that identical windows get the same anchor and that substring deduplication matches a sequential scan."""

import random

import numpy as np
import pytest

from scoreloom.llm.arrays import hash_int64
from scoreloom.llm.recompression import NO_ANCHOR, window_anchors
from scoreloom.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, create_documents_df, generate_text


def generate_repetitive_words(rng: random.Random, alphabet: list, length: int) -> list:
    """Generate a mix of random words, runs, periodic patterns and copied spans, so passages recur in many contexts."""
    words = rng.choices(alphabet, k=30)
    while len(words) < length:
        start = rng.randrange(len(words))
        pattern = rng.choices(alphabet, k=rng.randint(1, 3))
        copied_span = words[start : start + rng.randint(15, 60)]
        words += rng.choice(
            [
                rng.choices(alphabet, k=rng.randrange(30)),
                pattern * rng.randrange(14),
                copied_span,
            ]
        )
    return words


def reference_substring_dedup(
    rows: list[tuple[int, str | None]], window: int
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = (
            doc_id,
            len(words),
            len(removed),
            sorted(removed),
            kept_text.decode(),
        )
    return sorted(results[doc_id] for doc_id, _ in rows)


@pytest.mark.parametrize("alphabet", [2, 3, 10, 1000])
def test_identical_windows_share_anchor_regardless_of_context(alphabet):
    words = generate_repetitive_words(
        random.Random(alphabet), list(range(alphabet)), 30_000
    )
    anchor_ids, anchor_indices = window_anchors(hash_int64(np.array(words)), 20)
    anchor_by_ngram, occurrences = {}, set()
    for start, index in enumerate(anchor_indices.tolist()):
        ngram = tuple(words[start : start + 20])
        anchor_id = None if index == NO_ANCHOR else anchor_ids[index]
        assert anchor_by_ngram.setdefault(ngram, anchor_id) == anchor_id
        assert anchor_id is None or (ngram, index) not in occurrences
        occurrences.add((ngram, index))


def test_anchors_are_sparse_and_cover_most_windows():
    _, anchor_indices = window_anchors(hash_int64(np.arange(50_000)), 20)
    assert (anchor_indices != NO_ANCHOR).mean() > 0.95 and len(
        np.unique(anchor_indices)
    ) < len(anchor_indices) / 5


@pytest.mark.parametrize("window", [20, 1, 50])
def test_dedup_matches_sliding_window_reference(spark, window):
    rng = random.Random(window)
    words = generate_repetitive_words(rng, WORDS, 8000) + generate_repetitive_words(
        rng, ["a", "A", "b"], 2000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(" \n\t").join(words[pos : pos + 125])
            for pos in range(0, len(words), 100)
        ),
    ]
    long_text = generate_text(rng, 40_000)
    texts += [
        f"{long_text} {long_text}",
        *(f"{generate_text(rng, 5)} {texts[20]}" for _ in range(50)),
    ]
    rows = [
        *zip(rng.sample(range(-99, 999), len(texts)), texts, strict=True),
        *[(2**62, generate_text(rng, 60))] * 2,
    ]

    actual = collect_sorted_tuples(
        remove_duplicate_substrings(
            create_documents_df(spark, [*rows, (None, long_text)]), window=window
        ),
        "doc_id",
    )
    expanded_rows = [
        (*counts, [pos for span in spans for pos in range(*span)], kept_text)
        for *counts, spans, kept_text in actual
    ]
    assert expanded_rows == reference_substring_dedup(rows, window)


def test_removes_all_windows_from_exact_duplicates_and_shuffles_text_once(
    spark, nothing_is_small
):
    rng = random.Random(8)
    duplicate_text = generate_text(rng, 80)
    unique_text = generate_text(rng, 80)
    overlapping_text = " ".join([*duplicate_text.split()[10:40], unique_text])
    rows = [
        (1, overlapping_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, duplicate_text.replace(" ", "\n")),
        (4, "too short"),
        (5, "too short"),
    ]
    rows += [(doc_id, duplicate_text) for doc_id in range(6, 60)]

    deduplicated_df = remove_duplicate_substrings(create_documents_df(spark, rows))
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text)
        for row in deduplicated_df.collect()
    )
    assert actual == [
        (*counts, kept_text)
        for *counts, _, kept_text in reference_substring_dedup(rows, 20)
    ]

    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("Scan") == 2 and final_plan.count("MapInArrow") == 3
