"""Tests that the mixing exponent meets its target and that sampling follows the source weights."""

import math
import random

import numpy as np
import pytest
from pytest import approx

from scoreloom.llm.mixing import MixTarget, mix_sources, solve_exponent
from tests.compare import to_pandas, collect_sorted_tuples
from tests.llm.corpus import create_documents_df

TOKENS = np.array([100.0, 1000.0, 50_000.0])
REPEATS = np.array([2.0, 1.0, 1.0])
DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def weights(exponent: float) -> np.ndarray:
    powers = np.array([100, 100, 1000, 50_000]) ** exponent
    return powers / powers.sum()


@pytest.mark.parametrize("entropy", [0.3, 0.9, 0.99])
def test_exponent_meets_target_entropy(entropy):
    source_weights = weights(solve_exponent(TOKENS, REPEATS, 1000, MixTarget(entropy)))
    assert -(source_weights * np.log(source_weights)).sum() == approx(
        entropy * math.log(4)
    )


def test_max_epochs_is_enforced_and_overrides_entropy():
    for target in (MixTarget(max_epochs=3), MixTarget(0.99, max_epochs=3)):
        assert 51_200 * weights(solve_exponent(TOKENS, REPEATS, 51_200, target))[
            0
        ] / 100 == approx(3)


def test_handles_trivial_infeasible_and_empty_targets():
    assert solve_exponent(TOKENS, REPEATS, 1000, MixTarget(0.01)) == 1
    assert solve_exponent(TOKENS, REPEATS, 400, MixTarget(max_epochs=1)) == 0
    with pytest.raises(ValueError, match="within 2 epochs"):
        solve_exponent(TOKENS, REPEATS, 200_000, MixTarget(max_epochs=2))
    with pytest.raises(ValueError, match="or both"):
        MixTarget()


def test_sampling_meets_source_quotas_in_shuffled_blocks(spark, nothing_is_small):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["web"] * 20 + ["books"] * 3 + [None]), rng.randint(1, 50))
        for doc_id in range(2000)
    ]
    target = MixTarget(0.9, budget_tokens=40_000)
    docs_df = create_documents_df(spark, rows, DOC_SIZE_SCHEMA)
    mixture = mix_sources(docs_df, target, block_tokens=300, tokens_col="size")
    sources = to_pandas(mixture.sources).fillna("none").set_index("source")
    samples = to_pandas(mixture.draws).fillna("none").sort_values("position")
    assert sources.weight.sum() == approx(1) and sources.quota.sum() == approx(
        40_000, abs=2
    )

    for source, source_samples in samples.groupby("source"):
        quota = sources.quota[source]
        assert (
            quota
            <= source_samples.n_tokens.sum()
            < quota + source_samples.n_tokens.iloc[-1]
        )
        assert list(source_samples.position * quota) == approx(
            list(source_samples.n_tokens.cumsum() - source_samples.n_tokens)
        )
        *full_epochs, _ = epochs = [
            epoch for _, epoch in source_samples.groupby("epoch")
        ]
        assert all(
            epoch.n_tokens.sum() == sources.source_tokens[source]
            for epoch in full_epochs
        )
        assert all(epoch.doc_id.is_unique for epoch in epochs)
        assert all(
            (epoch.block.diff() != 0).sum() == epoch.block.nunique() for epoch in epochs
        )
        assert len({tuple(epoch.block.unique()) for epoch in epochs}) == len(epochs)
        assert len(epochs) == math.ceil(quota / sources.source_tokens[source])
        assert (len(epochs) > 1) == (source != "web")

    repartitioned_mixture = mix_sources(
        docs_df.repartition(5), target, block_tokens=300, tokens_col="size"
    )
    assert collect_sorted_tuples(repartitioned_mixture.draws) == collect_sorted_tuples(
        mixture.draws
    )


def test_mix_sources_handles_edge_cases(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (3, "b", ""),
        (None, "a", "z"),
        (4, None, "w " * 50_000),
    ]
    mixture = mix_sources(
        create_documents_df(spark, rows, "doc_id long, source string, text string"),
        MixTarget(0.0),
    )
    assert collect_sorted_tuples(
        mixture.draws.select("doc_id", "source", "n_tokens")
    ) == [(1, "a", 2), (1, "a", 2), (4, None, 50_000)]
