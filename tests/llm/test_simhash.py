"""Tests for SimHash fingerprints against a reference implementation, and for groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from scoreloom import runtime
from scoreloom.llm import components, simhash, texts
from scoreloom.llm.simhash import fingerprint, group_fingerprints, find_near_duplicates
from scoreloom.llm.spread import skew_join
from scoreloom.runtime import materialize, create_small_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return {node: min(group) for node, group in groups.items()}


def reference_simhash_groups(
    fingerprints: list[tuple[int, int]], max_distance: int
) -> list[tuple[int, int, int]]:
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in fingerprints], edges
    )
    return sorted(
        (doc_id, bits, component_ids[doc_id]) for doc_id, bits in fingerprints
    )


@pytest.mark.parametrize("slab_bytes", [texts.SLAB_BYTES, 1, 20])
def test_fingerprint_matches_reference_for_any_chunk_size(monkeypatch, slab_bytes):
    monkeypatch.setattr(texts, "SLAB_BYTES", slab_bytes)
    for text in [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(length), length) for length in (3, 4, 5, 300)),
    ]:
        assert fingerprint((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "block_size"), [(3, 7), (0, 1024), (4, 1024)])
def test_groups_match_all_pairs_comparison(spark, configure, distance, block_size):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(distance)

    def flip_random_bits(bits: int, count: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(250))]
    values = [
        *centres,
        *(flip_random_bits(centre, rng.randrange(7)) for centre in centres),
    ]
    values += [
        flip_random_bits(centres[2], rng.choice([0, 4, 4, 6]), bit_width=36)
        for _ in range(300)
    ]
    values += [flip_random_bits(centres[3], 4, bit_width=22) for _ in range(400)]
    fingerprints = list(
        enumerate(map(to_signed_int64, rng.sample(values, len(values))))
    )
    result_df = group_fingerprints(
        create_small_dataframe(spark, fingerprints, "doc_id long, fingerprint long"),
        distance,
        block_size,
    )
    assert collect_sorted_tuples(result_df) == reference_simhash_groups(
        fingerprints, distance
    )


def test_finds_near_duplicates_and_handles_edge_cases(spark, nothing_is_small):
    rng = random.Random(8)
    long_text = generate_text(rng, 8000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                *[generate_text(rng, 40)] * 9,
                generate_text(rng, 40),
            ]
        ),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, [*rows, (None, long_text)]))
    )
    assert actual == reference_simhash_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows], 3
    )
    assert {
        group_id for doc_id, _, group_id in actual if doc_id in (0, 1, 2, 8, 9)
    } == {0, 8}


def test_candidate_blocks_avoid_broadcast_joins_on_small_inputs(spark):
    nodes_df = spark.range(200).select(
        xxhash64("id").alias("fingerprint"), col("id").alias("node")
    )
    blocks_df = materialize(simhash._build_blocks(nodes_df, 2, simhash.BLOCK_SIZE))
    assert "Broadcast" not in get_physical_plan(
        simhash._find_candidate_blocks(blocks_df, simhash.MAX_DISTANCE)
    )


def test_edges_and_groups_avoid_broadcast_joins_on_small_inputs(spark, monkeypatch):
    plans = []
    original_keep_only_result = runtime.keep_only_result

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    for module in (runtime, simhash):
        monkeypatch.setattr(
            module,
            "keep_only_result",
            lambda _, compute: original_keep_only_result(
                spark, lambda: record_plan(compute())
            ),
        )
    fingerprints = list(enumerate([0, 0, 1, 3, 255, -1, -2]))
    result_df = record_plan(
        group_fingerprints(
            create_small_dataframe(spark, fingerprints, "doc_id long, fingerprint long")
        )
    )
    assert collect_sorted_tuples(result_df) == reference_simhash_groups(fingerprints, 3)
    assert sum("Join" in plan for plan in plans) >= 4 and not any(
        "Broadcast" in plan for plan in plans
    )


def test_connected_components_when_edges_exceed_in_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 50)
    edges = [
        *((node, node + 1) for node in range(-150, 150)),
        *((500, leaf) for leaf in range(400, 480)),
        (900, 900),
    ]
    shuffled_edges = np.random.default_rng(1).permutation(edges).tolist()
    result_df = components.connected_components(
        create_small_dataframe(
            spark, shuffled_edges, "left long, right long"
        ).repartition(8)
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_connected_components(np.unique(edges).tolist(), edges).items()
    )


def test_skew_join_distributes_hot_key_across_partitions(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    skewed_df = spark.range(12_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = skew_join(skewed_df, lookup_df, "key", "id", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 12_000 / 8
    )
