"""Tests that the extendible hash index groups exact duplicates correctly, regardless of hash collisions."""

import random
from collections import Counter

import pytest

from scoreloom.llm.exact_dedup import KEY_BITS, ROW_OVERHEAD_BYTES, ExtendibleHashIndex
from tests.compare import to_pandas, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("hash_bits", [KEY_BITS, 2])
def test_index_matches_grouping_by_lowercase_bytes(
    spark, tmp_path, only_native, nothing_is_small, hash_bits
):
    rng, long_text = random.Random(2), "x" * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        long_text + "a",
        long_text + "A",
        long_text + "b",
        *(generate_text(rng, 1) for _ in range(200)),
    ]
    texts += [rng.choice(["Hot ", "hOT "]) * 500 for _ in range(100)]
    rows = [*enumerate(texts), (3, texts[3]), (len(texts) - 1, texts[-1])]
    docs_df = create_documents_df(spark, [*rows, (None, "One")])
    index = ExtendibleHashIndex.build(docs_df, str(tmp_path), hash_bits=hash_bits)

    keep_ids = {to_lowercase_bytes(text): doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(to_lowercase_bytes(text) for _, text in rows)
    expected = sorted(
        (
            doc_id,
            keep_ids[to_lowercase_bytes(text)],
            group_sizes[to_lowercase_bytes(text)],
        )
        for doc_id, text in rows
    )
    entries = to_pandas(index.entries())
    assert (
        sorted(zip(entries.doc_id, entries.keep_id, entries.group_size, strict=True))
        == expected
    )
    assert sorted(entries.doc_id[entries.kept]) == sorted(keep_ids.values())
    assert len(entries.groupby(["key", "chain"])) == len(keep_ids)
    assert (entries.chain.max() > 10) == (hash_bits == 2)

    probes_df = create_documents_df(
        spark, [(1, "ONE"), (2, "absent"), (3, None), (4, "HOT " * 500)]
    )
    assert collect_sorted_tuples(index.find(probes_df, docs_df)) == [
        (1, 3),
        (3, 1),
        (4, len(texts) - 1),
    ]


def test_splits_buckets_only_on_overflow(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(doc_id, f"{doc_id:04d}") for doc_id in range(1000)]
    )
    index = ExtendibleHashIndex.build(
        docs_df, str(tmp_path), bucket_bytes=32 * (4 + ROW_OVERHEAD_BYTES)
    )
    directory = to_pandas(index.directory()).set_index("slot")
    entries = to_pandas(index.entries())
    global_depth = directory.local_depth.max()
    assert (
        sorted(directory.index) == list(range(2**global_depth))
        and directory.local_depth.nunique() > 1
    )
    assert list(
        directory.bucket[entries.key.to_numpy() >> (KEY_BITS - global_depth)]
    ) == list(entries.bucket)

    for (bucket, local_depth), slots in directory.groupby(["bucket", "local_depth"]):
        differing_bits = entries.key.to_numpy() ^ bucket
        bucket_size, parent_size = (
            (differing_bits >> (KEY_BITS - local_depth + levels_up) == 0).sum()
            for levels_up in (0, 1)
        )
        assert (
            len(slots) == 2 ** (global_depth - local_depth)
            and bucket_size <= 32 < parent_size
        )


@pytest.mark.parametrize("hash_bits", [KEY_BITS, 4])
def test_extended_index_matches_full_rebuild(
    spark, tmp_path, only_native, nothing_is_small, hash_bits
):
    initial_rows = [
        (doc_id, "Hot" if doc_id % 3 else f"text {doc_id % 50}")
        for doc_id in range(100, 200)
    ] + [(7, None), (7, None)]
    new_rows = [
        (doc_id, f"TEXT {doc_id % 400}")
        for doc_id in (*range(10, 30), *range(440, 790))
    ]
    new_rows += [(1, "HOT"), (8, ""), initial_rows[-3], (None, "hot")]
    settings = {"bucket_bytes": 8000, "hash_bits": hash_bits}
    index = ExtendibleHashIndex.build(
        create_documents_df(spark, initial_rows), str(tmp_path / "first"), **settings
    )
    deduplicated_df = create_documents_df(spark, initial_rows).join(
        index.entries().where("kept"), "doc_id", "left_semi"
    )

    extended_index = index.extend(
        create_documents_df(spark, new_rows), deduplicated_df, str(tmp_path / "grown")
    )
    rebuilt_index = ExtendibleHashIndex.build(
        create_documents_df(spark, initial_rows + new_rows),
        str(tmp_path / "whole"),
        **settings,
    )
    assert collect_sorted_tuples(extended_index.entries()) == collect_sorted_tuples(
        rebuilt_index.entries()
    )
    assert collect_sorted_tuples(extended_index.directory()) == collect_sorted_tuples(
        rebuilt_index.directory()
    )
    assert (
        extended_index.directory().count() > index.directory().count()
        and index.entries().count() == len(initial_rows)
    )


def test_extend_supports_empty_index_and_rejects_changed_documents(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "one"), (2, "ONE")])
    index = ExtendibleHashIndex.build(empty_df, str(tmp_path / "empty")).extend(
        docs_df, empty_df, str(tmp_path / "two")
    )
    assert collect_sorted_tuples(
        index.entries().select("doc_id", "keep_id", "group_size")
    ) == [(1, 2, 2), (2, 2, 2)]
    with pytest.raises(ValueError, match="missing or have changed"):
        index.extend(
            docs_df,
            create_documents_df(spark, [(2, "other")]),
            str(tmp_path / "refused"),
        )
