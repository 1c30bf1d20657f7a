"""Tests that token shards match the tokenizer output and that perfect hash lookups find exactly the stored documents."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from scoreloom.llm.encoding import Encoder
from scoreloom.llm.perfect_hash import PerfectHash
from scoreloom.llm.queries import token_shards
from scoreloom.llm.tables import BYTE_BPE_FILE, read_table, resolve_tokenizer_path
from scoreloom.llm.token_store import TokenStore
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

FRAGMENTS = [
    *"  \n\n\t\r.,'a1Zéß×",
    "'s",
    "'re",
    "the",
    " ",
    " ",
    "\u0085",
    "\x1c",
    "中",
    "́",
    "\U0001f600",
]


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = BYTE_BPE_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = random.Random(6)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    random_texts = [
        "".join(rng.choices([*FRAGMENTS * 5, "<|endoftext|>"], k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    for texts in (random_texts, [""], ["", ""]):
        token_ids, end_offsets = encoder.encode([text.encode() for text in texts])
        assert [
            part.tolist() for part in np.split(token_ids, end_offsets[:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 200_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.arange(size) * 7 - 50
    serialized = PerfectHash.build(keys).to_bytes()
    perfect_hash, bytes_read = PerfectHash.from_buffer(serialized + bytes(24))
    assert np.array_equal(np.sort(perfect_hash.numbers(keys)), np.arange(size))
    assert bytes_read == len(serialized) <= size + 400


def test_token_shards_query_matches_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        ),
        strict=True,
    )
    expected, start = [], 0
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        expected.append(
            (
                doc_id,
                start,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 2], "<u4").tobytes()),
            )
        )
        start += len(token_ids) + 1
    assert collect_sorted_tuples(token_shards(spark, sample_dir)) == expected


def test_edge_cases_round_trip_across_multiple_shards(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng, end_id = random.Random(6), 70_000
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, 9) for _ in range(60)),
    ]
    rows = sorted(
        [
            *((3 * i - 9, text) for i, text in enumerate(texts)),
            (0, texts[3]),
            (2**63 - 1, "last"),
        ]
    )
    expected = [
        [*token_ids, end_id]
        for token_ids in reference_token_ids([text for _, text in rows])
    ]
    docs_df = create_documents_df(spark, [*rng.sample(rows, len(rows)), (None, "x")])
    TokenStore.write(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=end_id,
        keys_per_bucket=2,
    )

    shards = [np.fromfile(path, "<u4") for path in sorted(tmp_path.glob("shard-*.bin"))]
    assert len(shards) > 1 and np.array_equal(
        np.concatenate(shards), np.concatenate(expected)
    )

    store = TokenStore.open(spark, str(tmp_path))
    expected_by_id = dict(zip((doc_id for doc_id, _ in rows), expected, strict=True))
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in expected_by_id
    } == expected_by_id
    assert all(store.get(doc_id) is None for doc_id in range(-8, 600, 3))
    assert [
        np.frombuffer(row[-1], "<u4").tolist()
        for row in collect_sorted_tuples(store.scan(spark), "start")
    ] == expected
    fetched_df = store.fetch(
        create_documents_df(spark, [(0, ""), (0, ""), (1, ""), (None, ""), (-9, "")])
    )
    assert collect_sorted_tuples(fetched_df.drop("token_ids")) == [
        (-9, 0, 1),
        (0, sum(map(len, expected[:3])), len(expected_by_id[0])),
    ]
