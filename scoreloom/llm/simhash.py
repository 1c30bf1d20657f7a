"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When two fingerprints within Hamming distance k are split into ``k // 2 + 1`` segments, some segment differs by at most
one bit. Its values are either equal, or become equal when that bit is replaced by a wildcard.

Fingerprints are deduplicated and then range-partitioned. Those in one partition that share a segment value form a
cell. Variants are indexed per cell, so a hot value is spread over many tasks. Each cell is stored in blocks of bounded
size. Tasks verify pairs of blocks and emit only enough edges to connect the matches, never all pairs.

Cells and blocks always use sort-merge joins. Spark estimates their size from the compressed files and ignores the
dozens of variants per cell, so it would otherwise collect millions of rows on the driver to broadcast them. The same
applies to the edges and groups, which can be as numerous as the documents in a heavily duplicated corpus.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from scoreloom.llm.arrays import concat_ranges
from scoreloom.llm.components import Edges, connected_components, contract_to_stars
from scoreloom.llm.spread import salted_join
from scoreloom.llm.tasks import Batches, map_batches, map_records
from scoreloom.llm.texts import ID, TEXT, as_bytes, select_id_and_text, iter_word_chunks
from scoreloom.runtime import keep_only_result, materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_SIZE = 1024
MAX_COMPARISONS_PER_BATCH = 1 << 20

_CELL = ["mask", "value", "piece"]
_OTHER_CELL = ["mask", "other_value", "other_piece"]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits. Null texts and texts without
    words have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and empty input returns no
    rows.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows)

    fingerprints = map_records(
        as_bytes(select_id_and_text(docs, id_col, text_col)),
        compute_fingerprints,
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    tail = []
    for chunk in iter_word_chunks(text.lower()):
        words = tail + chunk
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles = n_shingles + len(hashes)
        tail = words[len(hashes) :]
    if tail and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(tail), HASH_SEED), "big", signed=True
        )
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a ``component_id`` column to a DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1} bits, not {max_distance}"
        )

    def find_duplicate_components() -> DataFrame:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(ID).alias("node"), count("*").alias("copies")
            )
        )
        blocks = materialize(_build_blocks(nodes, max_distance // 2 + 1, block_size))
        components = connected_components(
            _build_edges(_find_candidate_blocks(blocks, max_distance), max_distance)
        )
        labeled_nodes = nodes.join(components.hint("merge"), "node", "left")
        duplicate_nodes = labeled_nodes.filter(
            (col("copies") > 1) | col("component").isNotNull()
        )
        return duplicate_nodes.select(
            "fingerprint", coalesce("component", "node").alias("component")
        )

    labeled_docs = salted_join(
        fingerprints,
        keep_only_result(fingerprints.sparkSession, find_duplicate_components),
        "fingerprint",
        ID,
        "left",
    )
    return labeled_docs.select(
        ID, "fingerprint", coalesce("component", ID).alias("component_id")
    )


def _build_blocks(nodes: DataFrame, n_segments: int, block_size: int) -> DataFrame:
    """Group nodes by segment ``mask`` and ``value`` into sorted blocks of at most ``block_size`` ``members``.

    Each block lies within one range partition (``piece``). ``in_all`` and ``in_any`` are the bitwise AND and OR of its
    fingerprints.
    """
    segment_bounds = [BITS * segment // n_segments for segment in range(n_segments + 1)]
    sort_cols = ["mask", "value", "fingerprint"]
    return (
        nodes.withColumn(
            "mask",
            _explode_bit_patterns(
                2**high - 2**low for low, high in pairwise(segment_bounds)
            ),
        )
        .withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .withColumns(
            {"piece": spark_partition_id(), "row": monotonically_increasing_id()}
        )
        .groupBy(*_CELL, expr(f"row div {block_size}").alias("run"))
        .agg(
            F.min("row").alias("block"),
            count("*").alias("size"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
            collect_list(struct("fingerprint", "node")).alias("members"),
        )
        .drop("run")
    )


def _join_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Self-join cells on single-wildcard variants, pairing each with those whose value has one extra bit set."""
    variants = (
        cells.withColumn(
            "wildcard", _explode_bit_patterns(1 << bit for bit in range(BITS))
        )
        .filter(expr("(mask & wildcard) != 0"))
        .withColumn("variant", expr("value & ~wildcard"))
    )
    join_keys = ["variant", "wildcard", "mask"]
    without_bit = variants.filter("variant = value").select(*join_keys, "piece")
    with_bit = variants.filter("variant != value").select(
        *join_keys, col("piece").alias("other_piece")
    )
    pairs = without_bit.join(with_bit.hint("merge"), join_keys)
    return pairs.selectExpr(
        "mask",
        "variant AS value",
        "piece",
        "variant | wildcard AS other_value",
        "other_piece",
    )


def _join_equal_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with itself and with same-value cells in later partitions, skipping single-member values."""
    segment_values = cells.groupBy("mask", "value").agg(
        F.sum("size").alias("size"), collect_list("piece").alias("pieces")
    )
    shared_values = segment_values.filter(col("size") > 1).withColumn(
        "piece", explode("pieces")
    )
    pairs = shared_values.select(
        *_CELL,
        col("value").alias("other_value"),
        explode("pieces").alias("other_piece"),
    )
    return pairs.filter("piece <= other_piece")


def _find_candidate_blocks(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``left`` and ``right`` members of each block pair that may contain near duplicates."""
    cells = blocks.groupBy(_CELL).agg(F.sum("size").alias("size"))
    block_summaries = blocks.select(*_CELL, struct("block", "in_all", "in_any"))

    def select_members(members_alias: str, block_alias: str) -> DataFrame:
        return blocks.select(
            col("block").alias(block_alias), col("members").alias(members_alias)
        ).hint("merge")

    distance_lower_bound = expr(
        "bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))"
    )
    pairs = (
        _join_neighbouring_cells(cells)
        .union(_join_equal_cells(cells))
        .join(block_summaries.toDF(*_CELL, "a").hint("merge"), _CELL)
        .join(block_summaries.toDF(*_OTHER_CELL, "b").hint("merge"), _OTHER_CELL)
        .filter(
            expr("value != other_value OR a.block <= b.block")
            & (distance_lower_bound <= max_distance)
        )
        .select(col("a.block").alias("a"), col("b.block").alias("b"))
    )
    return (
        pairs.join(select_members("left", "a"), "a")
        .join(select_members("right", "b"), "b")
        .select("left", "right")
    )


def _build_edges(candidates: DataFrame, max_distance: int) -> DataFrame:
    def verify_candidates(batches: Batches) -> Iterator[Edges]:
        return contract_to_stars(
            edges
            for batch in batches
            for edges in _find_close_pairs(batch, max_distance)
        )

    return map_batches(candidates, verify_candidates, "left long, right long").filter(
        col("left") != col("right")
    )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[Edges]:
    """Yield edges between each row's left and right members within ``max_distance``, comparing in bounded chunks."""
    left_fingerprints, left_nodes = (
        column.to_numpy() for column in batch["left"].flatten().flatten()
    )
    right_fingerprints, right_nodes = (
        column.to_numpy() for column in batch["right"].flatten().flatten()
    )
    left_sizes, right_sizes = (
        batch[side].value_lengths().to_numpy() for side in ("left", "right")
    )
    pair_counts = np.repeat(right_sizes, left_sizes)
    right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)

    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // MAX_COMPARISONS_PER_BATCH)) + 1
    )
    for chunk in np.split(np.arange(len(pair_counts)), split_points):
        left = np.repeat(chunk, pair_counts[chunk])
        right = concat_ranges(right_offsets[chunk], pair_counts[chunk])
        distance = np.bitwise_count(
            (left_fingerprints[left] ^ right_fingerprints[right]).view(np.uint64)
        )
        is_match = (distance > 0) & (distance <= max_distance)
        yield left_nodes[left[is_match]], right_nodes[right[is_match]]


def _explode_bit_patterns(bit_patterns: Iterable[int]) -> Column:
    """Explode unsigned 64-bit patterns into one row each, reinterpreted as Spark's signed longs."""
    return explode(lit(np.fromiter(bit_patterns, np.uint64).view(np.int64)))
