"""Substring deduplication using recompression symbols as anchors.

Every window in a later copy of a text is a duplicate, so only the first copy of each text is searched.

1. Each window of words is anchored on a high-level symbol in its interior. Neighbouring windows share an anchor, so
   there are several times fewer anchors than words.
2. Anchors are counted by name. If a name occurs only once, all of its windows are unique.
3. Windows with a non-unique anchor, or no anchor, are grouped by a 128-bit digest of their words to find the first
   occurrence of each.

Both aggregations use only count and min, so even a passage in a third of all documents is reduced map-side before each
shuffle. Only unique windows and first occurrences are joined back to a document; its other windows are duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sha2, struct, unhex

from scoreloom.llm.recompression import NO_ANCHOR, window_anchors
from scoreloom.llm.tasks import Batches, map_batches, map_records, iter_records
from scoreloom.llm.texts import ID, TEXT, as_bytes, select_id_and_text, iter_word_chunks

WINDOW_WORDS = 20
MAX_WINDOWS_PER_BATCH = 1 << 16
# An anchor's windows are packed into one integer: the first window's start, followed by a mask of this many bits. A
# longer window is therefore anchored within its first MASK_BITS words, which repeat whenever the full window does.
MASK_BITS = 32


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller id or earlier in the same text.

    Words are split on ASCII whitespace, and windows are compared before any removal. Each output row has ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` word spans (``start``, exclusive ``end``) and ``kept_text``, the
    remaining words joined by single spaces.

    Null and empty texts have no words, and nothing is removed from a text shorter than a window. Duplicate rows count
    as one document: each gets the same result, and none is earlier than another. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    # Some joins below imply this filter. Applying it explicitly makes their inputs identical, so they reuse a shuffle.
    corpus = as_bytes(select_id_and_text(docs, id_col, text_col)).filter(
        col(ID).isNotNull()
    )
    canonical_ids = (
        corpus.groupBy(unhex(sha2(TEXT, 256))).agg(F.min(ID).alias(ID)).select(ID)
    )

    def map_canonical_docs(
        rows: DataFrame, func: Callable[[Batches, int], Iterator[tuple]], schema: str
    ) -> DataFrame:
        return map_batches(
            rows.join(canonical_ids, ID, "left_semi"),
            partial(func, window=window),
            schema,
        )

    anchors = map_canonical_docs(
        corpus, _compute_anchors, "name long, doc_id long, windows long"
    )
    anchor_counts = anchors.groupBy("name").agg(
        count("*").alias("n"), F.min(ID).alias(ID), F.min("windows").alias("windows")
    )
    unique_windows = (
        anchor_counts.filter(col("n") == 1)
        .groupBy(ID)
        .agg(collect_list("windows").alias("cleared"))
    )
    annotated_docs = corpus.join(unique_windows, ID, "left")

    candidates = map_canonical_docs(
        annotated_docs,
        _compute_window_digests,
        "high long, low long, doc_id long, start int",
    )
    first_occurrences = (
        candidates.groupBy("high", "low")
        .agg(F.min(struct(ID, "start")).alias("place"))
        .select("place.*")
    )
    first_starts = first_occurrences.groupBy(ID).agg(
        collect_list("start").alias("earliest")
    )

    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text binary"
    deduplicated = map_records(
        annotated_docs.join(first_starts, ID, "left"),
        partial(_remove_duplicate_windows, window=window),
        schema,
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _compute_anchors(batches: Batches, window: int) -> Iterator[tuple]:
    """Yield batches of anchor names, document ids and packed windows.

    Each input batch is parsed as one sequence in overlapping chunks, since an anchor depends only on its own window.
    """
    anchor_window = min(window, MASK_BITS)
    for batch in batches:
        doc_words = [
            chain.from_iterable(iter_word_chunks(text))
            for text in batch[TEXT].to_pylist()
        ]
        hashes_by_doc = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
            for words in doc_words
        ]
        word_hashes = np.concatenate(hashes_by_doc)
        doc_offsets = np.cumsum([0, *map(len, hashes_by_doc)])
        for chunk_start in range(
            0, len(word_hashes) - window + 1, MAX_WINDOWS_PER_BATCH
        ):
            names, anchor_indices = window_anchors(
                word_hashes[
                    chunk_start : chunk_start
                    + MAX_WINDOWS_PER_BATCH
                    + anchor_window
                    - 1
                ],
                anchor_window,
            )
            starts = chunk_start + np.arange(len(anchor_indices))
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            is_anchored = (anchor_indices != NO_ANCHOR) & (
                starts + window <= doc_offsets[doc_indices + 1]
            )
            anchor_indices = anchor_indices[is_anchored]
            starts = starts[is_anchored]
            doc_indices = doc_indices[is_anchored]

            distinct_anchors, first, inverse = np.unique(
                anchor_indices, return_index=True, return_inverse=True
            )
            packed_windows = (
                starts[first] - doc_offsets[doc_indices[first]]
            ) << MASK_BITS
            np.add.at(packed_windows, inverse, 1 << (starts - starts[first][inverse]))
            yield names[distinct_anchors].view(np.int64), batch[ID].to_numpy()[
                doc_indices[first]
            ], packed_windows


def _compute_window_digests(batches: Batches, window: int) -> Iterator[tuple]:
    buffer, buffered_rows = [], 0
    for doc_id, text, unique_windows in chain.from_iterable(map(iter_records, batches)):
        normalized, offsets = _normalize_whitespace(text)
        candidates = np.flatnonzero(
            _is_duplicate_candidate(len(offsets) - 1, window, unique_windows)
        ).astype(np.int32)
        for chunk_start in range(0, len(candidates), MAX_WINDOWS_PER_BATCH):
            starts = candidates[chunk_start : chunk_start + MAX_WINDOWS_PER_BATCH]
            byte_ranges = zip(
                offsets[starts].tolist(), offsets[starts + window].tolist(), strict=True
            )
            digests = np.frombuffer(
                b"".join(
                    [xxhash.xxh3_128_digest(normalized[a:b]) for a, b in byte_ranges]
                ),
                np.int64,
            )
            buffer.append(
                (digests[0::2], digests[1::2], np.full(len(starts), doc_id), starts)
            )
            buffered_rows += len(starts)
            if buffered_rows >= MAX_WINDOWS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
                buffer, buffered_rows = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _remove_duplicate_windows(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    for doc_id, text, unique_windows, first_starts in rows:
        normalized, offsets = _normalize_whitespace(text)
        n_words = len(offsets) - 1
        is_duplicate = _is_duplicate_candidate(n_words, window, unique_windows)
        is_duplicate[first_starts[first_starts < len(is_duplicate)]] = False

        duplicate_starts = np.flatnonzero(is_duplicate)
        runs = (
            np.split(
                duplicate_starts, np.flatnonzero(np.diff(duplicate_starts) > window) + 1
            )
            if len(duplicate_starts)
            else []
        )
        removed_spans = [(int(run[0]), int(run[-1]) + window) for run in runs]
        kept_bounds = offsets[
            [0, *chain.from_iterable(removed_spans), n_words]
        ].tolist()
        kept_text = b"".join(
            normalized[start:end]
            for start, end in zip(kept_bounds[0::2], kept_bounds[1::2], strict=True)
        )
        yield doc_id, n_words, sum(
            end - start for start, end in removed_spans
        ), removed_spans, kept_text[:-1]


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the text with a single space after each word, and the byte offsets of each word and of the end."""
    normalized = b"".join(b" ".join([*words, b""]) for words in iter_word_chunks(text))
    return normalized, np.append(
        0, np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")) + 1
    )


def _is_duplicate_candidate(
    n_words: int, window: int, unique_windows: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that have no unique anchor and may therefore be duplicates."""
    is_candidate = np.ones(max(n_words - window + 1, 0), bool)
    set_bits = np.flatnonzero(
        np.unpackbits(
            unique_windows.astype("<u4").view(np.uint8), bitorder="little"
        ).view(bool)
    )
    starts = (unique_windows >> MASK_BITS)[set_bits // MASK_BITS] + set_bits % MASK_BITS
    is_candidate[starts[starts < len(is_candidate)]] = False
    return is_candidate
