"""Locally consistent parsing by recompression: identical passages get identical interior symbols.

Passes alternate between compressing runs of one symbol and compressing pairs of a "left" and a "right" symbol. A
symbol's name is a hash of its content, and its side is a hash of its name. All tasks therefore parse the same words
identically without sharing a dictionary.

A passage's parse depends on the surrounding text only near its boundaries. Each symbol tracks its context: the range of
words that determined how it was formed. The symbol occurs wherever that context does.
"""

from typing import NamedTuple

import numpy as np

from scoreloom.llm.arrays import concat_ranges, hash_int64

# Shorter symbols match by chance too often. Longer ones add little selectivity and cover fewer windows each.
MIN_ANCHOR_WORDS, ENOUGH_ANCHOR_WORDS = 3, 5
NO_ANCHOR = -1
# Anchors are ranked by a packed integer. From high to low bits: length, window coverage, name prefix, index.
_LENGTH_SHIFT = 56
_WINDOWS_SHIFT = 48
_INDEX_BITS = 24
MAX_WORDS = 1 << _INDEX_BITS


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each spanning the words ``[start, end)`` with context ``[since, until)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    since: np.ndarray
    until: np.ndarray


def window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the names of the candidate symbol occurrences and, for each window, the index of its anchor among them.

    A window's anchor is a long symbol whose context fits in the window, preferring the one that covers most windows.
    Identical windows therefore have anchors with the same name and offset. Windows without a candidate, such as those
    inside a long run, get ``NO_ANCHOR``.
    """
    if len(word_hashes) > MAX_WORDS or window >= 1 << (_LENGTH_SHIFT - _WINDOWS_SHIFT):
        raise ValueError("The sequence or the window is too long to be parsed at once")
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols, candidates_by_step = (
        Symbols(word_hashes, positions, positions + 1, positions, positions + 1),
        [],
    )
    for step in range(4 * window.bit_length()):
        symbols, is_new = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, step, word_hashes)
        )
        is_candidate = (
            is_new
            & (symbols.until - symbols.since <= window)
            & (symbols.end - symbols.start >= MIN_ANCHOR_WORDS)
        )
        candidates_by_step.append(
            [field[np.flatnonzero(is_candidate)] for field in symbols]
        )
    candidates = Symbols(*map(np.concatenate, zip(*candidates_by_step, strict=True)))

    length = np.minimum(candidates.end - candidates.start, ENOUGH_ANCHOR_WORDS).astype(
        np.int64
    )
    coverage = (window - candidates.until + candidates.since).astype(np.int64)
    name_prefix = (candidates.name >> 40).astype(np.int64)
    score = (
        length << _LENGTH_SHIFT
        | coverage << _WINDOWS_SHIFT
        | name_prefix << _INDEX_BITS
        | np.arange(len(length))
    )
    best_score = np.full(max(len(word_hashes) - window + 1, 0), NO_ANCHOR)
    first_window = np.maximum(candidates.until - window, 0)
    n_windows = np.maximum(
        np.minimum(candidates.since + 1, len(best_score)) - first_window, 0
    )
    np.maximum.at(
        best_score, concat_ranges(first_window, n_windows), np.repeat(score, n_windows)
    )
    return candidates.name, np.where(
        best_score == NO_ANCHOR, NO_ANCHOR, best_score & (MAX_WORDS - 1)
    )


def _compress_runs(
    symbols: Symbols, step: int, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge runs of identical symbols.

    A run can extend past a symbol only if the adjacent word equals the word at the symbol's opposite end.
    """
    prev_pos = np.maximum(symbols.start - 1, 0)
    next_pos = np.minimum(symbols.end, len(word_hashes) - 1)
    since = np.where(
        word_hashes[prev_pos] == word_hashes[symbols.end - 1],
        _previous_context_start(symbols),
        np.minimum(symbols.since, symbols.start - 1),
    )
    until = np.where(
        word_hashes[next_pos] == word_hashes[symbols.start],
        _next_context_end(symbols),
        np.maximum(symbols.until, symbols.end + 1),
    )
    return _merge_symbols(
        symbols._replace(since=since, until=until),
        symbols.name[1:] == symbols.name[:-1],
        step,
    )


def _compress_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. A left symbol depends on its successor, and a right symbol on its predecessor."""
    is_left = hash_int64(symbols.name, step).view(np.int64) < 0
    since = np.where(is_left, symbols.since, _previous_context_start(symbols))
    until = np.where(is_left, _next_context_end(symbols), symbols.until)
    return _merge_symbols(
        symbols._replace(since=since, until=until), is_left[:-1] & ~is_left[1:], step
    )


def _merge_symbols(
    symbols: Symbols, merge_with_next: np.ndarray, step: int
) -> tuple[Symbols, np.ndarray]:
    """Return the symbols of the next parse level and a mask of the newly merged ones."""
    first = np.flatnonzero(np.append(True, ~merge_with_next))
    last = np.append(first[1:], len(symbols.name)) - 1
    name, is_new = symbols.name[first], last > first
    new_indices = np.flatnonzero(is_new)
    head_hash = hash_int64(
        name[new_indices] + (last[new_indices] - first[new_indices]).view(np.uint64),
        step,
    )
    name[new_indices] = hash_int64(head_hash ^ symbols.name[last[new_indices]], step)
    return (
        Symbols(
            name,
            symbols.start[first],
            symbols.end[last],
            symbols.since[first],
            symbols.until[last],
        ),
        is_new,
    )


def _previous_context_start(symbols: Symbols) -> np.ndarray:
    return np.append(np.int32(-1), symbols.since[:-1])


def _next_context_end(symbols: Symbols) -> np.ndarray:
    return np.append(symbols.until[1:], symbols.end[-1] + 1)
