"""Small NumPy helpers for the work inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking, one-to-one map of 64-bit integers to unsigned ones; each seed gives another map."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * _STEP % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND)
    return mixed ^ (mixed >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
