"""NumPy array helpers shared by several operators."""

from collections.abc import Sequence

import numpy as np

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_skipgrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash each skip-gram defined by the ascending ``offsets``, combining the offset pattern with its values."""
    count = max(0, len(hashes) - offsets[-1])
    combined = np.full(count, sum(1 << offset for offset in offsets) % 2**64, np.uint64)
    for offset in offsets:
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_consecutive_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive integers. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    return starts, np.diff(starts, append=len(values))
