"""Array routines that several operators run inside their tasks."""

import numpy as np

from dealcast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def hash_ngrams(values: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """Hash every `size` of the 64-bit `values` that follow each other at distance `stride`."""
    count = max(len(values) - (size - 1) * stride, 0)
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    hashes = mixed[:count] * _HASH_MULTIPLIER
    for offset in range(stride, size * stride, stride):
        hashes += mixed[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the least hash in each window of `width`.

    Hashes are compared by their upper half and the leftmost wins a tie. So windows with equal
    content always choose the same offset.
    """
    least = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & _LOW_32_BITS_MASK).view(np.int64)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the position at which each run of equal values begins."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens.nonzero()[0]


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay groups of these sizes end to end, and return each member's group and place in it."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]


def sliding_uint64_words(data: bytes) -> np.ndarray:
    """Return the 8 bytes from each position on as a number, which sorts as those bytes do."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=1).astype(np.uint64)
