"""Suffix sorting for one block of text using a difference cover (Kärkkäinen, 2007).

For any two positions, a common shift of less than 7 moves both to positions that are 0, 1 or 3
modulo 7. Once the suffixes at those sample positions are ranked, a tie between any two suffixes is
resolved by one rank comparison, regardless of their common prefix length. No suffix is copied.
"""

import numpy as np

from dealcast.llm.arrays import sliding_uint64_words
from dealcast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PERIOD = 7
DIFFERENCE_COVER = (0, 1, 3)
MIN_DEPTH = 2 * PERIOD

_WORD_BYTES = 8
_SHIFTS = np.array(
    [
        next(
            s
            for s in range(PERIOD)
            if (a + s) % PERIOD in DIFFERENCE_COVER
            and (b + s) % PERIOD in DIFFERENCE_COVER
        )
        for a in range(PERIOD)
        for b in range(PERIOD)
    ]
)


def rank_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array rank of each suffix in `starts`, comparing the first `depth` bytes.

    Tied suffixes all get the lowest rank of their group. `text` must have at least `depth` bytes
    from each start position onwards.
    """
    words = sliding_uint64_words(text + bytes(_WORD_BYTES))
    sample_ranks, ranked_bytes = _rank_sample(words, depth - (PERIOD - 1))
    tail_offsets = [
        min(offset, depth - _WORD_BYTES)
        for offset in range(ranked_bytes, depth, _WORD_BYTES)
    ]
    residues = np.resize(np.arange(PERIOD, dtype=np.uint8), len(words))

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for each pair of suffixes, which must share their first word."""
        shift = _SHIFTS[residues[left] * PERIOD + residues[right]]
        order = np.sign(sample_ranks[left + shift] - sample_ranks[right + shift])
        for offset in tail_offsets:
            tied = (order == 0).nonzero()[0]
            left_words = words[left[tied] + offset]
            right_words = words[right[tied] + offset]
            order[tied] = (left_words > right_words).view(np.int8) - (
                left_words < right_words
            ).view(np.int8)
        return order

    # Group suffixes by their first word, then run a three-way quicksort on all groups at once.
    # `group_starts` holds each group's offset in the suffix array.
    _, groups, sizes = np.unique(words[starts], return_inverse=True, return_counts=True)
    group_starts = np.cumsum(sizes) - sizes
    ranks = group_starts[groups]
    unsorted = np.random.default_rng(0).permutation((sizes[groups] > 1).nonzero()[0])
    groups = groups[unsorted]
    while len(unsorted):
        suffixes = starts[unsorted]
        pivots = np.empty(len(group_starts), np.int64)
        pivots[groups] = suffixes
        partitions = 3 * groups + 1 + compare(suffixes, pivots[groups])
        sizes = np.bincount(partitions, minlength=3 * len(group_starts)).reshape(-1, 3)
        n_less, n_equal = sizes[:, 0], sizes[:, 1]
        group_starts = np.column_stack(
            [group_starts, group_starts + n_less, group_starts + n_less + n_equal]
        ).ravel()
        ranks[unsorted] = group_starts[partitions]
        needs_sort = (sizes > 1).ravel()
        needs_sort[1::3] = False
        still_unsorted = needs_sort[partitions]
        unsorted = unsorted[still_unsorted]
        groups = (np.cumsum(needs_sort) - 1)[partitions[still_unsorted]]
        group_starts = group_starts[needs_sort]
    return ranks


def _rank_sample(words: np.ndarray, max_bytes: int) -> tuple[np.ndarray, int]:
    """Rank the sample by prefix doubling; return the ranks and prefix length (<= `max_bytes`).

    Stepping by a multiple of the period leads from one sample position to another, so the doubling
    never needs the rank of a suffix outside the sample.
    """
    sample = np.resize(
        np.isin(np.arange(PERIOD), DIFFERENCE_COVER), len(words)
    ).nonzero()[0]
    ranks = np.zeros(len(words) + max_bytes, np.int32)
    keys, prefix_length = words[sample], _WORD_BYTES
    while True:
        ranks[sample] = dense_ranks = np.unique(keys, return_inverse=True)[1]
        step = min(prefix_length, max_bytes - prefix_length) // PERIOD * PERIOD
        if not step:
            return ranks, prefix_length
        keys = dense_ranks << 32 | ranks[sample + step]
        prefix_length = prefix_length + step
