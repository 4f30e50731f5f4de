"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, DCC 2009), for one shard within a task.

Longest common prefixes (LCP) are computed in text order, following Kärkkäinen, Manzini and Puglisi (CPM 2009).
"""

import numpy as np

from scentlake.llm.arrays import run_start_mask, sizes_to_offsets, ranges
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The last is L-type, as it exceeds the empty suffix."""
    starts = np.flatnonzero(run_start_mask(text))
    is_s_run = np.append(text[starts[:-1]] < text[starts[1:]], False)
    return np.repeat(is_s_run, np.diff(starts, append=len(text)))


def _induce_pass(
    buckets: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Merge the suffixes selected by `induce_mask` into the sorted seeds, ahead of the seeds in the same bucket.

    Each scanned suffix inserts the suffix starting one position earlier at the head of that suffix's bucket.
    All slots up to the first empty one are scanned in one vectorised step. This gives the same order as a
    sequential scan and still processes each suffix once.
    """
    n_buckets = int(buckets.max()) + 1
    induced_counts = np.bincount(buckets[induce_mask], minlength=n_buckets)
    seed_counts = np.bincount(buckets[seeds], minlength=n_buckets)
    heads = sizes_to_offsets(induced_counts + seed_counts)
    order = np.empty(heads[-1], np.int64)
    filled = np.zeros(heads[-1] + 1, bool)
    slots = np.repeat(np.cumsum(induced_counts), seed_counts) + np.arange(len(seeds))
    order[slots], filled[slots] = seeds, True

    induces_predecessor = np.append(False, induce_mask)
    frontier, n_scanned = np.array([len(buckets)]), 0
    while True:
        induced = frontier[induces_predecessor[frontier]] - 1
        if len(induced):
            induced = induced[buckets[induced].argsort(kind="stable")]
            targets = buckets[induced]
            bounds = np.append(run_start_mask(targets), True).nonzero()[0]
            targets = targets[bounds[:-1]]
            sizes = bounds[1:] - bounds[:-1]
            slots = ranges(heads[targets], sizes)
            order[slots], filled[slots] = induced, True
            heads[targets] += sizes
        if n_scanned == len(order):
            return order
        frontier = order[n_scanned : n_scanned + filled[n_scanned:].argmin()]
        n_scanned += len(frontier)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) ones: L-type forwards, then S-type backwards."""
    forward_order = _induce_pass(text, ~is_s_type, lms_positions)
    return _induce_pass(
        text.max() - text, is_s_type, forward_order[~is_s_type[forward_order]][::-1]
    )[::-1]


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, capped at its limit. Compares eight bytes at a time."""
    blocks = np.ndarray(
        len(text) + 1, "<u8", text.tobytes() + bytes(8), strides=text.itemsize
    ).copy()
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    while len(active):
        active_lcp = lcp[active]
        difference = (
            blocks[left[active] + active_lcp] ^ blocks[right[active] + active_lcp]
        )
        active_lcp += np.bitwise_count((difference - 1) & ~difference) // (
            8 * text.itemsize
        )
        lcp[active] = active_lcp
        active = active[(difference == 0) & (active_lcp < limits[active])]
    return np.minimum(lcp, limits)


def _rank_lms_substrings(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Rank the substrings that run from one LMS position to the next. Equal substrings share a rank."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[
        _induced_sort(
            text, is_s_type, lms_positions[text[lms_positions].argsort(kind="stable")]
        )
    ]
    order = order[order >= 0]
    # The last substring reaches the end of the text and is therefore unique. Length 0 is its sentinel value.
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    equals_previous = (limits > 0) & (
        _compute_lcp_lengths(text, starts[1:], starts[:-1], limits) == limits
    )
    ranks = np.empty(len(order), np.min_scalar_type(np.count_nonzero(~equals_previous)))
    ranks[order] = sizes_to_offsets(~equals_previous)
    return ranks


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of an unsigned integer array, in lexicographic suffix order."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _is_s_type(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if len(lms_positions) > 1:
        ranks = _rank_lms_substrings(text, is_s_type, lms_positions)
        all_unique = int(ranks.max()) + 1 == len(ranks)
        lms_positions = lms_positions[
            ranks.argsort(kind="stable") if all_unique else build_suffix_array(ranks)
        ]
    return _induced_sort(text, is_s_type, lms_positions)


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Build the permuted LCP array: for each position, the LCP of its suffix and its suffix array predecessor.

    Where both suffixes are preceded by the same symbol, the value is one less than at the previous position,
    so only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.append(len(text), suffix_array[:-1])
    is_reducible = np.zeros(len(text), bool)
    is_reducible[1:] = (predecessors[1:] > 0) & (
        text[:-1] == text[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(len(text), np.int64)
    ends[irreducible] = irreducible + _compute_lcp_lengths(
        text,
        irreducible,
        predecessors[irreducible],
        len(text) - np.maximum(irreducible, predecessors[irreducible]),
    )
    return np.maximum.accumulate(ends) - np.arange(len(text))
