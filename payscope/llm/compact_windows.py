"""Compact windows (Peng, Wang and Deng 2023) and verification of candidate passages.

The Cartesian tree of a sequence has the minimum at its root, with subtrees built from the values
to its left and right. A node and the span of its subtree form a compact window: every subsequence
of the span that contains the node has the node's value as its min-hash. A few windows therefore
represent the signatures of all subsequences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from payscope.llm.batches import lengths_to_offsets
from payscope.llm.shingles import previous_occurrences, ngram_hashes

# Prevents floating-point error from rejecting a span that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


class CompactWindows(NamedTuple):
    """Parallel arrays of each window's sequence index, node position, and left and right extent."""

    sequence: np.ndarray
    centre: np.ndarray
    left: np.ndarray
    right: np.ndarray


def build_compact_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Build windows for tree nodes that span at least `width` values. Values must be positive.

    A node's span ends at the nearest smaller values, found for all nodes at once with a sparse
    table of range minima. Extents are capped at `width - 1`, since a longer subsequence is a union
    of ones of length `width`. Nearby equal nodes, as in periodic text, are merged into one window.
    """
    padding = 2 ** (width - 1).bit_length()
    padded = np.pad(np.insert(values, offsets[:-1], 0), padding)
    seq_starts = offsets[:-1] + np.arange(1, len(offsets)) + padding
    minima = [padded]
    while (span := 2 ** (len(minima) - 1)) * 2 < padding:
        minima.append(np.minimum(minima[-1][:-span], minima[-1][span:]))

    # A qualifying node extends at least half the width to one side, which prunes most positions.
    level = (width // 2).bit_length() - 1
    inner = padded[padding:-padding]
    count = len(padded) - 2 * padding
    left_min = minima[level][padding - 2**level :][:count]
    right_min = minima[level][padding + 1 :][:count]
    nodes = (
        np.flatnonzero(((inner < left_min) | (inner <= right_min)) & (inner > 0))
        + padding
    )

    node_values = padded[nodes]
    left = np.zeros_like(nodes)
    right = np.zeros_like(nodes)
    for level, range_min in reversed(list(enumerate(minima))):
        left += (range_min[nodes - left - 2**level] > node_values) * 2**level
        right += (range_min[nodes + right + 1] >= node_values) * 2**level
    is_wide = left + right + 1 >= width
    nodes = nodes[is_wide]
    node_values = node_values[is_wide]
    left = np.minimum(left[is_wide], width - 1)
    right = np.minimum(right[is_wide], width - 1)

    is_boundary = np.ones(len(nodes) + 1, bool)
    is_boundary[1:-1] = (node_values[1:] != node_values[:-1]) | (
        nodes[1:] > (nodes + right)[:-1]
    )
    centres = nodes[is_boundary[:-1]]
    ends = (nodes + right)[is_boundary[1:]]
    seq_ids = np.searchsorted(seq_starts, centres, "right") - 1
    return CompactWindows(
        seq_ids, centres - seq_starts[seq_ids], left[is_boundary[:-1]], ends - centres
    )


def find_similar_spans(
    query: np.ndarray,
    target: np.ndarray,
    width: int,
    threshold: float,
    is_active: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Find spans of at least `width` shingles in `query` that have a similar span in `target`.

    Yields the query start and end, the target start and end, and the Jaccard similarity. Each span
    is first scored whole, from its first shared shingle to its last. If it is below the threshold,
    it is split at its gaps and the segments are retried. If the per-word mask `is_active` is given,
    segments with no active word are skipped.
    """
    if len(query) < width or not len(target):
        return
    if np.array_equal(query, target):
        yield 0, len(query), 0, len(query), 1.0
        return
    order = target.argsort(kind="stable")
    sorted_target = target[order]
    target_positions = order.take(sorted_target.searchsorted(query), mode="clip")
    shared_positions = (target[target_positions] == query).nonzero()[0]
    if (
        not len(shared_positions)
        or shared_positions[-1] - shared_positions[0] + 1 < width
    ):
        return
    stack = [shared_positions]
    query_prev = previous_occurrences(query)
    first_positions = None
    while stack:
        if not len(segment := stack.pop()):
            continue
        start, end = segment.item(0), segment.item(-1) + 1
        if end - start < width:
            continue
        if (
            is_active is not None
            and not is_active[start : end + len(is_active) - len(query)].any()
        ):
            continue
        set_size = np.count_nonzero(query_prev[start:end] < start)
        match = None
        if np.count_nonzero(query_prev[segment] < start) / set_size >= threshold:
            if first_positions is None:
                first_positions = order[sorted_target.searchsorted(target)]
                target_prev = previous_occurrences(target)
            in_segment = np.zeros(len(target), bool)
            in_segment[target_positions[segment]] = True
            positions = in_segment[first_positions].nonzero()[0]
            match = _find_matching_span(
                positions, target_prev, int(set_size), width, threshold
            )
        if match:
            yield start, end, *match
        elif len(segment) < end - start:
            stack += _split_candidate_segments(
                segment, target_positions[segment], threshold
            )
        else:
            for run_start, run_end, target_start in _find_exact_runs(
                query[start:end], target, width
            ):
                yield start + run_start, start + run_end, target_start, target_start + run_end - run_start, 1.0


def _find_matching_span(
    positions: np.ndarray,
    target_prev: np.ndarray,
    set_size: int,
    width: int,
    threshold: float,
) -> tuple[int, int, float] | None:
    """Return the start, end and similarity of a target span that matches a shingle set, or None.

    Takes the `positions` of the set's members in the target, the target's `previous_occurrences`,
    and the size of the set. Scores the whole span and the segments obtained by splitting at its
    gaps, and picks the most similar.
    """
    best, stack = None, [positions]
    while stack:
        segment = stack.pop()
        min_similarity = best[2] if best else threshold
        start, end = segment.item(0), segment.item(-1) + 1
        if len(segment) / set_size < min_similarity or end - start < threshold * width:
            continue
        n_shared = int(np.count_nonzero(target_prev[segment] < start))
        if n_shared / set_size < min_similarity:
            continue
        similarity = n_shared / (
            set_size + int(np.count_nonzero(target_prev[start:end] < start)) - n_shared
        )
        if similarity >= min_similarity:
            best = start, end, similarity
        if len(segment) < end - start:
            stack += _split_at_widest_gap(segment)
    return best


def _find_exact_runs(
    query: np.ndarray, target: np.ndarray, width: int
) -> Iterator[tuple[int, ...]]:
    """Yield the query start, query end and target start of exact matches at least `width` long."""
    query_hashes = ngram_hashes(query, width)
    target_hashes, first_positions = np.unique(
        ngram_hashes(target, width), return_index=True
    )
    positions = np.flatnonzero(_isin_sorted(query_hashes, target_hashes))
    pairs = np.column_stack(
        [
            positions,
            first_positions[np.searchsorted(target_hashes, query_hashes[positions])],
        ]
    )
    for run in np.split(
        pairs, np.flatnonzero((np.diff(pairs, axis=0) != 1).any(axis=1)) + 1
    ):
        if len(run):
            yield int(run[0, 0]), int(run[-1, 0]) + width, int(run[0, 1])


def _split_candidate_segments(
    positions: np.ndarray, target_positions: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Split positions around the longest segment whose gaps in both sequences allow the threshold.

    The widest gap may be inside that segment, so it is used only if the segment covers everything.
    """
    run_ends = (positions[1:] - positions[:-1] > 1).nonzero()[0]
    splits = run_ends + 1
    gaps = (
        positions[splits]
        - positions[run_ends]
        + np.maximum(target_positions[splits] - target_positions[run_ends], 1)
        - 2
    )
    bounds = np.concatenate([[0], splits, [len(positions)]])
    gap_penalty = threshold * lengths_to_offsets(gaps)
    match_score = (1 - threshold) * bounds
    start_scores = match_score[:-1] - gap_penalty
    end_scores = match_score[1:] - gap_penalty
    suffix_max = np.maximum.accumulate(end_scores[::-1])[::-1]
    ends = bounds[
        (-suffix_max).searchsorted(ROUNDING_TOLERANCE - start_scores, "right")
    ]
    best = (positions[ends - 1] - positions[bounds[:-1]]).argmax()
    start, end = bounds.item(best), ends.item(best)
    if end - start == len(positions):
        return _split_at_widest_gap(positions)
    return [positions[:start], positions[start:end], positions[end:]]


def _split_at_widest_gap(positions: np.ndarray) -> list[np.ndarray]:
    gaps = positions[1:] - positions[:-1]
    widest = (gaps == gaps[gaps.argmax()]).nonzero()[0]
    split_idx = widest[len(widest) // 2] + 1
    return [positions[:split_idx], positions[split_idx:]]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
