"""Candidate filtering for near-duplicate passages among sequences that share a span's shingles.

Two spans can only be similar where nearly all their shingles are shared. This check is cheap and
prunes most candidates with no false negatives. Edited copies of a text share long runs in the same
order, so their similarity can be bounded using only the run boundaries.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from payscope.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    positions,
    run_offsets,
)
from payscope.llm.compact_windows import ROUNDING_TOLERANCE
from payscope.llm.shingles import previous_occurrences

# Number of (candidate, shingle) pairs evaluated per batch.
_PAIRS_PER_BATCH = 2**19

# Number of a span's shingle groups tested per batch.
_GROUPS_PER_BATCH = 24

# Allows for rounding error in a bound that is accumulated over all candidates.
_TOLERANCE = 0.01


class SharedRuns(NamedTuple):
    """Runs of shingles a span shares with candidates, sorted by candidate (`holder`) and `start`.

    `there` is the run's offset among the candidate's distinct shingles. A shingle that is repeated
    in the candidate (`recurs`) forms its own run.
    """

    holder: np.ndarray
    start: np.ndarray
    end: np.ndarray
    there: np.ndarray
    recurs: np.ndarray


def find_dense_ranges(
    is_shared: np.ndarray,
    is_first: np.ndarray,
    offsets: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of ranges with enough shared shingles to be a duplicate passage.

    `offsets` delimits the sequences, and `is_first` marks a shingle's first occurrence in each.
    """
    sizes = np.diff(offsets)
    shared_idx = is_shared.nonzero()[0]
    counts = np.diff(shared_idx.searchsorted(offsets))
    prefix_counts = lengths_to_offsets(is_shared | is_first)
    n_preceding = prefix_counts[shared_idx] - prefix_counts[offsets[:-1]].repeat(counts)
    # Shift each sequence's scores below all earlier ones so no range crosses a sequence boundary.
    shift = (2 * offsets[:-1] + sizes + np.arange(len(sizes))).repeat(counts)
    scores = positions(0, counts) - threshold * n_preceding - shift
    suffix_max = np.maximum.accumulate((scores + (1 - threshold))[::-1])[::-1]
    ends = (
        shared_idx[(-suffix_max).searchsorted(ROUNDING_TOLERANCE - scores, "right") - 1]
        + 1
    )
    is_wide = ends - shared_idx >= width
    starts = shared_idx[is_wide]
    ends = np.maximum.accumulate(ends[is_wide])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1] - width + 1) | (
        np.diff(shift[is_wide]) > 0
    )
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


class ShingleSpan:
    """A span of consecutive `shingles`. `is_open` marks the words not yet covered by a passage."""

    def __init__(
        self, shingles: np.ndarray, is_open: np.ndarray, width: int, threshold: float
    ):
        self.shingles = shingles
        self.is_open = is_open.copy()
        self.width, self.threshold = width, threshold
        self.min_words = width + len(is_open) - len(shingles)
        self.is_first = previous_occurrences(shingles) < 0

    def needed_circles(
        self, group_ids: np.ndarray, group_sizes: np.ndarray
    ) -> list[int]:
        """Select shingle groups so that every passage with an uncovered word includes at least one.

        Takes each shingle's group id and the number of sequences containing it (0 if none is
        earlier). Small groups are preferred: the largest are skipped as long as the skipped groups
        cannot form such a passage on their own.
        """
        bounds = run_offsets(group_ids, group_sizes)
        is_shared = group_sizes[bounds[:-1]] > 0
        start = bounds[:-1][is_shared]
        end = bounds[1:][is_shared]
        run_groups = list(
            zip(group_sizes[start].tolist(), group_ids[start].tolist(), strict=True)
        )
        ranked = sorted(set(run_groups), reverse=True)
        rank_by_group = {group: rank for rank, group in enumerate(ranked)}
        ranks = np.array([rank_by_group[group] for group in run_groups])
        can_form_passage = self._passage_test(start, end)
        required, skipped = [], np.zeros(len(ranks), bool)
        for batch_start in range(0, len(ranked), _GROUPS_PER_BATCH):
            pending = np.arange(
                batch_start, min(batch_start + _GROUPS_PER_BATCH, len(ranked))
            )
            while len(pending):
                # A required group stays required regardless of which others are skipped first.
                members = ranks == pending[:, None]
                is_required = can_form_passage(skipped | members)
                required += pending[is_required].tolist()
                if len(pending := pending[~is_required]):
                    skip_masks = skipped | np.logical_or.accumulate(
                        members[~is_required]
                    )
                    n_skippable = len(pending) - np.count_nonzero(
                        can_form_passage(skip_masks)
                    )
                    skipped = skip_masks[n_skippable - 1]
                    pending = pending[n_skippable:]
        return [ranked[rank][1] for rank in sorted(required)]

    def promising(
        self, is_shared: np.ndarray, get_viable_mask: Callable[[], np.ndarray]
    ) -> Iterator[int]:
        """Yield the indices of the `is_shared` rows that could cover a still-uncovered word.

        Whenever more words are covered, `get_viable_mask` is called to prune the remaining rows.
        """
        rows = np.arange(len(is_shared))
        could_match = self._could_be_alike(is_shared)
        is_eligible = could_match & self._has_few_strangers(is_shared)
        while len(rows):
            has_uncovered = self._has_open_word()
            rows = rows[(is_eligible[rows] & has_uncovered).any(axis=1)]
            gains = np.count_nonzero(could_match[rows] & has_uncovered, axis=1)
            n_uncovered = np.count_nonzero(self.is_open)
            for best in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]:
                yield int(rows[best])
                gains[best] = 0
                if np.count_nonzero(self.is_open) < n_uncovered:
                    break
            rows = rows[gains > 0]
            if not len(rows) or not self.is_open.any():
                return
            rows = rows[get_viable_mask()[rows]]

    def hopeful_runs(self, runs: SharedRuns) -> SharedRuns:
        """Keep runs of candidates whose gaps on both sides allow a passage with an uncovered word.

        A passage extends from one run to another, and its match spans some of the runs in between.
        This assumes each shared shingle occurs once and in the same order, so candidates that
        violate the assumption are always kept.
        """
        seq_ids, start, end, seq_start, is_repeated = runs
        if not len(seq_ids):
            return runs
        lengths = end - start
        n_distinct = lengths_to_offsets(self.is_first)
        keep_mask = is_repeated.copy()
        keep_mask[1:] |= (seq_ids[1:] == seq_ids[:-1]) & (
            seq_start[1:] < (seq_start + lengths)[:-1]
        )

        # Split intersection - `threshold` * union into one term for each end of the passage.
        n_shared = lengths_to_offsets(lengths)[:-1]
        margin = n_shared - self.threshold * (seq_start - n_shared)
        start_term = (
            _grouped_reverse_cummax(-margin, seq_ids)
            + self.threshold * n_distinct[start]
        )
        end_term = (
            _grouped_cummax(margin + lengths, seq_ids)
            - self.threshold * n_distinct[end]
        )

        stride = len(self.is_open) + self.width
        overlap = self.min_words - self.width
        uncovered_idx = np.where(
            self.is_open, np.arange(len(self.is_open)), len(self.is_open)
        )
        next_uncovered = np.minimum.accumulate(uncovered_idx[::-1])[::-1]
        min_end = np.maximum(start + self.width, next_uncovered[start] + 1 - overlap)
        end_run = np.searchsorted(seq_ids * stride + end, seq_ids * stride + min_end)
        upper_bound = (
            start_term
            + np.append(_grouped_reverse_cummax(end_term, seq_ids), 0)[end_run]
        )
        keep_mask |= (np.append(seq_ids, -1)[end_run] == seq_ids) & (
            upper_bound >= -_TOLERANCE
        )
        is_viable = (
            np.bincount(seq_ids[keep_mask], minlength=seq_ids[-1] + 1)[seq_ids] > 0
        )
        return SharedRuns(*(column[is_viable] for column in runs))

    def _passage_test(
        self, start: np.ndarray, end: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a row-wise predicate for whether the selected runs could cover an uncovered word."""
        costs = self.threshold * lengths_to_offsets(self.is_first)
        start_cost, end_cost = costs[start], costs[end]
        gains = (1 - self.threshold) * (end - start) + end_cost - start_cost
        window_starts = np.append(
            self._has_open_word().nonzero()[0], len(self.shingles)
        )
        min_end = window_starts[window_starts.searchsorted(start)] + self.width
        last_start = min_end.searchsorted(end, "right") - 1
        is_valid_end = last_start >= 0

        def can_form_passage(is_selected: np.ndarray) -> np.ndarray:
            totals = (is_selected * gains).cumsum(axis=1)
            start_scores = np.where(is_selected, totals - (gains + start_cost), np.inf)
            prefix_min = np.minimum.accumulate(start_scores, axis=1).take(
                last_start, axis=1
            )
            return (
                is_selected
                & is_valid_end
                & (totals - prefix_min >= end_cost - ROUNDING_TOLERANCE)
            ).any(axis=1)

        return can_form_passage

    def _has_open_word(self) -> np.ndarray:
        prefix_counts = lengths_to_offsets(self.is_open)
        return prefix_counts[self.min_words :] > prefix_counts[: -self.min_words]

    def _has_few_strangers(self, is_shared: np.ndarray) -> np.ndarray:
        """Check, per window of `width` shingles, if the span's distinct shared shingles can offset
        the window's unshared ones. Periodic text has few, however many positions they occupy.
        """
        cum_unshared = np.cumsum(self.is_first & ~is_shared, axis=1, dtype=np.int32)
        n_unshared = cum_unshared[:, self.width - 1 :].copy()
        n_unshared[:, 1:] -= cum_unshared[:, : -self.width]
        n_shared = np.count_nonzero(self.is_first & is_shared, axis=1, keepdims=True)
        return n_unshared <= n_shared * (1 / self.threshold - 1) + ROUNDING_TOLERANCE

    def _could_be_alike(self, is_shared: np.ndarray) -> np.ndarray:
        """Check if each window of `width` shingles lies between two shared shingles whose range
        meets the threshold. Unshared shingles are counted once, as in a set."""
        gains = is_shared - self.threshold * (is_shared | self.is_first)
        totals = np.cumsum(gains, axis=-1)
        prefix_min = np.minimum.accumulate(
            np.where(is_shared, totals - gains, np.inf), axis=-1
        )
        suffix_max = np.maximum.accumulate(
            np.where(is_shared, totals, -np.inf)[..., ::-1], axis=-1
        )
        suffix_max = suffix_max[..., ::-1][..., self.width - 1 :]
        return (
            suffix_max >= prefix_min[..., : suffix_max.shape[-1]] - ROUNDING_TOLERANCE
        )


class InvertedIndex:
    """An inverted index from shingles to their positions in a list of sequences."""

    def __init__(self, sequences: Sequence[np.ndarray]):
        shingles = np.concatenate(sequences)
        seq_ids = parent_indices(lengths_to_offsets(list(map(len, sequences))))
        order = shingles.argsort()
        bounds = run_offsets(shingles[order])
        self.known = shingles[order[bounds[:-1]]]
        codes = parent_indices(bounds)

        # Index each sequence's distinct shingles in order of first occurrence.
        order = np.sort((codes << 32) + order) & (2**32 - 1)
        bounds = run_offsets(codes, seq_ids[order])
        counts, encoded = np.zeros((2, len(shingles)), np.int64)
        counts[order[bounds[:-1]]], encoded[order] = bounds[1:] - bounds[:-1], codes
        first_idx = counts.nonzero()[0]
        self.numbers = seq_ids[first_idx]
        self.recurs = counts[first_idx] > 1
        codes = encoded[first_idx]
        self.places = positions(0, np.bincount(self.numbers))
        extends_run = (self.places[1:] > 0) & ~(self.recurs[1:] | self.recurs[:-1])
        self.starts = _NeighbourIndex(
            codes, np.concatenate([[-1], np.where(extends_run, codes[:-1], -1)])
        )
        self.ends = _NeighbourIndex(
            codes, np.concatenate([np.where(extends_run, codes[1:], -1), [-1]])
        )

    def worth_comparing(self, span: ShingleSpan, n_sequences: int) -> Iterator[int]:
        """Yield candidates among the first `n_sequences` that could cover a still-uncovered word."""
        runs = self._shared_runs(span.shingles, n_sequences)
        batch_size = max(1, _PAIRS_PER_BATCH // len(span.shingles))
        while len((runs := span.hopeful_runs(runs)).holder):
            split = np.searchsorted(
                runs.holder, (runs.holder[0] // batch_size + 1) * batch_size
            )
            yield from _rank_candidates(
                span, SharedRuns(*(column[:split] for column in runs))
            )
            runs = SharedRuns(*(column[split:] for column in runs))

    def _shared_runs(self, shingles: np.ndarray, n_sequences: int) -> SharedRuns:
        """Find runs shared with the first `n_sequences`. Cost scales with runs, not shingles."""
        codes = np.searchsorted(self.known, shingles)
        codes[self.known.take(codes, mode="clip") != shingles] = -1

        padded = np.concatenate([[-1], codes, [-1]])
        first_idx, starts = self.starts.find(codes, padded[:-2])
        last_idx, ends = self.ends.find(codes, padded[2:])
        n_entries = self.numbers.searchsorted(n_sequences)
        valid_starts = (first_idx < n_entries).nonzero()[0]
        valid_ends = (last_idx < n_entries).nonzero()[0]
        order = valid_starts[
            (
                (self.numbers[first_idx[valid_starts]] << 32) + starts[valid_starts]
            ).argsort()
        ]
        first_idx = first_idx[order]
        starts = starts[order]
        ends = np.sort(
            (self.numbers[last_idx[valid_ends]] << 32) + ends[valid_ends] + 1
        ) & (2**32 - 1)
        return SharedRuns(
            self.numbers[first_idx],
            starts,
            ends,
            self.places[first_idx],
            self.recurs[first_idx],
        )


class _NeighbourIndex:
    """Shingle codes indexed by their neighbour on one side, with -1 meaning no neighbour."""

    def __init__(self, codes: np.ndarray, neighbours: np.ndarray):
        pairs = (codes << 32) + neighbours + 1
        self.entries = pairs.argsort()
        pairs = pairs[self.entries]
        self.by_code = lengths_to_offsets(np.bincount(codes))
        self.by_pair = run_offsets(pairs)
        self.pairs = pairs[self.by_pair[:-1]]

    def find(
        self, codes: np.ndarray, neighbours: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return entries that match a code but not its neighbour, and each one's index in `codes`."""
        indices = (codes >= 0).nonzero()[0]
        codes = codes[indices]
        neighbours = neighbours[indices]
        pairs = (codes << 32) + neighbours + 1
        pair_idx = self.pairs.searchsorted(pairs)
        is_known = (self.pairs.take(pair_idx, mode="clip") == pairs) & (neighbours >= 0)
        starts = np.concatenate(
            [self.by_code[codes], self.by_pair[pair_idx + is_known]]
        )
        counts = (
            np.concatenate([self.by_pair[pair_idx], self.by_code[codes + 1]]) - starts
        )
        return self.entries[positions(starts, counts)], np.concatenate(
            [indices] * 2
        ).repeat(counts)


def _rank_candidates(span: ShingleSpan, runs: SharedRuns) -> Iterator[int]:
    bounds = run_offsets(runs.holder)
    seq_ids = runs.holder[bounds[:-1]]
    rows = parent_indices(bounds)
    is_shared = np.zeros((len(seq_ids), len(span.shingles)), bool)
    lengths = runs.end - runs.start
    is_shared.ravel()[positions(rows * len(span.shingles) + runs.start, lengths)] = True

    def get_viable_mask() -> np.ndarray:
        return (
            np.bincount(span.hopeful_runs(runs).holder, minlength=seq_ids[-1] + 1)[
                seq_ids
            ]
            > 0
        )

    for row in span.promising(is_shared, get_viable_mask):
        yield int(seq_ids[row])


def _grouped_cummax(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the cumulative maximum within each group. `groups` must be sorted ascending."""
    shift = groups * float(math.ceil(values.max() - values.min() + 1))
    return np.maximum.accumulate(values + shift) - shift


def _grouped_reverse_cummax(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return _grouped_cummax(values[::-1], -groups[::-1])[::-1]
