"""Prediction by partial matching (PPM) with static counts (Cleary and Witten 1984; Moffat 1990).

An n-gram packs a byte and its preceding context into one integer, with that byte least significant.
Masking the high bytes shortens the context, so each context tree level is a sorted n-gram array.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payscope.llm.batches import SLICE_BYTES, flatten_bytes

MAX_CONTEXT_ORDER = 6


class ContextLevel(NamedTuple):
    """The contexts of one order and their next-byte statistics."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: the total next-byte count, the number of distinct next bytes, and the total
    # count of those same bytes in the context one order lower.
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


def iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded batches with per-batch text offsets.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    for batch_start in range(0, len(data), SLICE_BYTES):
        ngrams = byte_windows[batch_start : batch_start + SLICE_BYTES].astype(np.int64)
        for position in range(order):
            pad_idx = offsets[:-1][np.diff(offsets) > position] + position - batch_start
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]] |= ~_byte_mask(
                position + 1
            )
        yield ngrams & _byte_mask(order + 1), np.clip(
            offsets - batch_start, 0, len(ngrams)
        )


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the levels for contexts of 0 to `order` bytes from the highest-order n-gram counts."""
    levels: list[ContextLevel] = []
    for depth in range(order + 1):
        level_ngrams, inverse = np.unique(
            ngrams & _byte_mask(depth + 1), return_inverse=True
        )
        level_counts = np.bincount(inverse, counts)
        contexts, starts, n_distinct = np.unique(
            level_ngrams >> 8, return_index=True, return_counts=True
        )
        parent_counts = level_counts
        if levels:
            parent_counts = levels[-1].counts[
                np.searchsorted(levels[-1].grams, level_ngrams & _byte_mask(depth))
            ]
        totals = np.add.reduceat(level_counts, starts)
        excluded = np.add.reduceat(parent_counts, starts)
        levels.append(
            ContextLevel(
                level_ngrams, level_counts, contexts, totals, n_distinct, excluded
            )
        )
    return levels


def code_lengths(levels: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Compute the exact code length, in bits, of the last byte of each n-gram.

    A context that has not seen the byte escapes to the next lower order, with an escape count equal
    to its number of distinct bytes (method C). Those bytes are then excluded, so that all 256
    probabilities sum to one. Below order 0, the unseen bytes are uniformly distributed.
    """
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(levels))):
        keys = ngrams[pending] & _byte_mask(depth + 1)
        context_idx, has_context = _search_sorted(level.contexts, keys >> 8)
        ngram_idx, has_ngram = _search_sorted(level.grams, keys)
        count = np.where(has_ngram, level.counts[ngram_idx], level.kinds[context_idx])
        total = level.totals[context_idx] - excluded[pending] + level.kinds[context_idx]
        bits[pending[has_context]] += np.log2(total[has_context] / count[has_context])
        excluded[pending] = level.excluded[context_idx] * has_context
        pending = pending[~has_ngram]
    bits[pending] += np.log2(256 - levels[0].kinds[0])
    return bits


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1
