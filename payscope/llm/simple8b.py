"""Simple-8b word-aligned encoding (Anh and Moffat 2010) of 32-bit ids in independent blocks.

The top four bits of a 64-bit word select how many equal-width values are packed into the other 60,
least significant first. Each word holds as many values as fit, without padding.

One large id would widen every slot in its word, so ids >= `FIRST_ESCAPED` are escaped. A block
stores one code per id (0 for an escape, otherwise id + 1), followed by the escaped ids minus
`FIRST_ESCAPED`. Blocks start on word boundaries, so given their offsets, any number of blocks can
be decoded together, one selector at a time.
"""

from itertools import pairwise

import numpy as np

from payscope.llm.batches import lengths_to_offsets, positions

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

FIRST_ESCAPED = 2**15 - 1
_PAYLOAD_BITS = 60


def encode_blocks(
    ids: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of ids and return the packed words and each block's word offset."""
    escape_idx = np.flatnonzero(ids >= FIRST_ESCAPED)
    codes = ids + np.uint32(1)
    codes[escape_idx] = 0
    escape_offsets = np.searchsorted(escape_idx, block_offsets)
    ends = np.repeat(block_offsets[1:], np.diff(escape_offsets))
    return pack(
        np.insert(codes, ends, ids[escape_idx] - FIRST_ESCAPED),
        block_offsets + escape_offsets,
    )


def decode_blocks(
    words: np.ndarray, block_offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode consecutive blocks into ids, given each block's word offset and id count."""
    values, value_offsets = unpack(words)
    bounds = value_offsets[block_offsets]
    escape_idx = positions(bounds[:-1] + lengths, np.diff(bounds) - lengths)
    codes = np.delete(values, escape_idx)
    ids = codes - np.uint32(1)
    ids[codes == 0] = values[escape_idx] + np.uint32(FIRST_ESCAPED)
    return ids


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack values greedily, starting a new word at each block. Vectorized across blocks."""
    densest = _densest_selectors(values)
    counts = np.array(COUNTS)
    tail_selectors = np.searchsorted(-counts, -np.arange(COUNTS[0] + 1))
    selector_by_pos = np.full(len(values), len(COUNTS), np.uint8)
    pos, ends = block_offsets[:-1], block_offsets[1:]
    while (is_active := pos < ends).any():
        pos, ends = pos[is_active], ends[is_active]
        selectors = np.maximum(
            densest[pos], tail_selectors[np.minimum(ends - pos, COUNTS[0])]
        )
        selector_by_pos[pos] = selectors
        pos = pos + counts[selectors]

    value_offsets = np.flatnonzero(selector_by_pos < len(COUNTS))
    selectors = selector_by_pos[value_offsets]
    words = np.empty(len(value_offsets), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        idx = np.flatnonzero(selectors == selector)
        packed = np.full(len(idx), selector << _PAYLOAD_BITS, np.uint64)
        starts = value_offsets[idx]
        for slot in range(COUNTS[selector]):
            packed |= values[slot:][starts].astype(np.uint64) << slot * WIDTHS[selector]
        words[idx] = packed
    return words, np.searchsorted(value_offsets, block_offsets)


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and the offset at which each word's values start."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(np.array(COUNTS)[selectors])
    values = np.empty(value_offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        packed, starts = words[idx], value_offsets[idx]
        for slot in range(COUNTS[selector]):
            values[slot:][starts] = (packed >> slot * width & 2**width - 1).astype(
                np.uint32
            )
    return values, value_offsets


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    capacity_by_bits = [COUNTS[np.searchsorted(WIDTHS, bits)] for bits in range(33)]
    # Maximum number of values a word can hold if it includes the next `count` values.
    capacity = np.array(capacity_by_bits, np.uint8)[np.frexp(values)[1]]
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for count, next_count in pairwise(reversed(COUNTS)):
        capacity = np.minimum(
            capacity[: count - next_count], capacity[next_count - count :]
        )
        selectors[: len(capacity)] -= capacity >= next_count
    return selectors
