"""Hashing words and runs of words inside tasks. A-Z is lower-cased, and nothing else changes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payscope.llm.batches import lengths_to_offsets, positions

# An odd number with well-spread bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, with the offsets of the texts. A null text has no words."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = pieces.flatten().cast(pa.large_binary()).dictionary_encode()
    spellings = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    # White space at either end of a text leaves an empty piece there.
    is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[codes]
    return (
        hashes[codes[is_word]],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` word hashes."""
    count = max(len(words) - width + 1, 0)
    words = words.astype(np.uint64, copy=False)
    hashes = np.zeros(count, np.uint64)
    for place in range(width):
        hashes += words[place : place + count]
        hashes *= _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text in order, with offsets.

    A text of fewer than `width` words is one shingle, and a text without words has none.
    """
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    counts = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    starts = offsets[:-1] + np.arange(len(counts)) * (width - 1)
    return ngram_hashes(padded, width)[positions(starts, counts)], lengths_to_offsets(
        counts
    )


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """For each hash, the last place before it that holds the same one, or -1."""
    order = hashes.argsort(kind="stable")
    ordered = hashes[order]
    previous = np.full(len(hashes), -1)
    again = (ordered[1:] == ordered[:-1]).nonzero()[0]
    previous[order[again + 1]] = order[again]
    return previous


def permutation_multipliers(count: int, seed: int) -> np.ndarray:
    """Odd factors. Multiplying by one of them permutes the 32-bit numbers."""
    factors = [
        xxhash.xxh32_intdigest(f"{seed}:{number}".encode()) | 1
        for number in range(count)
    ]
    return np.array(factors, np.uint32)
