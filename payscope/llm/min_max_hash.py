"""Min-max hash signatures (Ji, Li, Yan, Tian and Zhang 2013) and their LSH band keys.

Each permutation gives two samples of a set, its minimum and its maximum. Each matches between two
sets with probability equal to their Jaccard similarity, and the two are slightly anti-correlated,
so half as many permutations give an unbiased signature with lower variance.
"""

import math

import numpy as np

from payscope.llm.shingles import ngram_hashes

BAND_PERMUTATIONS = 3

# Shingles are permuted in chunks of this size to bound memory use regardless of text length.
_SHINGLE_CHUNK_SIZE = 2_048


def required_band_count(similarity: float, false_negative_rate: float) -> int:
    """Return the number of bands needed to meet `false_negative_rate` at the given similarity."""
    band_match_prob = similarity ** (2 * BAND_PERMUTATIONS)
    return (
        1
        if band_match_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
    )


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum and maximum of a shingle set under each permutation, as two columns."""
    signature = np.zeros((len(multipliers), 2), np.uint32)
    min_hashes, max_hashes = signature.T
    min_hashes[:] = np.iinfo(np.uint32).max
    for start in range(0, len(shingles), _SHINGLE_CHUNK_SIZE):
        permuted = np.multiply.outer(
            multipliers, shingles[start : start + _SHINGLE_CHUNK_SIZE].astype(np.uint32)
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return signature


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Hash every `BAND_PERMUTATIONS` consecutive min-max pairs into one 64-bit key, in order."""
    band_width = 2 * BAND_PERMUTATIONS
    return ngram_hashes(signatures.ravel(), band_width)[::band_width].astype(np.int64)
