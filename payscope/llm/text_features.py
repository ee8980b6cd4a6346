"""Texts as sparse vectors of hashed word features, computed inside tasks."""

import string
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payscope.llm.batches import parent_indices

_DIVERSITY_BINS = 8


class SparseFeatures(NamedTuple):
    """One sparse vector per text: its buckets and their values, with the offsets of the texts."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.buckets] * self.values
        return np.bincount(
            parent_indices(self.offsets), products, len(self.offsets) - 1
        )


def extract_text_features(texts: pa.Array, n_buckets: int) -> SparseFeatures:
    """Every word counts as itself, two of its beginnings and its ending with any punctuation.

    A feature's value is the root of its share of the words, so length does not change the scale.
    Two more features of value 1 name the text's class of length and of variety in its words. They
    are all that a null or empty text has.
    """
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = pieces.flatten().dictionary_encode()
    is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[
        coded.indices.to_numpy()
    ]
    codes = coded.indices.to_numpy()[is_word]
    text = parent_indices(pieces.offsets.to_numpy())[is_word]
    n_words = np.bincount(text, minlength=len(texts))
    distinct, _ = np.unique(text * len(coded.dictionary) + codes, return_counts=True)
    n_distinct = np.bincount(distinct // len(coded.dictionary), minlength=len(texts))

    spelled = pc.utf8_lower(coded.dictionary)
    bare = pc.ascii_trim(spelled, string.punctuation)
    cut = pc.utf8_slice_codeunits
    views = [bare, cut(bare, 0, 4), cut(bare, 0, 6), cut(spelled, -2)]
    keys = [
        text * n_buckets + _hash_to_buckets(v, seed, n_buckets)[codes]
        for seed, v in enumerate(views)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    values = np.sqrt(counts / n_words[keys // n_buckets])

    classes = [
        np.frexp(n_words)[1],
        _DIVERSITY_BINS * n_distinct // np.maximum(n_words, 1),
    ]
    named = [pa.array(numbers).cast(pa.string()) for numbers in classes]
    profile = [
        _hash_to_buckets(names, seed, n_buckets)
        for seed, names in enumerate(named, len(views))
    ]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * n_buckets)
    fronts = np.repeat(offsets[:-1], len(profile))
    return SparseFeatures(
        np.insert(keys % n_buckets, fronts, np.ravel(profile, "F")).astype(np.int32),
        np.insert(values, fronts, 1).astype(np.float32),
        offsets + np.arange(len(offsets)) * len(profile),
    )


def _hash_to_buckets(names: pa.Array, seed: int, n_buckets: int) -> np.ndarray:
    coded = names.cast(pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, distinct, repeat(seed)), np.int64)
    return (hashes % n_buckets)[coded.indices.to_numpy()]
