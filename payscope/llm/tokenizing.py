"""Cached tokenization with a `tokenizers` file, several times faster than encoding each text.

Most tokenizers pre-tokenize text into words, and most words in a corpus are repeats. Texts are
therefore split into fragments at boundaries the tokenizer already uses, and each worker caches the
encoded fragments. Words of plain Latin letters need no further splitting and are passed directly to
the tokenizer's model. Each optimization is first validated on a probe text of edge cases, and is
disabled if it changes the tokenizer's output.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Container
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from payscope.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    positions,
)

# A worker clears its fragment cache once it exceeds this size.
CACHE_BYTES = 56 * 2**20

# The cache is direct-mapped: each fragment is keyed by a 128-bit hash that selects a single slot.
# On a slot collision, the evicted fragment is simply re-encoded the next time it appears.
_SLOTS = 2**23

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

_PROBE_TEXT = (
    "  It's 1234.5, e.g. one word;two words?! I'll stop:\n\nNext\tline \r\n e\u0301te\u0301 ΟΔΟΣ."
    "Σ façade.'s 漢字 🙂,\u00a0 \nend\u2003  a... \x0b\x0c b "
)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets. The optional `spans` hold
    each token's start and end character positions within its text."""

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None = None

    def ended_with(self, end_id: int) -> "Tokens":
        """Return the tokens with `end_id` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_encoder(
    spark: SparkSession, path: str, with_spans: bool = False
) -> Callable[[pa.Array], Tokens]:
    """Return a function that encodes texts on executors without adding special tokens.

    Nulls are treated as empty strings. The tokenizer file is read on the driver and broadcast, so
    executors do not need access to it.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> Tokens:
        # Workers reuse broadcast values across tasks, which also preserves the fragment cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = FragmentEncoder(
                worker_state["definition"], with_spans
            )
        return worker_state["encoder"].encode(texts)

    return encode


class FragmentEncoder:
    """Caching encoder whose ids and spans match full-text encoding with no truncation or padding."""

    def __init__(self, definition: str, with_spans: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        # Calling the model directly loses character offsets, so skip that fast path for spans.
        self.cuts_words, self.spelling = True, (
            {} if with_spans else self._model_spelling()
        )
        if not self._passes_probe():
            self.spelling = {}
            self.cuts_words = self._passes_probe()

    def encode(self, texts: pa.Array) -> Tokens:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_boundary[1:-1] = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        codes = fragments.indices.to_numpy()
        text_starts = np.searchsorted(boundaries, offsets)

        entries = self._entries_of(fragments.dictionary.to_numpy(zero_copy_only=False))
        cache_offsets = np.frombuffer(self._bounds, np.int64)
        lengths = (cache_offsets[entries + 1] - cache_offsets[entries])[codes]
        token_indices = positions(cache_offsets[entries][codes], lengths)
        tokens = Tokens(
            np.frombuffer(self._ids, np.uint32)[token_indices],
            lengths_to_offsets(lengths)[text_starts],
        )
        if not self._with_spans:
            return tokens
        n_chars = pc.utf8_length(
            fragments.dictionary.view(pa.large_string())
        ).to_numpy()
        char_offsets = lengths_to_offsets(n_chars[codes])
        shifts = (
            char_offsets[:-1]
            - np.repeat(char_offsets[text_starts[:-1]], np.diff(text_starts))
        ).astype(np.int32)
        spans = (
            np.frombuffer(self._spans, np.int32)
            .reshape(-1, 2)
            .take(token_indices, axis=0)
        )
        return tokens._replace(spans=spans + np.repeat(shifts, lengths)[:, None])

    def _entries_of(self, fragments: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and caching any misses."""
        buffers = (self._hashes, self._bounds, self._ids, self._spans)
        if sum(len(buffer) * buffer.itemsize for buffer in buffers) > CACHE_BYTES:
            self._forget()
        digests = b"".join(map(xxhash.xxh3_128_digest, fragments))
        hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
        slots = hashes[:, 0] % _SLOTS
        entries = self._slots[slots]
        cached_hashes = (
            np.frombuffer(self._hashes, np.int64).reshape(-1, 2).take(entries, axis=0)
        )
        misses = np.flatnonzero(
            (cached_hashes[:, 0] != hashes[:, 0])
            | (cached_hashes[:, 1] != hashes[:, 1])
        )
        entries[misses] = self._slots[slots[misses]] = (
            len(self._bounds) - 1 + np.arange(len(misses))
        )
        self._hashes.frombytes(hashes[misses].tobytes())
        self._learn(fragments[misses])
        return entries

    def _learn(self, fragments: np.ndarray) -> None:
        tokenize = self._tokenizer.model.tokenize
        for fragment in fragments:
            text = fragment.decode(errors="replace")
            if self.spelling and _PLAIN_WORD.fullmatch(text):
                self._ids.fromlist(
                    [token.id for token in tokenize(text.translate(self.spelling))]
                )
            else:
                encoding = self._tokenizer.encode(text, add_special_tokens=False)
                self._ids.fromlist(encoding.ids)
                if self._with_spans:
                    self._spans.extend(chain.from_iterable(encoding.offsets))
            self._bounds.append(len(self._ids))

    def _forget(self) -> None:
        """Reset the cache to a single empty sentinel entry that all slots point to."""
        self._slots = np.zeros(_SLOTS, np.int32)
        self._hashes, self._bounds = array("q", [0, 0]), array("q", [0, 0])
        self._ids, self._spans = array("I"), array("i")

    def _model_spelling(self) -> dict[int, str]:
        """Map each plain letter and the leading space to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = text if normalizer is None else normalizer.normalize_str(text)
            pieces = (
                [(text, None)]
                if pre_tokenizer is None
                else pre_tokenizer.pre_tokenize_str(text)
            )
            return "".join(piece for piece, _ in pieces)

        letter_map = {letter: preprocess(letter) for letter in _LETTERS}
        return str.maketrans(
            letter_map | {" ": preprocess(" a").removesuffix(preprocess("a"))}
        )

    def _passes_probe(self) -> bool:
        """Check that fragment and full-text encoding agree on a probe with all special tokens."""
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = (
            _PROBE_TEXT
            + _LETTERS
            + "".join(f"a {token} b{token}c " for token in special_tokens)
        )
        expected = self._tokenizer.encode(probe, add_special_tokens=False)
        self._forget()
        actual = self.encode(pa.array([probe]))
        spans_match = actual.spans is None or np.array_equal(
            actual.spans, expected.offsets
        )
        return actual.ids.tolist() == expected.ids and spans_match


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where a word ends before whitespace or punctuation."""
    content = data.tobytes()

    def is_in(byte_values: Container[int]) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_visible = (data > 0x20) & (data != 0x7F)
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    is_visible[1:] &= ~is_in(b"\x80\x81\x9a\xa0\xc2")[:-1] | (data[1:] < 0x80)
    is_letter = (data | 0x20) - ord("a") < 26
    return (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_in(b'!"#$%&()*,.:;?')[1:]
    )
