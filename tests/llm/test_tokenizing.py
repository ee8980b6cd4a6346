from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from payscope.llm import tokenizing
from payscope.llm.tokenizing import FragmentEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
]
PARTS = [*SPACES, *" aZé.,!'1-Σ漢🙂\u0301\x00", "'s", "'ll", "the", "<|endoftext|>"]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(PARTS + [" "] * 9)).map("".join)
)


@pytest.fixture(
    scope="module", params=list(product(["word_file", "byte_file"], [False, True]))
)
def encoders(request) -> tuple[FragmentEncoder, Tokenizer]:
    fixture_name, with_spans = request.param
    tokenizer_json = Path(request.getfixturevalue(fixture_name)).read_text()
    encoder = FragmentEncoder(tokenizer_json, with_spans)
    assert encoder.cuts_words and bool(encoder.spelling) != with_spans
    return encoder, Tokenizer.from_str(tokenizer_json)


def assert_same_encoding(
    encoder: FragmentEncoder, tokenizer: Tokenizer, texts: list
) -> None:
    tokens = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert np.diff(tokens.offsets).tolist() == [len(encoding) for encoding in expected]
    assert tokens.ids.tolist() == [
        token for encoding in expected for token in encoding.ids
    ]
    if tokens.spans is not None:
        assert tokens.spans.tolist() == [
            list(span) for encoding in expected for span in encoding.offsets
        ]


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS))
@example(list(EDGE_CASE_TEXTS))
def test_fragment_encoding_matches_full_text_ids_and_spans(encoders, texts):
    assert_same_encoding(*encoders, texts)


def test_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1_000)
    for seed in (1, 2, 1):
        assert_same_encoding(*encoders, [make_text(seed, 50)])


def test_cache_slot_collisions_do_not_change_encoding(word_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOTS", 4)
    encoder = FragmentEncoder(Path(word_file).read_text())
    for seed in (1, 2, 1):
        assert_same_encoding(
            encoder, Tokenizer.from_file(word_file), [make_text(seed, 50)]
        )


def test_context_dependent_tokenizer_falls_back_to_full_texts(byte_file):
    tokenizer = Tokenizer.from_file(byte_file)
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = FragmentEncoder(tokenizer.to_str())
    assert not encoder.cuts_words
    assert_same_encoding(encoder, tokenizer, list(EDGE_CASE_TEXTS))
