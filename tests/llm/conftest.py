import pytest
from tokenizers import Tokenizer

from payscope.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from payscope.llm.tokenizing import resolve_tokenizer_path
from payscope.operators import joins


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcasting of lookup tables and lower the hot-key threshold to 20 rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)


@pytest.fixture(scope="session")
def word_file() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_file() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_ids(word_file):
    """A reference encoder that converts a whole text to token IDs using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
