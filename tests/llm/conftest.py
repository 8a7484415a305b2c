from __future__ import annotations

import pytest

from touchtrail.llm import corpus
from touchtrail.llm.plans import RANKS_FILE, TOKENIZER_FILE, vocabulary_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return vocabulary_path(RANKS_FILE)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture
def many_salts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew threshold so that keys shared by only a few documents are salted as hot keys."""
    monkeypatch.setattr(corpus, "ROWS_PER_SALT", 4)
