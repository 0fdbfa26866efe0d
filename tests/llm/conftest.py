"""Fixtures for the corpus operator tests."""

import pytest

from quoteloom.llm.byte_bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()
