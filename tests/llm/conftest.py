"""Fixtures of the training-data tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def plain_ids(vocabulary_file):
    """Ids of a whole text, straight from the tokenizer."""
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(vocabulary_file)
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids
