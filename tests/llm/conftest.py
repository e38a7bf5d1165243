"""Fixtures for both tokenizer implementations: Hugging Face ``tokenizers`` and ``BytePairCodec``."""

import os

import pytest
from tokenizers import Tokenizer

from readloom.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def codec(spark):
    return BytePairCodec(spark)
