"""Reference tokenizer fixtures for the tokenization tests."""

import os

import pytest
from tokenizers import Tokenizer

from halfstar.llm.tokens.vocabulary import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}", False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer_definition(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_definition):
    return Tokenizer.from_str(tokenizer_definition)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
