from random import Random

import pytest
from tokenizers import Tokenizer

from playledger.llm.queries import VOCABULARY
from playledger.llm.tokens import tokenizer_file


@pytest.fixture
def dice():
    return Random(11)


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_file(VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that gets a whole text's token IDs directly from `tokenizers`."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium(sample_data):
    return str(sample_data / "sf0.01")
