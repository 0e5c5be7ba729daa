import random

import pytest
from tokenizers import Tokenizer

from skyledger.llm.jobs import BYTE_BPE
from skyledger.llm.tokenizing import Encoder, resolve_tokenizer_path


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to token IDs with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
