import os

import pytest
from tokenizers import Tokenizer

from refrainery.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
