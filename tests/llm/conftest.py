import os

import pytest
from tokenizers import Tokenizer

from deskpulse.llm.tokenizer import Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Encoder.load()


@pytest.fixture(scope="session")
def tokenizer(encoder: Encoder) -> Tokenizer:
    reference_tokenizer = Tokenizer.from_str(encoder.definition)
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer
