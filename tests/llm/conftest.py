import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dugout.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ids_of(tokenizer_dir):
    """Return a function that gets a document's expected token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
