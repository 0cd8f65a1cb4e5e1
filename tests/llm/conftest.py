import os
from pathlib import Path

import pytest
import tokenizers

from loanatlas.llm.bpe import DEFAULT_VOCABULARY, TOKENIZER_DIR, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR], DEFAULT_VOCABULARY))
    )
