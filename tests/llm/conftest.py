import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from churnsift.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that tokenizes a full text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
