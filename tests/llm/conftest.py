import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from holdfast.llm import queries


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def codec(spark):
    return queries.load_codec(spark)
