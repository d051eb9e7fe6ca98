import os

import pytest

from postsieve.llm.bpe import BpeTokenizer
from postsieve.llm.queries import BYTE_TOKENIZER
from postsieve.llm.set_join import SETS_PER_BLOCK_SETTING
from postsieve.llm.texts import CHUNK_BYTES_SETTING


@pytest.fixture
def finely_divided(as_if_large, configure):
    """Simulate a large corpus, with many chunks and groups that span multiple blocks."""
    configure(CHUNK_BYTES_SETTING, 20_000)
    configure(SETS_PER_BLOCK_SETTING, 2)


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the tokenizer files"
    )


@pytest.fixture(scope="session")
def byte_tokenizer(spark, tokenizer_folder):
    return BpeTokenizer.load(spark, BYTE_TOKENIZER, tokenizer_folder)
