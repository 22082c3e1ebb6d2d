import pytest

from salesmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from salesmart.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def byte_tokenizer():
    return TokenizerFile.read(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return TokenizerFile.read(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer(request):
    return request.getfixturevalue(request.param)
