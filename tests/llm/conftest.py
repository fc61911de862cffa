import pytest

from ledgerwake.llm.corpus import Corpus
from ledgerwake.llm.queries import BYTE_RANKS
from ledgerwake.llm.vocabulary import get_tokenizer_path
from tests.llm.texts import tiktoken_encoder


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        Corpus(spark, sample_dir).documents().select("doc_id", "text").collect()
    )


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return get_tokenizer_path(BYTE_RANKS)


@pytest.fixture(scope="session")
def encode_plainly(ranks_path):
    return tiktoken_encoder(ranks_path)
