import pytest
from tokenizers import Tokenizer

from txnlake.llm.queries import VOCABULARY
from txnlake.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return vocabulary_path(VOCABULARY)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that tokenizes a whole text in a single call."""
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable size-based broadcast joins to simulate a large corpus."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
