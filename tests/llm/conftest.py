import pytest

from lanemeter.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")
