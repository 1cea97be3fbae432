import pytest

from tenderline.llm.byte_pairs import BytePairTokenizer
from tenderline.llm.queries import RANK_FILES, vocabulary_path


@pytest.fixture(scope="session")
def tokenizers() -> list[BytePairTokenizer]:
    return [BytePairTokenizer.load(vocabulary_path(name)) for name in RANK_FILES]
