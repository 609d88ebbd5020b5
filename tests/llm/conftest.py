import pytest

from cohortspark.llm.queries import VOCABULARY_FILE
from cohortspark.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)
