import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, part string, node string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs or longer tuples. The
    last two columns only carry names that the operators also use inside."""

    def build(rows):
        full = []
        for doc_id, text, *more in rows:
            lang, source = [*more, "en", "src0"][:2] if len(more) < 2 else more
            full.append((doc_id, text, lang, source, None if text is None else len(text), "x", "y"))
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def prose(rng):
    """Made-up sentences from a small vocabulary."""
    vocabulary = ["".join(rng.choice("aeiourstnl") for _ in range(rng.randint(2, 7))) for _ in range(400)]

    def write(words, own=None):
        return " ".join((own or rng).choice(vocabulary) for _ in range(words))

    return write
