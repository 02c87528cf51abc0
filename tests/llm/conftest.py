import os

import pytest

from rxmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds document rows from texts, with ids from 0 and columns whose names clash with results."""
    def build(texts: list[str | None], lang: str | None = "en"):
        rows = [(i, t, lang, None, None) for i, t in enumerate(texts)]
        clashing = ("class_id", "score", "kept", "start", "redrawn", "document")
        return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"'x' as {name}" for name in clashing))
    return build


@pytest.fixture(scope="session")
def words():
    """Made-up prose of ``n`` words that depends on ``seed``."""
    def build(n: int, seed: int) -> str:
        return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100_003}" for i in range(n))
    return build


assert os.environ.get("TOKENIZER_DIR"), "TOKENIZER_DIR names the folder of tokenizer files"
