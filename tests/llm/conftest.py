"""Shared document fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from lakeferry.llm.bpe import ByteBpe
from tests.llm.samples import EDGE_CASE_ROWS


@pytest.fixture
def texts(make):
    """Return a factory that builds documents from texts, with sequential IDs starting at 0."""
    return lambda *values: make("doc_id long, text string", *enumerate(values))


@pytest.fixture
def odd_docs(make):
    return make("doc_id long, text string, lang string", *EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(folder) -> list[tuple[int, str]]:
    """Return the ID and text of each document in ``folder``."""
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.load()
