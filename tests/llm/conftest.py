"""Dataset fixtures for the corpus query tests."""

from itertools import cycle

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_dataset,
    generate_text,
    read_documents,
)


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    """Return the path of the sf0.01 documents extended with edge-case texts, one very long text and null metadata."""
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"])
        for doc in read_documents(data_root / "sf0.01")
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    ids = [-(2**63), 2**63 - 1, *range(-1, -len(texts), -1)]
    rows += zip(ids, texts, cycle([None]), cycle([None, "", "src1", "Ärger"]))
    return write_documents_dataset(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Return the path of a dataset with no documents."""
    return write_documents_dataset(tmp_path_factory.mktemp("empty"), [])
