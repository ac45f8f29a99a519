"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import table


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the block size so groups of more than about ten members span multiple blocks."""
    monkeypatch.setattr("feedlake.llm.tiles.BLOCK_BYTES", 48 * 2**10)
