"""Shared fixtures for the corpus operator tests."""

import pytest

from panelmill.llm.tokenization import default_tokenizer_path


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths: disable size-based broadcasts and salt every repeated key."""
    monkeypatch.setattr("panelmill.execution.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("panelmill.llm.tables.ROWS_PER_SALT", 2)


@pytest.fixture(scope="session")
def tokenizer_path():
    return default_tokenizer_path()
