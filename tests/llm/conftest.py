"""Shared data directory fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    """Return the path to a 1,000-document corpus with pages, labels and a benchmark."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir(data_root: str) -> str:
    """Return the path to a 10,000-document corpus, large enough for model evaluation."""
    return os.path.join(data_root, "sf0.1")
