"""Fixtures for the text operators."""

import os
from pathlib import Path

import pytest

from tests.support import read_table


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return read_table(corpus_dir, "documents")
