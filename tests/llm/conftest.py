"""Small corpora for the operator tests; all texts are made up."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, source string, id long, key string"


@pytest.fixture()
def corpus(spark):
    """Builds a documents table from texts; ids count from 0. It has extra columns whose names
    the operators use inside."""
    def build(texts):
        rows = [(i, t, None, 7, "k") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
