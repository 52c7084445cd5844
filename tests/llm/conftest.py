"""Tables of made-up documents for the text operators."""

from __future__ import annotations

import pytest
from texts import DOCS, odd_texts, prose


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], None if t is None else len(t)) for i, t in enumerate(odd_texts())]
    rows += [(4, rows[4][1], None, "b", 1), (None, prose(6, 40), "de", "a", 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture
def folder(odd_docs, tmp_path):
    """A table folder whose ``documents`` are the odd rows."""
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
