"""Small made-up documents that every corpus operator has to cope with."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, row string, size int"


@pytest.fixture()
def odd_docs(spark):
    """Null and empty texts, ties, repeated rows, a very long text, null ids and clashing column names."""
    long = "word " * 30000 + "end"
    rows = [(1, "a b c", "en", "s1"), (2, "a  b\tc", "en", "s1"), (3, None, None, None), (4, "", "en", "s2"),
            (5, "A b c", "en", None), (6, long, "en", "s1"), (7, long, "en", "s2"), (8, "x", "de", "s3"),
            (8, "x", "de", "s3"), (9, " \n ", "en", "s3"), (None, "no id", None, "s1"), (10, "é 中 😀\u0000.", "fr", "s2")]
    return spark.createDataFrame([(*r, 0, 99, "r", 7) for r in rows], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
