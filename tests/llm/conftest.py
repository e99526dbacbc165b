"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

# Columns beside the usual ones carry names that the operators use inside.
ODD_COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
               "id string, size string, key string, _copies string, _text string, digest string, document string")


def odd_rows() -> list[tuple]:
    """Made-up rows: nulls in every column, repeated rows, empty, blank and very long texts."""
    long_text = " ".join(f"word{k % 9973} runs" for k in range(60_000))
    texts = [
        (1, "A plain sentence about rivers and the towns beside them.", "en", "web"),
        (1, "A plain sentence about rivers and the towns beside them.", "en", "web"),
        (2, None, None, None), (3, "", "en", ""), (4, " \t\n\r ", "en", "web"),
        (None, "A text without an id, about rivers and towns.", "en", "web"),
        (5, long_text, "en", "books"), (6, "x" * 200_000, None, "books"), (7, "12345 67890", "en", "web"),
        (8, "Fünf Flüsse fließen durch 東京 \U0001F30A.", "de", None),
    ]
    return [(*row, None, "a", "b", None, "c", "d", "e", "f") for row in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), ODD_COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_COLUMNS)


@pytest.fixture(scope="session")
def small_dir(sf0001) -> str:
    return sf0001


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
