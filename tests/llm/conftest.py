"""Made-up documents with the odd cases that every operator has to take."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, block int, id int"

#: Invented for the tests: nulls, empty and blank texts, repeated rows, ties, odd characters, a long text.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog and runs far away from the farm today", "en", "a"),
    (1, "The quick brown fox jumps over the lazy dog and runs far away from the farm today", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, " \t\n ", "en", "b"),
    (5, "one", "en", "b"),
    (6, "The quick brown fox jumps over the lazy dog and runs far away from the farm today", None, "a"),
    (7, "A b\x85c \x1c d  \U0001f468‍\U0001f469‍\U0001f467 naïve 你好 ١٢ don't", "fr", None),
    (None, "the quick brown fox jumps over the lazy dog and runs far away from the farm today", "en", "c"),
    (8, "lorem ipsum dolor sit amet " * 4000, "la", "c"),
    (9, "12345 !!! 678", "en", "c"),
]


def text_rows(spark, rows) -> DataFrame:
    """Documents with further columns named like some that the operators make."""
    return spark.createDataFrame([(*row[:4], 7, "x", 3, 4) for row in rows], SCHEMA)


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return text_rows(spark, ODD_TEXTS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return text_rows(spark, [])


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
