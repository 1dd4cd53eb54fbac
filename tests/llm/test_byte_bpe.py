"""Byte-level BPE against the tiktoken library, and decoding back to the exact bytes."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe
from tests.llm.conftest import text_rows

#: The published split pattern, in the syntax of the tiktoken library.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def known_encoding(vocabulary):
    ranks = {token: i for i, token in enumerate(byte_bpe.parse_ranks(vocabulary))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_starts_and_bytes(spark, odd_docs, vocabulary, known_encoding):
    draw = random.Random(1)
    signs = "aé漢\U0001f600 \t\n\r\x0b\x1c\x85  ​.,'1٣½ß'sI'm<|endoftext|>́"
    made = [(100 + i, "".join(draw.choice(signs) for _ in range(draw.randrange(60))), "xx", "d") for i in range(300)]
    docs = odd_docs.union(text_rows(spark, made))
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert sorted(map(str, byte_bpe.round_trip(docs, vocabulary).collect())) == sorted(map(str, rows))
    assert len(rows) == docs.count()
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == known_encoding.encode_ordinary(text)
        assert row["decoded"] == text.encode("utf-8")
        if len(text) < 500:
            assert row["token_starts"] == known_encoding.decode_with_offsets(row["token_ids"])[1]


def test_ids_cut_inside_a_character(spark, vocabulary, known_encoding):
    ids = known_encoding.encode_ordinary("naïve \U0001f9ff")
    rows = [(1, ids[:-1]), (2, None), (3, []), (4, [10**6, -1, None, ids[0]])]
    docs = spark.createDataFrame(rows, "id int, token_ids array<int>")
    found = {row["id"]: row["decoded"] for row in byte_bpe.decode(docs, vocabulary).collect()}
    assert byte_bpe.as_text(found[1]).startswith("naïve ") and byte_bpe.as_text(found[1]).endswith("�")
    assert found[2] == found[3] == b""
    assert found[4] == known_encoding.decode_bytes(ids[:1])


def test_no_rows_and_clashing_columns(no_docs, odd_docs, vocabulary):
    assert byte_bpe.encode(no_docs, vocabulary).count() == 0
    twice = byte_bpe.encode(odd_docs.withColumn("token_ids", F.lit("old")), vocabulary)
    assert dict(twice.dtypes)["token_ids"] == "array<int>"
    assert twice.columns.count("token_ids") == 1
