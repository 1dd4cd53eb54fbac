"""The trie against a dictionary, base scores against plain counts, and better scores on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_model, ngram_trie
from tarmac.session import read_table
from tests.llm.conftest import text_rows
from tests.llm.plain import WORD, lower


def test_trie_finds_what_it_holds():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 300, 5000).astype(np.uint64) << np.uint64(32) | rng.integers(0, 900, 5000).astype(np.uint64))
    counts = rng.integers(1, 10**6, len(keys))
    held = rng.random(len(keys)) < 0.5
    levels = ngram_trie.Trie(keys[held], counts[held]).find(keys)
    assert (levels[~held] == 0).all()
    assert (levels[held] == ngram_trie.quantise(counts[held])).all()
    near = ngram_trie.restore(levels[held]) / counts[held]
    assert near.max() <= 1 + 1e-9 and near.min() > 2 ** (-1 / ngram_trie.LEVELS_PER_DOUBLING) - 1e-9
    assert (ngram_trie.Trie(keys[:0], counts[:0]).find(keys) == 0).all()


def test_elias_fano():
    rng = np.random.default_rng(2)
    for values in (np.sort(rng.integers(0, 10**9, 3000)), np.arange(500), np.zeros(70, np.int64), np.array([5])):
        assert (ngram_trie.EliasFano(values)[np.arange(len(values))] == values).all()


def test_scores(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    texts = {row["doc_id"]: WORD.findall(lower(row["text"] or "")) + [None] for row in docs.collect()}
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in texts}
    counts = Counter(word for key, words in texts.items() if not held_out[key] for word in words)
    total = sum(counts.values())
    rows = language_model.document_scores(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row["doc_id"]]
        assert row["held_out"] == held_out[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert row["train_tokens"] == total
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base)
    unseen = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in unseen) > sum(row["base_score"] for row in unseen)


def test_probabilities_sum_to_one_at_most(spark):
    """All continuations of one word, each scored as a text of two words."""
    training = [(i, text, "en", "a") for i, text in enumerate(["a b", "a b", "a c", "b a a", "c"])]
    questions = [(100 + i, f"a {word}", "en", "q") for i, word in enumerate(["a", "b", "c", "unseen"])]
    questions += [(200, "a", "en", "q"), (201, "", "en", "q")]
    docs = text_rows(spark, training + questions)
    rows = language_model.score_texts(docs, F.col("doc_id") >= 100).collect()
    scores = {row["doc_id"]: 10 ** row["score"] for row in rows}
    assert 0 < sum(scores[key] for key in (100, 101, 102, 103, 200, 201)) < 1
    assert scores[101] > scores[102] > scores[103] > 0


def test_odd_rows(odd_docs, no_docs):
    for held_out in (F.lit(False), F.lit(True), F.col("doc_id") == 8):
        rows = language_model.score_texts(odd_docs, F.coalesce(held_out, F.lit(False))).collect()
        assert len(rows) == odd_docs.count()
        assert all(math.isfinite(row["score"]) and row["score"] <= 0 for row in rows)
        assert {row["n_tokens"] for row in rows if row["doc_id"] in (2, 3, 4)} == {1}
    assert language_model.score_texts(no_docs, F.lit(False)).count() == 0
