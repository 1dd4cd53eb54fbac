"""The corpus pipeline stage by stage: columns, what goes, what stays, and odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tarmac.session import read_table
from tests.llm.conftest import text_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("tables", ["odd_docs", "no_docs"])
def test_every_stage_takes_odd_rows(spark, request, tables):
    docs = request.getfixturevalue(tables)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        rows = result.count()
        assert rows <= docs.count()
        if name != "encoding":
            assert result.dtypes == docs.dtypes


def test_stages_take_effect(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    before = {row["doc_id"]: row for row in docs.collect()}
    known = STAGES["language"](spark, docs, small_dir)
    assert 0.95 * len(before) <= known.count() <= len(before)
    single = STAGES["near duplicates"](spark, docs, small_dir).collect()
    assert len({row["text"] for row in single}) == len(single) < len(before)
    assert all(tuple(row) == tuple(before[row["doc_id"]]) for row in single)
    cut = {row["doc_id"]: row for row in STAGES["repeated passages"](spark, docs, small_dir).collect()}
    assert sum(len(row["text"].split()) for row in cut.values()) < sum(len(row["text"].split()) for row in before.values())
    assert any(row["text"] == before[key]["text"] and "\n" in row["text"] for key, row in cut.items())
    assert all(row["n_chars"] == len(row["text"]) for row in cut.values())


def test_documents_without_any_label_stay(spark):
    texts = ["Some words", "12 !", None, "", "Quelques mots"]
    docs = text_rows(spark, [(i, text, None, "a") for i, text in enumerate(texts)])
    assert sorted(row["doc_id"] for row in STAGES["language"](spark, docs, "").collect()) == [0, 4]


def test_different_texts_under_one_id_stay(spark):
    """Made-up texts, two of them under the same id and one of these twice."""
    one, other, third = (" ".join(f"{part}{i}" for i in range(30)) for part in "abc")
    rows = [(1, one, "en", "a"), (1, other, "en", "a"), (1, other, "en", "b"), (2, third, "en", "a")]
    kept = STAGES["near duplicates"](spark, text_rows(spark, rows), "").collect()
    assert sorted((row["doc_id"], row["text"]) for row in kept) == [(1, one), (1, other), (2, third)]


def test_cut_texts_keep_their_layout(spark):
    """Made-up texts that repeat a passage at their beginning, in the middle and at their end."""
    passage = "one two three\nfour five six seven eight nine ten eleven twelve thirteen fourteen"
    code = "def naïve():\n    return 1\n\n"
    texts = [passage, code + passage + "\n\tlast  line\n", passage + "\n  " + code, "class A:\n\n" + passage, code]
    docs = text_rows(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    cut = {row["doc_id"]: row["text"] for row in STAGES["repeated passages"](spark, docs, "").collect()}
    assert cut == {0: passage, 1: code + "\n\tlast  line\n", 2: "\n  " + code, 3: "class A:\n\n", 4: code}


def test_whole_run(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 50 < len(rows) < 200
    assert all(row["exact"] and row["n_tokens"] == len(row["token_ids"]) > 0 for row in rows)
    assert min(row["copies"] for row in rows) == 1 < max(row["copies"] for row in rows)
