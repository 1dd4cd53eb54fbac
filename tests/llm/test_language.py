"""Language identification: phrases against a plain search, held-out accuracy, and odd rows."""

from __future__ import annotations

import pyarrow as pa

from tarmac.llm import language
from tests.llm.conftest import text_rows


def plain_phrases(text: bytes, reference: bytes) -> int:
    """Greedy phrases, the longest match each; a byte that the reference lacks is a phrase."""
    at = count = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in reference:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_longest_matches():
    samples = {"a": "abracadabra, said the magician, abra!", "b": "the theory of the thing is that it thinks"}
    texts = ["the magician thinks", "abrabrabra", "zzz", "é the é", "x"]
    parser = language.CrossParser(samples)
    found = parser.phrases(pa.array([*texts, "", None]))
    for row, text in enumerate(texts):
        raw = text.encode()
        for column, name in enumerate(parser.languages):
            assert round(found[row, column] * len(raw)) == plain_phrases(raw, samples[name].encode())
    assert (found[len(texts) :] == 0).all()


def test_held_out_accuracy(spark, small_dir):
    found = language.document_languages(spark, small_dir).filter("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").filter("lang_pred <> 'und'").collect()
    assert len(rows) > 40
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_odd_rows(odd_docs, no_docs):
    samples = {"en": "the quick brown fox jumps over the lazy dog", "la": "lorem ipsum dolor sit amet"}
    rows = language.identify(odd_docs, samples).collect()
    assert len(rows) == odd_docs.count()
    by_id = {row["doc_id"]: row for row in rows}
    assert by_id[8]["lang_pred"] == "la" and by_id[1]["lang_pred"] == "en"
    assert {by_id[i]["lang_pred"] for i in (2, 3, 4, 9)} == {"und"}
    assert {by_id[i]["score"] for i in (2, 3, 4, 9)} == {0.0}
    assert language.identify(no_docs, samples).count() == 0
    assert {row["lang_pred"] for row in language.identify(odd_docs, {}).collect()} == {"und"}


def test_sample_is_bounded(spark):
    rows = [(i, "word " * 300, "en" if i % 3 else None, "a") for i in range(400)]
    sample = language.labelled_sample(text_rows(spark, rows), "doc_id", "text", "lang", passages=8, chars=100)
    assert list(sample) == ["en"]
    assert 400 < len(sample["en"]) <= 8 * 101
