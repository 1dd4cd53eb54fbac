"""Order MinHash against a plain version, and edited copies against plain slicing."""

from __future__ import annotations

import hashlib
import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from tarmac.llm import fingerprints
from tests.llm.conftest import text_rows


def marks(spark, texts):
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)]
    found = text_rows(spark, rows).withColumn("mark", fingerprints.order_minhash(F.col("text")))
    return [row["mark"] for row in found.orderBy("doc_id").collect()]


def spark_hash(*values):
    """Spark's xxhash64 of text and 64-bit numbers; the last value may be a 32-bit number ``(n,)``."""
    seed = 42
    for value in values:
        if isinstance(value, tuple):
            data = struct.pack("<i", *value)
        else:
            data = value.encode() if isinstance(value, str) else struct.pack("<Q", value % 2**64)
        seed = xxhash.xxh64_intdigest(data, seed=seed)
    return seed


def plain_mark(text):
    """Order MinHash step by step: numbered runs, the two least of each of 32 bins, in text order."""
    words = [spark_hash(word) for word in re.split(r"[\x20\x09-\x0D]+", text or "") if word]
    runs = [spark_hash(*words[i : i + 3]) for i in range(len(words))]
    seen, drawn = {}, []
    for place in range(len(runs)):
        kept = runs[place] >> 31
        nth = seen[kept] = seen.get(kept, -1) + 1
        drawn.append((spark_hash(kept, (nth,)) >> 32, place))
    mark = []
    for number in range(32):
        least = sorted(value for value in drawn if value[0] >> 27 == number)[:2]
        chosen = [runs[place] for _, place in sorted(least, key=lambda value: value[1])]
        joined = []
        for run in chosen:
            joined = [spark_hash(*joined, run)]
        mark.append(joined[0] % 2**32 if chosen else None)
    return mark


def test_fingerprints_equal_the_plain_ones(spark):
    draw = random.Random(2)
    texts = [None, "", "one", "one two", "go " * 200, "a b\x85c\x1cd\te\nf é 你好"]
    texts += [" ".join(f"w{draw.randrange(size)}" for _ in range(size * 2)) for size in (3, 20, 300, 3000)]
    assert marks(spark, texts) == [plain_mark(text) for text in texts]


def test_positions_reach_as_far_as_arrays_do():
    assert fingerprints._PLACES == 2**31 - 1


def same(a, b):
    return sum(x == y for x, y in zip(a, b, strict=True) if x is not None)


def test_equal_texts_order_and_repeats(spark):
    words = [f"w{i}" for i in range(400)]
    halves = [*words[200:], *words[:200]]
    blocks = [word for i in range(0, 400, 4) for word in reversed(words[i : i + 4])]
    once, often = " ".join(words), " ".join([*words, *["again"] * 300])
    first, again, turned, mixed, repeated = marks(spark, [once, once, " ".join(halves), " ".join(blocks), often])
    assert first == again
    assert same(first, turned) < 28  # the same runs of words in another order
    assert same(first, mixed) == 0  # hardly a run in common
    assert same(first, repeated) < 28  # each repeat of a run counts anew


def test_occurrences_are_numbered(spark):
    """Texts that differ only in how often a word is repeated have different fingerprints."""
    found = marks(spark, ["go " * n for n in (5, 6, 50, 51, 3000)])
    assert len({tuple(mark) for mark in found}) == len(found)


def test_edited_copies(spark):
    draw = random.Random(2)
    texts = {i * 3: "".join(draw.choice("ab é漢\n") for _ in range(draw.randrange(90))) for i in range(60)}
    docs = text_rows(spark, [(key, text, "en", "a") for key, text in texts.items()])
    rows = {row["doc_id"]: row for row in fingerprints.fingerprint_pairs(docs).collect()}
    keys = sorted(texts)
    assert sorted(rows) == keys
    for place, key in enumerate(keys):
        text, following = texts[key], texts[keys[(place + 1) % len(keys)]]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[key]["n_chars"] == len(text)
        assert rows[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[key]["near_edited"] == 1) or edited != text


def test_likeness_falls_with_edits(spark, small_dir):
    rows = fingerprints.document_fingerprints(spark, small_dir).filter("n_chars > 500").collect()
    edited, following = (sum(row[name] for row in rows) / len(rows) for name in ("near_edited", "near_next"))
    assert 0.2 < edited < 0.8
    assert following < 0.1


def test_odd_rows(odd_docs, no_docs):
    rows = fingerprints.fingerprint_pairs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert len({row["fingerprint"] for row in rows if row["doc_id"] in (1, 6)}) == 1
    assert len({row["fingerprint"] for row in rows if row["doc_id"] in (2, 3, 4)}) == 1
    assert all(0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1 for row in rows)
    assert fingerprints.fingerprint_pairs(no_docs).count() == 0
