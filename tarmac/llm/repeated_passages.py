"""Removing passages that an earlier document has, by relative Lempel-Ziv parsing.

Each document is parsed greedily into factors copied from documents with smaller ids. The
reference is the whole corpus, in blocks that are each indexed by the fingerprints of their
windows of ``WINDOW`` words. The shards of that index know the first place of every window: its
first document, and where in it. So the reference has each window once, and the longest factor
that begins with a window is the one that follows the text on from its first place, for as long
as the next window's first place is one word further on. The next factor begins behind it.

Factors of fewer than ``WINDOW`` words don't count. A window that begins within one factor and ends
behind it may still repeat another place, so the windows at the end of each factor are checked one by
one. Words of factors and of such windows are the duplicate spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.exchange import only_array, pack, parts_of, shard_cuts, unpack, with_block
from tarmac.llm.words import Words, find_words, shingles, slices, text_buffer
from tarmac.session import read_table

WINDOW = 13
#: A task holds the windows of one block at a time, so more blocks need less memory.
BLOCKS_PER_PARTITION = 2
_NO_ID = np.iinfo(np.int64).max


def _windows(ids: pa.Array, texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, document and place in it of every window, and the number of windows by text.

    Places count words. Where rows share an id, those of one row come after those of the row before, with a gap.
    """
    owners = ids.cast(pa.int64()).fill_null(_NO_ID).to_numpy()
    prints, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, stop in slices(texts):
        keys, bounds = shingles(find_words(texts.slice(start, stop - start)), window)
        prints.append(keys)
        counts.append(np.diff(bounds))
    counts = np.concatenate(counts)
    order = np.argsort(owners, kind="stable")
    before = np.cumsum(counts[order] + window) - (counts[order] + window)
    begins = np.empty_like(counts)
    begins[order] = before - before[np.searchsorted(owners[order], owners[order])]
    places = np.arange(counts.sum(), dtype=np.int32)  # an Arrow column of texts has fewer than 2**31 bytes
    places += np.repeat((begins - (np.cumsum(counts) - counts)).astype(np.int32), counts)
    return np.concatenate(prints), np.repeat(owners, counts), places, counts


def _index(
    prints: np.ndarray, owners: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order, the first document and place of each, and each window's row in them."""
    order = np.argsort(prints).astype(np.int32)
    ordered = prints[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    row = np.empty(len(order), dtype=np.int32)
    row[order] = np.cumsum(new, dtype=np.int32) - 1
    heads = np.flatnonzero(new)
    ordered = ordered[heads]
    if not len(heads):
        return ordered, owners, places, row
    first = np.minimum.reduceat(owners[order], heads)
    there = places[order]
    there[owners[order] != np.repeat(first, np.diff(np.append(heads, len(order))))] = np.iinfo(np.int32).max
    return ordered, first, np.minimum.reduceat(there, heads), row


def _answer(messages: pa.Table) -> pa.Table:
    """Tells every block which of its windows an earlier document of another block has, which one, and where."""
    prints = [unpack(value, np.uint64) for value in messages["prints"]]
    owners = [unpack(value, np.int64) for value in messages["owners"]]
    places = [unpack(value, np.int32) for value in messages["places"]]
    _, first, there, row = _index(np.concatenate(prints), np.concatenate(owners), np.concatenate(places))
    earlier, documents, found, at = [], [], [], 0
    for own in owners:
        mine = row[at : at + len(own)]
        at += len(own)
        older = first[mine] < own
        earlier.append(np.packbits(older).tobytes())
        documents.append(pack(first[mine[older]]))
        found.append(pack(there[mine[older]]))
    answers = [pa.array(column, pa.binary()) for column in (earlier, documents, found)]
    return pa.table(
        [messages["block"], messages["shard"], *answers], names=["block", "shard", "earlier", "documents", "places"]
    )


def _kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep]
    owner = np.repeat(np.arange(len(words.counts)), words.counts)[keep]
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    out = np.full(int((sizes + 1).sum()), ord(" "), dtype=np.uint8)
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(begins, sizes) + steps] = words.raw[np.repeat(starts, sizes) + steps]
    bounds = np.append(begins, len(out))[np.searchsorted(owner, np.arange(len(words.counts) + 1))]
    data = out.tobytes()
    texts = [data[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def _cut_texts(texts: pa.Array, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text without its removed passages, from the first to the last word of each; all else stays as it is."""
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    gone = np.flatnonzero(~keep)
    new = np.ones(len(gone) + 1, dtype=bool)
    new[1:-1] = (np.diff(gone) > 1) | (owner[gone[1:]] != owner[gone[:-1]])
    starts, ends = words.starts[gone[new[:-1]]], words.ends[gone[new[1:]]]
    size = len(words.raw) + 1
    stays = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] == 0
    data = words.raw[stays].tobytes()
    bounds = np.concatenate([[0], np.cumsum(stays)])[text_buffer(texts)[1]]
    cut = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(cut, pa.binary()).cast(pa.string())


class Spans(NamedTuple):
    """Runs of words by text (``row``), in the order of the texts."""

    row: np.ndarray
    start: np.ndarray
    words: np.ndarray


def _parse(
    counts: np.ndarray, copied: np.ndarray, first: np.ndarray, there: np.ndarray, window: int
) -> tuple[pa.Array, Spans]:
    """Greedy parse of texts with ``counts`` windows, of which the ``copied`` have an earlier first place.

    Returns each text's factors (first word, number of words, document copied from, first word there) and the
    duplicate spans: the factors, and the copied windows that begin within a factor and end behind it.
    """
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    at = np.flatnonzero(copied)
    follows = (np.diff(at) == 1) & (owner[at[1:]] == owner[at[:-1]])
    follows &= (first[at[1:]] == first[at[:-1]]) & (there[at[1:]] == there[at[:-1]] + 1)
    heads = np.flatnonzero(np.concatenate([[True], ~follows])[: len(at)])
    runs, sizes = at[heads], np.diff(np.append(heads, len(at)))
    # Positions that count the last words of each text too, where no window begins.
    lows = runs + owner[runs].astype(np.int64) * (window - 1)
    factors, crossing, done = [], [], 0
    for run, (low, high) in enumerate(zip(lows.tolist(), (lows + sizes).tolist(), strict=True)):
        if low < done:
            crossing.append((run, low, min(high, done) + window - 1))
        if high > done:
            start, done = max(low, done), high + window - 1
            factors.append((run, start, done))
    text_starts = np.cumsum(counts + window - 1) - (counts + window - 1)

    def spans(found: list[tuple[int, int, int]]) -> tuple[np.ndarray, Spans]:
        run, start, stop = np.array(found, dtype=np.int64).reshape(-1, 3).T
        rows = owner[runs[run]]
        return run, Spans(rows, start - text_starts[rows], stop - start)

    run, copies = spans(factors)
    source = runs[run]
    fields = {
        "start": copies.start,
        "words": copies.words,
        "reference": first[source],
        "reference_start": there[source] + copies.start + text_starts[copies.row] - lows[run],
    }
    values = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], names=list(fields))
    bounds = np.searchsorted(copies.row, np.arange(len(counts) + 1)).astype(np.int32)
    _, duplicate = spans(sorted(factors + crossing))
    return pa.ListArray.from_arrays(pa.array(bounds), values), duplicate


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, layout: bool = False
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, ``kept_text`` and ``factors``.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with a
    smaller id. ``kept_text`` joins the other words by one space, or with ``layout`` has them with
    the line breaks and indentation around them; ``text`` stays as it is.
    Windows are judged on the given texts, not on what is left of them. A null text has no
    words. Rows that share an id are one document and lose nothing to each other; a row without
    an id comes after all others. Columns already named like the results are replaced.
    ``factors`` lists what was copied: ``start`` and ``words`` in the text, and the document (``reference``)
    and word (``reference_start``) where it first stands.
    """
    parts = BLOCKS_PER_PARTITION * parts_of(docs)
    dealt = with_block(docs.drop("n_words", "n_removed", "kept_text", "factors"), id_col, parts)
    names = [name for name in dealt.columns if name != "_block"]

    def send(table: pa.Table) -> pa.Table:
        prints, owners, places, _ = _windows(only_array(table[id_col]), only_array(table[text]), window)
        keys, first, there, _ = _index(prints, owners, places)
        cuts = shard_cuts(keys, parts)
        shards = np.flatnonzero(np.diff(cuts))
        columns = [
            pa.array(np.full(len(shards), table["_block"][0].as_py(), np.int32)),
            pa.array(shards, pa.int32()),
            pa.array([pack(keys[cuts[s] : cuts[s + 1]]) for s in shards], pa.binary()),
            pa.array([pack(first[cuts[s] : cuts[s + 1]]) for s in shards], pa.binary()),
            pa.array([pack(there[cuts[s] : cuts[s + 1]]) for s in shards], pa.binary()),
        ]
        return pa.table(columns, names=["block", "shard", "prints", "owners", "places"])

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = only_array(table[text])
        prints, owners, places, counts = _windows(only_array(table[id_col]), texts, window)
        keys, first, there, row = _index(prints, owners, places)
        cuts = shard_cuts(keys, parts)
        del prints, places, keys  # several times the size of the texts
        for shard, earlier, *found in zip(
            *(answers[c] for c in ("shard", "earlier", "documents", "places")), strict=True
        ):
            low, high = cuts[shard.as_py()], cuts[shard.as_py() + 1]
            bits = np.unpackbits(np.frombuffer(earlier.as_buffer(), np.uint8), count=high - low).astype(bool)
            first[low:high][bits] = unpack(found[0], np.int64)
            there[low:high][bits] = unpack(found[1], np.int32)
        first, there = first[row], there[row]
        del row
        factors, spans = _parse(counts, first < owners, first, there, window)
        del first, there, owners
        kept, removed, n_words = [pa.array([], pa.string())], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in slices(texts):  # words are found again rather than held for the whole block
            words = find_words(texts.slice(start, stop - start))
            n_words.append(words.counts)
            here = slice(*np.searchsorted(spans.row, [start, stop]))
            begins = words.bounds[spans.row[here] - start] + spans.start[here]
            size = len(words.hashes) + 1
            cover = np.bincount(begins, minlength=size) - np.bincount(begins + spans.words[here], minlength=size)
            keep = np.cumsum(cover)[: len(words.hashes)] == 0
            kept.append(_cut_texts(texts.slice(start, stop - start), words, keep) if layout else _kept_texts(words, keep))
            gone = np.concatenate([[0], np.cumsum(~keep)])
            removed.append(np.diff(gone[words.bounds]))
        new = [pa.array(np.concatenate(n_words)), pa.array(np.concatenate(removed)), pa.concat_arrays(kept)]
        new.append(factors)
        columns = [table[name] for name in names] + new
        return pa.table(columns, names=[*names, "n_words", "n_removed", "kept_text", "factors"])

    blocks = dealt.select("_block", *names).groupBy("_block")
    messages = blocks.applyInArrow(send, "block int, shard int, prints binary, owners binary, places binary")
    answers = messages.groupBy("shard").applyInArrow(
        _answer, "block int, shard int, earlier binary, documents binary, places binary"
    )
    schema = dealt.select(*names).withColumns(
        {
            "n_words": F.lit(None).cast("bigint"),
            "n_removed": F.lit(None).cast("bigint"),
            "kept_text": F.lit(None).cast("string"),
            "factors": F.lit(None).cast("array<struct<start:bigint,words:bigint,reference:bigint,reference_start:bigint>>"),
        }
    ).schema
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(parse, schema)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses to earlier documents, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
