"""Language identification by cross-parsing.

Labelled text of each language is indexed by a suffix automaton. A text is read greedily:
the longest string that also occurs in a language's labelled text is one phrase. The language
that needs the fewest phrases per byte wins, since its strings predict the text best.

The automata are turned into one transition table. Texts are cut into strips that are all read
at the same time, one byte of each per step, so the work stays inside numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import slices, text_buffer
from tarmac.session import read_table

STRIP = 256
UNDETERMINED = "und"


def labelled_sample(docs: DataFrame, id_col: str, text: str, lang: str, passages: int, chars: int) -> dict[str, str]:
    """Labelled text by language: at most ``passages`` passages of ``chars`` characters each.

    Passages begin the documents whose hashed ids come first in their slot, so the choice is
    spread over the whole table and the same on every run.
    """
    usable = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"),
        F.xxhash64(id_col).alias("draw"),
        F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(passages)).alias("slot"),
        F.substring(text, 1, chars).alias("passage"),
    )
    first = usable.groupBy("lang", "slot").agg(F.min("draw").alias("draw"))
    rows = (
        usable.join(F.broadcast(first), ["lang", "slot", "draw"])
        .groupBy("lang", "slot")
        .agg(F.max("passage").alias("passage"))
        .orderBy("lang", "slot")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["passage"])
    return {name: "\n".join(found) for name, found in texts.items()}


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton that accepts every substring of ``data``."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts, for many texts at once, the phrases that each language needs."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        data = [samples[name].encode("utf-8") for name in self.languages]
        used = sorted(set(b"".join(data)))
        self.classes = np.full(257, len(used), dtype=np.int64)  # one class for all unseen bytes
        self.classes[used] = np.arange(len(used))
        self.classes[256] = len(used) + 1  # padding after a text's end
        self.width = len(used) + 2
        tables, self.starts, base = [], [], 0
        for text in data:
            moves = suffix_automaton(text)
            new = base + len(moves)  # a state in which every byte begins a phrase
            self.starts.append(new)
            root = np.full(self.width, new * 2 + 1, np.int32)  # a byte seen nowhere is a phrase of its own
            for byte, target in moves[0].items():
                root[self.classes[byte]] = (base + target) * 2 + 1
            table = np.tile(root, (len(moves) + 1, 1))
            for state, out in enumerate(moves):
                for byte, target in out.items():
                    table[state, self.classes[byte]] = (base + target) * 2
            table[:, -1] = (base + np.arange(len(table))) * 2
            tables.append(table)
            base += len(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases per byte, by text and language; each strip of ``STRIP`` bytes starts a new phrase."""
        raw, bounds = text_buffer(texts)
        sizes = np.diff(bounds)
        strips = -(-sizes // STRIP)
        owner = np.repeat(np.arange(len(texts)), strips)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
        begin = bounds[:-1][owner] + nth * STRIP
        end = bounds[1:][owner]
        padded = np.concatenate([self.classes[raw], np.full(STRIP, self.width - 1)])
        state = np.repeat(np.array(self.starts)[:, None], len(owner), axis=1)
        count = np.zeros(state.shape, dtype=np.int64)
        for step in range(STRIP):
            place = begin + step
            byte = np.where(place < end, padded[place], self.width - 1)
            move = self.table[state * self.width + byte]
            count += move & 1
            state = move >> 1
        total = np.stack([np.bincount(owner, weights=c, minlength=len(texts)) for c in count], axis=1)
        return total / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` is 1 less the winner's phrases as a share of the runner-up's, so 0 is a tie
    (which the first language by name wins) and 1 a lone language. A text that is null or has
    no letter is ``und`` with score 0, as is every text when nothing was learned. Columns
    already named so are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    for name in ("lang_pred", "score"):
        schema[name].nullable = True
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(shared.value)
        for batch in batches:
            for start, stop in slices(batch[text]):
                rows = batch.slice(start, stop - start)
                if parser.languages:
                    needed = parser.phrases(rows[text])
                    best = needed.argmin(axis=1)
                    ranked = np.sort(needed, axis=1)
                    second = ranked[:, 1] if len(parser.languages) > 1 else np.full(len(rows), np.inf)
                    score = 1 - ranked[:, 0] / np.where(second > 0, second, 1)
                    names = [parser.languages[i] for i in best]
                else:
                    names, score = [UNDETERMINED] * len(rows), np.zeros(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                    names=[*rows.schema.names, "lang_pred", "score"],
                )

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        kept.mapInArrow(run, schema)
        .withColumn("score", F.when(readable, F.col("score")).otherwise(0.0))
        .withColumn("lang_pred", F.when(readable, F.col("lang_pred")).otherwise(UNDETERMINED))
    )


def document_languages(
    spark: SparkSession, tables_dir: str, passages: int = 64, chars: int = 320
) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out.

    The labelled sample is bounded: ``passages`` passages of ``chars`` characters a language.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    docs = read_table(spark, tables_dir, "documents")
    train = docs.filter(F.coalesce(fold != 1, F.lit(True)))
    samples = labelled_sample(train, "doc_id", "text", "lang", passages, chars)
    held_out = F.coalesce(fold == 1, F.lit(False)).alias("held_out")
    return identify(docs.select("doc_id", "text"), samples).select("doc_id", held_out, "lang_pred", "score")
