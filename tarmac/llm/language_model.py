"""Scoring texts by a bigram language model of the whole corpus.

The model is a set of n-gram tries, one a shard, that together hold every word and word pair of
the training texts. Blocks of documents send their counts and questions to all shards in one
message each, and get back what the tries know of their words and pairs. The probability of a
word after another is interpolated: a fixed part comes from the pairs seen in training, the
rest from how often the word occurs at all, with one added for words never seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.exchange import (
    only_array,
    pack,
    parts_of,
    shard_cuts,
    unpack,
    with_block,
)
from tarmac.llm.ngram_trie import Trie, restore
from tarmac.llm.words import find_words, mix, slices
from tarmac.session import read_table

#: Part of a probability that word pairs decide, where the word before is known.
PAIR_SHARE = 0.4
END, BEGIN = mix(np.array([1, 2], dtype=np.uint64))


class _Block:
    """Distinct tokens and token pairs of a block, and where each token of each text finds them."""

    def __init__(self, texts: pa.Array, parts: int):
        tokens, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for start, stop in slices(texts):
            words = find_words(texts.slice(start, stop - start), lower=True)
            ends = words.bounds[1:]
            tokens.append(np.insert(words.hashes, ends, END))
            counts.append(words.counts + 1)
        tokens, self.counts = np.concatenate(tokens), np.concatenate(counts)
        before = np.roll(tokens, 1)
        before[np.cumsum(self.counts) - self.counts] = BEGIN
        successor = mix(before * np.uint64(0x9E3779B97F4A7C15) ^ tokens) >> np.uint64(32)
        pairs = (before >> np.uint64(32) << np.uint64(32)) | successor
        self.words, self.word_of = np.unique(np.append(tokens, BEGIN), return_inverse=True)
        self.word_of = self.word_of[:-1]
        self.word_cuts = shard_cuts(self.words, parts)
        self.before = np.searchsorted(self.words, before)
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)
        # The low half decides a pair's shard, so that a common context is spread over all shards.
        shard = ((self.pairs & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)
        self.pair_order = np.argsort(shard, kind="stable")
        self.pair_cuts = np.searchsorted(shard[self.pair_order], np.arange(parts + 1, dtype=np.uint64))


def _total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their summed counts, and each given key's place in them."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64), place


def _answer(messages: pa.Table) -> pa.Table:
    """What the shard's trie knows of the words and pairs that each block asks for."""
    words = [unpack(value, np.uint64) for value in messages["words"]]
    pairs = [unpack(value, np.uint64) for value in messages["pairs"]]
    _, word_counts, word_place = _total(words, [unpack(v, np.uint32) for v in messages["word_counts"]])
    keys, pair_counts, pair_place = _total(pairs, [unpack(v, np.uint32) for v in messages["pair_counts"]])
    seen = pair_counts > 0
    levels = Trie(keys[seen], pair_counts[seen]).find(keys)
    out, word_at, pair_at = [], 0, 0
    for own_words, own_pairs in zip(words, pairs, strict=True):
        theirs = word_place[word_at : word_at + len(own_words)]
        asked = pair_place[pair_at : pair_at + len(own_pairs)]
        word_at, pair_at = word_at + len(own_words), pair_at + len(own_pairs)
        out.append(
            {
                "known": pack(word_counts[theirs]),
                "levels": pack(levels[asked]),
                "types": int((word_counts > 0).sum()),
                "tokens": int(word_counts.sum()),
            }
        )
    answers = pa.Table.from_pylist(out)
    return pa.table([messages["block"], messages["shard"], *answers.columns], names=["block", "shard", *answers.schema.names])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text, under a model of the texts that are not held out.

    Tokens are words, A-Z counting as a-z, and an end token after each text; a null text has
    just that one. Returns id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (single words, one added to each count) and
    ``score`` (word pairs). With no training text both scores fall back to even odds.
    """
    parts = parts_of(docs)
    dealt = with_block(docs.select(id_col, held_out.alias("held_out"), text), id_col, parts)
    blocks = dealt.groupBy("_block")

    def send(table: pa.Table) -> pa.Table:
        block = _Block(only_array(table[text]), parts)
        trained = np.repeat(~only_array(table["held_out"]).to_numpy(zero_copy_only=False), block.counts)
        word_counts = np.bincount(block.word_of, trained, len(block.words)).astype(np.uint32)
        pair_counts = np.bincount(block.pair_of, trained, len(block.pairs)).astype(np.uint32)
        out = []
        for shard in range(parts):  # asked even for nothing, since its totals come with the answer
            words = slice(block.word_cuts[shard], block.word_cuts[shard + 1])
            pairs = block.pair_order[block.pair_cuts[shard] : block.pair_cuts[shard + 1]]
            row = {"block": table["_block"][0].as_py(), "shard": shard}
            row |= {"words": pack(block.words[words]), "word_counts": pack(word_counts[words])}
            out.append(row | {"pairs": pack(block.pairs[pairs]), "pair_counts": pack(pair_counts[pairs])})
        return pa.Table.from_pylist(out, schema=message)

    binary = ["words", "word_counts", "pairs", "pair_counts"]
    message = pa.schema([("block", pa.int32()), ("shard", pa.int32()), *[(name, pa.binary()) for name in binary]])
    messages = blocks.applyInArrow(send, "block int, shard int, " + ", ".join(f"{name} binary" for name in binary))
    answers = messages.groupBy("shard").applyInArrow(
        _answer, "block int, shard int, known binary, levels binary, types bigint, tokens bigint"
    )

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(only_array(table[text]), parts)
        known = np.zeros(len(block.words), np.int64)
        levels = np.zeros(len(block.pairs), np.uint8)
        types, total = (sum(replies[name].to_pylist()) for name in ("types", "tokens"))
        for row in range(len(replies)):
            shard = replies["shard"][row].as_py()
            known[block.word_cuts[shard] : block.word_cuts[shard + 1]] = unpack(replies["known"][row], np.int64)
            pairs = block.pair_order[block.pair_cuts[shard] : block.pair_cuts[shard + 1]]
            levels[pairs] = unpack(replies["levels"][row], np.uint8)
        known[np.searchsorted(block.words, BEGIN)] = known[np.searchsorted(block.words, END)]
        token = known[block.word_of]
        single = (token + 1) / (total + types + 1)
        follows = known[block.before]
        pair = restore(levels[block.pair_of]) / np.maximum(follows, 1)
        both = np.where(follows > 0, PAIR_SHARE * pair + (1 - PAIR_SHARE) * single, single)
        heads = np.cumsum(block.counts) - block.counts
        columns = [
            table[id_col],
            table["held_out"],
            pa.array(block.counts),
            pa.array(np.add.reduceat((token > 0).astype(np.int64), heads)),
            pa.array(np.full(len(table), total, np.int64)),
            pa.array(np.add.reduceat(np.log10(single), heads)),
            pa.array(np.add.reduceat(np.log10(both), heads)),
        ]
        return pa.table(columns, names=[field.name for field in schema])

    numbers = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    kinds = dict(dealt.dtypes)
    schema = docs.sparkSession.createDataFrame([], f"`{id_col}` {kinds[id_col]}, held_out boolean, {numbers}").schema
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from the six sevenths that are not held out."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7))
    return score_texts(read_table(spark, tables_dir, "documents"), F.coalesce(fold == 2, F.lit(False)))
