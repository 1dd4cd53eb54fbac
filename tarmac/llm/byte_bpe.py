"""Byte-level BPE encoding and decoding of whole texts.

The ranks of a ``.tiktoken`` file become a BPE model of the ``tokenizers`` library. Its symbols
are characters, so each byte is mapped to a printable character first. Texts are cut by the
split pattern and each piece is merged on its own, as the published vocabularies expect. Each
task keeps the pieces it has merged lately, so a common word is merged once.

Decoding reverses the byte table. A token may end inside a character, so bytes are joined
before they are read as UTF-8; ids cut off inside a character decode to U+FFFD at the cut.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.models import BPE

from tarmac.llm.words import slices
from tarmac.session import read_table

#: Contractions, letters, numbers, other signs, then white space; a word takes the space before it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_PIECES = 150_000

#: Every byte as one printable character: itself where printable, else the next code point from 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_TO_CHAR = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}


def parse_ranks(vocabulary: bytes) -> list[bytes]:
    """Token bytes by id, from the contents of a ``.tiktoken`` file."""
    pairs = [line.split() for line in vocabulary.splitlines() if line]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def build_model(tokens: list[bytes]) -> BPE:
    """A BPE model that merges the neighbours whose union has the lowest rank first."""
    ranks = {token: i for i, token in enumerate(tokens) if token}
    merges = []
    for token in tokens:
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(ranks[a], ranks[b]) for a, b in halves if a in ranks and b in ranks]
        merges += [(_as_chars(tokens[a]), _as_chars(tokens[b])) for a, b in sorted(known)]
    vocab = {_as_chars(token): i for token, i in ranks.items()}
    return BPE(vocab=vocab, merges=merges, ignore_merges=True, cache_capacity=0)


def _as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CHAR)


class _Pieces(dict):
    """Ids of each piece as packed int32; forgets everything when full."""

    def __init__(self, model: BPE):
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        found = self.model.tokenize(_as_chars(piece.encode("utf-8")))
        ids = np.array([token.id for token in found], dtype=np.int32).tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids


def _list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, type=pa.int32()))


def _char_starts(texts: list[str], ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Character position, in its own text, of each token's first byte."""
    raw = np.frombuffer("".join(texts).encode("utf-8"), dtype=np.uint8)
    begins = np.cumsum(lengths[ids]) - lengths[ids]
    char_of = np.cumsum((raw & 0xC0) != 0x80) - 1
    text_starts = np.cumsum([0, *map(len, texts[:-1])])
    return (char_of[begins] if len(ids) else begins) - np.repeat(text_starts, counts)


#: Columns that encoding and decoding add.
ENCODED = {"token_ids": "array<int>", "token_starts": "array<int>"}
DECODED = {"decoded": "binary"}


def _with_columns(docs: DataFrame, added: dict[str, str]) -> StructType:
    return docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema


def _encoder(shared: Broadcast, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = parse_ranks(shared.value)
        lengths = np.array([len(token) for token in tokens])
        pieces = _Pieces(build_model(tokens))
        cut = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for start, stop in slices(batch[text]):
                rows = batch.slice(start, stop - start)
                texts = [value or "" for value in rows[text].to_pylist()]
                packed = [b"".join(map(pieces.__getitem__, cut.findall(value))) for value in texts]
                ids = np.frombuffer(b"".join(packed), dtype=np.int32)
                counts = np.array([len(p) // 4 for p in packed])
                begins = _char_starts(texts, ids, counts, lengths)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, _list_array(ids, counts), _list_array(begins, counts)],
                    names=[*rows.schema.names, "token_ids", "token_starts"],
                )

    return run


def _decoder(shared: Broadcast, token_ids: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [*parse_ranks(shared.value), b""]
        table = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        lengths = np.array([len(token) for token in tokens])
        places = np.cumsum(lengths) - lengths
        for batch in batches:
            column = batch[token_ids]
            out = []
            for row in range(len(column)):
                ids = column[row].values
                ids = np.zeros(0, np.int64) if ids is None else ids.fill_null(-1).to_numpy(zero_copy_only=False)
                ids = np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)
                sizes = lengths[ids]
                begins = np.cumsum(sizes) - sizes
                out.append(table[np.repeat(places[ids] - begins, sizes) + np.arange(sizes.sum())].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return run


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts`` (the character at which each token begins).

    A null or empty text has no tokens. Columns already named so are replaced; all others,
    repeated rows and row order within a partition stay.
    """
    kept = docs.drop("token_ids", "token_starts")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return kept.mapInArrow(_encoder(shared, text), _with_columns(kept, ENCODED))


def decode(docs: DataFrame, vocabulary: bytes, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the exact bytes of the ids (null ids: none).

    An id that the vocabulary lacks adds no bytes. Cast ``decoded`` to string for whole texts;
    for ids cut off inside a character use ``as_text``.
    """
    kept = docs.drop("decoded")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return kept.mapInArrow(_decoder(shared, token_ids), _with_columns(kept, DECODED))


def round_trip(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` encoded and decoded again: the same as ``decode(encode(docs))``, in one Python process a task."""
    kept = docs.drop("token_ids", "token_starts", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoder, decoder = _encoder(shared, text), _decoder(shared, "token_ids")
    return kept.mapInArrow(lambda batches: decoder(encoder(batches)), _with_columns(kept, ENCODED | DECODED))


def as_text(data: bytes) -> str:
    """Decoded bytes as text; a character cut in half becomes U+FFFD."""
    return data.decode("utf-8", errors="replace")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A vocabulary file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the bytes."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
