"""What formatted conversations hold, read back from them to check that nothing was lost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.reply_trees import as_replies, format_trees, masked_text, read_turns

FACTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for tree, text, loss in zip(*(batch[name].to_pylist() for name in ("tree_id", "formatted", "loss")), strict=True):
            turns, learned = read_turns(text), masked_text(text, loss)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            digests = [hashlib.sha256(part.encode()).hexdigest() for part in (said, learned)]
            rows.append((tree, len(turns), digests[0], len(learned), digests[1], len(text)))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in FACTS.split(", ")])


def chat_facts(conversations: DataFrame) -> DataFrame:
    """Turns, learned text and length of every formatted conversation, digested.

    Formats ``conversations`` (``conv_id, turn, role, text``) and reads the result back, one row
    per conversation. Nulls, ties and repeated rows are as in ``numbered_turns``; no rows give none.
    """
    return format_trees(as_replies(conversations)).mapInArrow(_facts, FACTS)
