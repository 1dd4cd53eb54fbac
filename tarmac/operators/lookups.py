"""Lookups of facts against dimension tables.

Joins are plain equality joins, so NULL keys never match and a dimension key listed twice
multiplies the fact row, exactly as in SQL. A dimension is broadcast only after its size in
bytes has been checked against a bound; otherwise Spark shuffles both sides, and adaptive execution
splits skewed fact keys (such as a hub airport) across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.util import quote
from tarmac.operators.columns import prefix_columns
from tarmac.session import materialize

# Largest dimension, in bytes, that is shipped whole to every task instead of shuffling the facts.
DEFAULT_BROADCAST_BYTES = 64 << 20

JoinKeys = Sequence[str] | Sequence[tuple[str, str]] | Mapping[str, str]


def size_in_bytes(df: DataFrame) -> int:
    """Bytes of the values in ``df``, from one aggregate: text by its length, other values 16 each."""
    text = [F.coalesce(F.octet_length(quote(c)), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    row = sum(text, F.lit(16 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row)).first()[0] or 0


def bounded_broadcast(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, save: bool = False) -> DataFrame:
    """Mark ``dim`` for broadcast when its values take at most ``max_bytes`` bytes.

    A table computed from the facts (an aggregate over them) is first saved to the shared
    checkpoint folder with ``save``: the check and the join then read the saved copy instead
    of computing it twice.
    """
    if max_bytes <= 0:
        return dim
    if save:
        dim = materialize(dim)
    return F.broadcast(dim) if size_in_bytes(dim) <= max_bytes else dim


def _pairs(on: JoinKeys) -> list[tuple[str, str]]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: JoinKeys,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``dim`` to ``fact`` on ANDed equalities ``fact[a] == dim[b]``.

    Keys named alike on both sides appear once (the fact's copy); differently named keys are
    both kept. Other column names must not clash; prefix the dimension first if they do.
    """
    pairs = _pairs(on)
    shared = [a for a, b in pairs if a == b]
    clash = (set(fact.columns) & set(dim.columns)) - set(shared)
    if clash:
        raise ValueError(f"columns on both sides of the lookup: {sorted(clash)}")
    right = bounded_broadcast(dim, max_broadcast_bytes) if how in ("left", "inner") else dim
    if len(shared) == len(pairs):
        return fact.join(right, shared, how)
    f, d = fact.alias("_fact"), right.alias("_dim")
    cond = None
    for a, b in pairs:
        term = F.col(f"_fact.`{a}`") == F.col(f"_dim.`{b}`")
        cond = term if cond is None else cond & term
    cols = [F.col(f"_fact.`{c}`") for c in fact.columns] + [
        F.col(f"_dim.`{c}`") for c in dim.columns if c not in shared
    ]
    return f.join(d, cond, how).select(*cols)


def lookup_roles(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Look one dimension up once per role, e.g. ``{'origin': 'origin', 'dest': 'destination'}``.

    Each role gets the dimension with every column renamed ``<prefix>_<column>``, so the two
    copies never clash.
    """
    out = fact
    for prefix, fact_col in roles.items():
        role_dim = prefix_columns(dim, prefix)
        out = lookup(out, role_dim, [(fact_col, f"{prefix}_{key}")], "left", max_broadcast_bytes)
    return out


def denormalize(
    fact: DataFrame,
    steps: Sequence[tuple[DataFrame, JoinKeys]],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Chain left lookups; a later step may join on a column brought in by an earlier one."""
    out = fact
    for dim, on in steps:
        out = lookup(out, dim, on, "left", max_broadcast_bytes)
    return out


def align(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on shared key names, giving one merged copy of each key."""
    return left.join(right, list(on), "full")
