"""Column-shaping transforms: renaming, prefixing, lenient casts and NULL handling.

Each transform is one projection or filter, so chains of them collapse into a single
code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tarmac.functions.parsing import lenient_int
from tarmac.functions.util import as_col


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, whose present names match whatever their case, as in SQL.

    Raises when a source column is missing or names would collide.
    """
    new_names = {old.lower(): new for old, new in mapping.items()}
    present = {c.lower() for c in df.columns}
    missing = [c for c in mapping if c.lower() not in present]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    final = [new_names.get(c.lower(), c) for c in df.columns]
    _check_unique(final)
    return df.toDF(*final)


def prefix_columns(df: DataFrame, prefix: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Rename each listed column ``c`` (all by default) to ``<prefix>_c``."""
    chosen = list(cols) if cols is not None else list(df.columns)
    return rename(df, {c: f"{prefix}_{c}" for c in chosen})


def sanitize_names(df: DataFrame) -> DataFrame:
    """Delete spaces from every column name, keeping ``-``, ``+`` and case (``0 - 520 cm`` -> ``0-520cm``)."""
    names = [c.replace(" ", "") for c in df.columns]
    _check_unique(names)
    return df.toDF(*names)


def cast_lenient_ints(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse the listed text columns as int in place; junk becomes NULL (see ``lenient_int``)."""
    return df.withColumns({c: lenient_int(c) for c in cols})


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL, for auditing a column before and after cleaning."""
    return df.filter(as_col(col).isNull())


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (every column by default)."""
    subset = list(cols) if cols is not None else None
    return df.dropna(how="any", subset=subset)


def _check_unique(names: list[str]) -> None:
    seen: set[str] = set()
    dupes = sorted({n for n in names if n.lower() in seen or seen.add(n.lower())})
    if dupes:
        raise ValueError(f"column names would collide: {dupes}")
