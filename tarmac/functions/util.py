from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    """Accept a column name or a Column; names are quoted so spaces and symbols are safe."""
    if isinstance(col, Column):
        return col
    return F.col(quote(col))


def quote(name: str) -> str:
    """Backtick-quote a column name such as ``0 - 520 cm`` or ``1160+cm``."""
    return "`" + name.replace("`", "``") + "`"
