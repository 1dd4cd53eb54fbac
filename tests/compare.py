"""Row-set comparison between a Spark result and rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(spark_df, expected_rows, ordered: bool = False) -> None:
    got = normalize_rows(spark_df.collect())
    want = normalize_rows(expected_rows)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)} expected; "
            f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}"
        )


def assert_matches_sql(spark_df, duck, sql: str, ordered: bool = False) -> None:
    rel = duck.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    assert_same_rows(spark_df, rel.fetchall(), ordered=ordered)
