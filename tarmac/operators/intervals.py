"""Date ranges: merging them and finding what they leave open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def open_ranges(keys: DataFrame, covered: DataFrame, key: str, first: Column, last: Column) -> DataFrame:
    """``key, start_date, end_date``: the longest runs of days from ``first`` to ``last`` that nothing covers.

    ``covered`` has ``key, start_date, end_date``, both days included; ranges may overlap, lie outside
    or end before they start, which covers nothing. Only the keys of ``keys`` are looked at. A range ends a
    run where it starts later than the day after all ranges before it have ended, so ranges are
    never unfolded into days.
    """
    inside = covered.select(key, F.greatest("start_date", first).alias("start_date"), F.least("end_date", last).alias("end_date"))
    keys = keys.select(key).distinct()
    inside = inside.filter("start_date <= end_date").distinct().join(keys, key, "left_semi")
    # The days just outside the period count as covered, so that every run lies between two ranges.
    edges = F.array(*[F.struct(day.alias("start_date"), day.alias("end_date")) for day in (F.date_sub(first, 1), F.date_add(last, 1))])
    ranges = inside.unionByName(keys.select(key, F.inline(edges)))
    before = Window.partitionBy(key).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranges.withColumn("_covered", F.max("end_date").over(before)).filter(F.date_add("_covered", 1) < F.col("start_date"))
    return runs.select(key, F.date_add("_covered", 1).alias("start_date"), F.date_sub("start_date", 1).alias("end_date"))
