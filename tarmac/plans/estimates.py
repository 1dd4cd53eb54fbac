"""Estimates that trade exactness for bounded cost: a reproducible sample and quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.sketches import bernoulli_sample, quantile_estimates, with_row_identity
from tarmac.plans.readings import prepare_reports
from tarmac.session import table_path

# Share of clean readings kept by the sample, and the seed that fixes which ones.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20200101


def sampled_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total volume estimated from a reproducible 5% sample of the clean readings.

    Each reading is kept or not by a hash of its file and position, so the sample is the same
    on every run and is drawn with a narrow filter: no shuffle before the monthly aggregate.
    """
    raw = with_row_identity(spark.read.parquet(table_path(tables_dir, "sensor_reports")))
    clean = prepare_reports(raw, keep=["_file", "_row"])
    sample = bernoulli_sample(clean, SAMPLE_FRACTION, SAMPLE_SEED)
    return (
        sample.groupBy(F.col("ReportDateYear").alias("year"), F.col("ReportDateMonth").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sample_rows"),
            (F.sum("TotalVolume") / F.lit(SAMPLE_FRACTION)).alias("estimated_total"),
        )
        .orderBy("year", "month")
    )


def approx_volume_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: exact reading count and approximate median, 90th and 99th percentile volume."""
    clean = prepare_reports(spark.read.parquet(table_path(tables_dir, "sensor_reports")))
    p50, p90, p99 = quantile_estimates("TotalVolume", [0.5, 0.9, 0.99])
    return (
        clean.groupBy(F.col("TimePeriodEndingHour").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            p50.cast("int").alias("p50"),
            p90.cast("int").alias("p90"),
            p99.cast("int").alias("p99"),
        )
        .orderBy("hour")
    )
