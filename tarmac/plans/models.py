"""Learned models: a volume forecast, a delay-risk classifier and clusters of site profiles.

Models are fitted with Spark's own aggregates or with Spark ML, so training data never leaves
the executors: the forecast is a set of grouped means, the classifier a distributed logistic
regression, and the clustering distributed k-means over one short vector per site.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import hhmm_clock
from tarmac.operators.lookups import bounded_broadcast
from tarmac.plans.flights import LATE_MINUTES, flights_table
from tarmac.plans.readings import clean_readings
from tarmac.plans.traffic import with_site
from tarmac.session import materialize

# Readings before this date train the forecast; later ones test it.
FORECAST_SPLIT = "2020-07-01"
# Share of flight examples used for training; the rest test the classifier.
TRAIN_PERCENT = 80
# Columns whose values have late odds of their own, and how many average flights each value is given.
ODDS_OF = ["origin", "destination", "hour"]
PRIOR_FLIGHTS = 100
# L2 penalty of the delay-risk regression.
REGULARIZATION = 0.03
# Number of traffic-profile clusters; k-means returns fewer when fewer sites differ.
PROFILE_CLUSTERS = 4


# --- Volume forecast -------------------------------------------------------------------------


def fit_volume_forecast(train: DataFrame) -> dict[str, DataFrame]:
    """Fit a multiplicative forecast: site-hour mean x weekday-hour factor x month factor.

    Each factor is a ratio of grouped sums. The readings are summed once, per site, hour,
    weekday and month; all factors follow from that table. The site-hour table (one row per
    site and hour) is saved once and broadcast after a size check; the weekday-hour and month
    factors have at most 7 x 24 and 12 rows by construction and are broadcast as they are.
    """
    cells = materialize(
        train.groupBy("site", "hour", "weekday", "month").agg(F.sum("y").alias("y"), F.count("y").alias("n"))
    )
    mean = F.sum("y") / F.sum("n")
    site_hour = bounded_broadcast(cells.groupBy("site", "hour").agg(mean.alias("base")), save=True)
    with_base = cells.join(site_hour, ["site", "hour"]).withColumn("expected", F.col("base") * F.col("n"))
    weekday = with_base.groupBy("weekday", "hour").agg(
        (F.sum("y") / F.sum("expected")).alias("weekday_factor")
    )
    scaled = with_base.join(F.broadcast(weekday), ["weekday", "hour"]).withColumn(
        "fitted", F.col("expected") * F.col("weekday_factor")
    )
    month = scaled.groupBy("month").agg((F.sum("y") / F.sum("fitted")).alias("month_factor"))
    overall = cells.agg(mean.alias("overall"))
    return {"site_hour": site_hour, "weekday": weekday, "month": month, "overall": overall}


def predict_volume(model: dict[str, DataFrame], readings: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``baseline`` (the site-hour training mean, else the overall mean)."""
    overall = model["overall"].scalar()
    out = (
        readings.join(model["site_hour"], ["site", "hour"], "left")
        .join(F.broadcast(model["weekday"]), ["weekday", "hour"], "left")
        .join(F.broadcast(model["month"]), ["month"], "left")
    )
    baseline = F.coalesce(F.col("base"), overall)
    prediction = (
        baseline
        * F.coalesce(F.col("weekday_factor"), F.lit(1.0))
        * F.coalesce(F.col("month_factor"), F.lit(1.0))
    )
    return out.withColumns({"baseline": baseline, "prediction": prediction})


def volume_forecast(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Forecast each reading's volume from site, hour, weekday and month; score it on later readings.

    Returns the number of test readings, the forecast's mean absolute error and that of the
    site-hour mean it refines.
    """
    clean = with_site(clean_readings(spark, tables_dir, clean)).select(
        "site",
        F.col("TimePeriodEndingHour").alias("hour"),
        F.col("ReportDateWeekday").alias("weekday"),
        F.col("ReportDateMonth").alias("month"),
        F.col("ReportDate").alias("date"),
        F.col("TotalVolume").cast("double").alias("y"),
    )
    split = F.lit(FORECAST_SPLIT).cast("date")
    model = fit_volume_forecast(clean.filter(F.col("date") < split))
    scored = predict_volume(model, clean.filter(F.col("date") >= split))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("y"))).alias("baseline_mae"),
    )


# --- Delay risk ------------------------------------------------------------------------------


def delay_examples(flights: DataFrame) -> DataFrame:
    """Labelled examples: flights with a delay; label 1 when it exceeds 15 minutes.

    ``in_training`` is decided by a hash of the whole row, so equal rows fall on the same side
    and every run gives the same split.
    """
    content = F.xxhash64(*[F.col(c) for c in flights.columns])
    return flights.filter(F.col("delay").isNotNull()).select(
        F.coalesce(F.col("origin"), F.lit("?")).alias("origin"),
        F.coalesce(F.col("destination"), F.lit("?")).alias("destination"),
        F.coalesce(F.hour(hhmm_clock("date", 1)), F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.hour(hhmm_clock("date", 1)), F.lit(12)).cast("double").alias("hour_of_day"),
        F.coalesce(F.col("distance"), F.lit(0)).cast("double").alias("distance"),
        (F.col("delay") > LATE_MINUTES).cast("double").alias("label"),
        (F.pmod(content, F.lit(100)) < TRAIN_PERCENT).alias("in_training"),
    )


def late_odds(train: DataFrame, col: str, overall: float) -> DataFrame:
    """``col`` and ``<col>_odds``: the log odds of a late departure for each of its values.

    Each value is given ``PRIOR_FLIGHTS`` flights with the ``overall`` late rate, so codes seen rarely
    stay close to it.
    """
    rate = (F.sum("label") + overall * PRIOR_FLIGHTS) / (F.count(F.lit(1)) + PRIOR_FLIGHTS)
    rates = train.groupBy(col).agg(rate.alias("_rate"))
    return rates.select(col, F.log(F.col("_rate") / (1.0 - F.col("_rate"))).alias(f"{col}_odds"))


def delay_risk_pipeline(reg: float = REGULARIZATION) -> Pipeline:
    """A regularised logistic regression on the late odds of codes and hour, the hour of day and the distance."""
    assemble = VectorAssembler(
        inputCols=[*(f"{c}_odds" for c in ODDS_OF), "hour_of_day", "distance"], outputCol="features"
    )
    return Pipeline(stages=[assemble, LogisticRegression(maxIter=50, regParam=reg, standardization=True)])


def delay_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a late-departure classifier on 80% of flights and report its test AUC."""
    examples = delay_examples(flights_table(spark, tables_dir))
    rated, train = examples, examples.filter("in_training")
    overall = min(max(train.agg(F.avg("label")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    for col in ODDS_OF:
        odds = bounded_broadcast(late_odds(train, col, overall), save=True)
        rated = rated.join(odds, col, "left").fillna(math.log(overall / (1 - overall)), [f"{col}_odds"])
    test = rated.filter("not in_training")
    scored = delay_risk_pipeline().fit(rated.filter("in_training")).transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum("label").cast("bigint").alias("positives"),
    ).withColumn("auc", F.lit(float(auc)))


# --- Site profiles ---------------------------------------------------------------------------


def weekly_profiles(clean: DataFrame) -> DataFrame:
    """One row per site: total volume and its weekly profile, the share of volume in each of the
    168 weekday-hour cells (Sunday 00h first).

    Volumes are first summed per site and cell, so each site gathers at most 168 numbers.
    """
    cell = (F.col("ReportDateWeekday") - 1) * 24 + F.col("TimePeriodEndingHour")
    cells = with_site(clean).groupBy("site", cell.alias("cell")).agg(F.sum("TotalVolume").alias("v"))
    per_site = cells.groupBy("site").agg(
        F.sum("v").alias("total_volume"), F.map_from_entries(F.collect_list(F.struct("cell", "v"))).alias("_m")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(167)),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0))
        / F.when(F.col("total_volume") > 0, F.col("total_volume")),
    )
    return per_site.select("site", "total_volume", F.transform(share, lambda x: F.coalesce(x, F.lit(0.0))).alias("profile"))


def site_profile_clusters(
    spark: SparkSession, tables_dir: str, clean: DataFrame | None = None, clusters: int = PROFILE_CLUSTERS
) -> DataFrame:
    """Group sites by the shape of their weekly traffic profile (k-means on volume shares).

    Returns each site's cluster, total volume, weekend share of volume and busiest hour.
    """
    profiles = weekly_profiles(clean_readings(spark, tables_dir, clean)).withColumn(
        "features", array_to_vector("profile")
    )
    clustered = KMeans(k=clusters, seed=7, featuresCol="features").fit(profiles).transform(profiles)
    weekend = F.aggregate(
        F.filter(F.arrays_zip(F.sequence(F.lit(0), F.lit(167)).alias("i"), F.col("profile").alias("p")),
                 lambda c: (c["i"] < 24) | (c["i"] >= 144)),
        F.lit(0.0),
        lambda acc, c: acc + c["p"],
    )
    by_hour = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.aggregate(
            F.filter(F.arrays_zip(F.sequence(F.lit(0), F.lit(167)).alias("i"), F.col("profile").alias("p")),
                     lambda c: c["i"] % 24 == h),
            F.lit(0.0),
            lambda acc, c: acc + c["p"],
        ),
    )
    peak = F.array_position(by_hour, F.array_max(by_hour)) - 1
    return clustered.select(
        "site",
        F.col("prediction").cast("int").alias("cluster"),
        "total_volume",
        weekend.alias("weekend_share"),
        peak.cast("int").alias("peak_hour"),
    )
