"""Predictions from what is stored: the coming views of channels and the gross of later films."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.audience import run_channel_history_load
from quarry.plans.movies import clean_movies
from quarry.sources import read_table
from quarry.workspace import cut_lineage


def channel_forecast(history: DataFrame, as_of: date | None = None, horizon: int = 30) -> DataFrame:
    """Total views expected of each channel on the ``horizon`` days after ``as_of``, beside those measured since.

    A channel keeps the daily gain it had since its last fetch at least ``horizon`` days before ``as_of``, or since
    its first fetch if that is later; a fall in views counts as no gain.  Only fetches up to ``as_of`` (by default
    ``horizon`` days before the latest fetch) take part, and channels fetched on fewer than two dates until then are left out.
    """
    fetches = history.filter(F.col("views").isNotNull()).select(
        "channel_id", "fetched_at", F.to_date("fetched_at").alias("day"), "views"
    )
    latest = fetches.agg(F.date_sub(F.max("day"), horizon)).scalar()
    fetches = fetches.withColumn("as_of", F.lit(as_of) if as_of else latest)

    fetch = F.struct("day", "views")
    before = F.col("day") <= F.date_sub("as_of", horizon)
    known = fetches.filter("day <= as_of").groupBy("channel_id", "as_of").agg(
        F.min_by(fetch, "fetched_at").alias("first"),
        F.max_by(fetch, F.when(before, F.col("fetched_at"))).alias("earlier"),
        F.max_by(fetch, "fetched_at").alias("last"),
    ).filter("first.day < last.day")
    start = F.when(F.col("earlier.day") < F.col("last.day"), F.col("earlier")).otherwise(F.col("first"))
    gain = (F.col("last.views") - F.col("start.views")) / F.date_diff("last.day", "start.day")
    days = F.sequence(F.date_add("as_of", 1), F.date_add("as_of", horizon))
    expected = known.withColumn("start", start).select(
        "channel_id", "last", F.greatest(gain, F.lit(0.0)).alias("gain"), F.explode(days).alias("forecast_date")
    )
    measured = fetches.filter("day > as_of").groupBy("channel_id", F.col("day").alias("forecast_date")).agg(
        F.max_by("views", "fetched_at").alias("actual_views")
    )
    return expected.join(measured, ["channel_id", "forecast_date"], "left").select(
        "channel_id",
        "forecast_date",
        (F.col("last.views") + F.col("gain") * F.date_diff("forecast_date", "last.day")).alias("predicted_views"),
        "actual_views",
    )


#: What the gross is predicted from.  Names that few films share (star, writer) would be learnt by heart and are left out.
AMOUNTS = ["log_budget", "log_votes", "score", "runtime"]
NAMES = ["genre", "rating", "country"]


def gross_prediction(clean: DataFrame, first_year: int = 2016, features: int = 256, penalty: float = 0.1) -> DataFrame:
    """Gross of the films released from ``first_year`` on, as a ridge regression on all other films predicts it.

    The regression is linear in the logarithms of gross, budget and votes.  Names share ``features`` weights by their
    hash, so a name that no earlier film has adds a little noise and loses no row.  With no other film to learn from,
    a film's budget stands for its gross.
    """
    films = clean.withColumns({"log_budget": F.log1p("budget"), "log_votes": F.log1p("votes"), "log_gross": F.log1p("gross")})
    # The amounts stay apart from the hashed names, so no name shares a weight with one of them.
    films = FeatureHasher(inputCols=NAMES, outputCol="names", numFeatures=features).transform(films)
    films = VectorAssembler(inputCols=[*AMOUNTS, "names"], outputCol="features").transform(films)
    later = F.coalesce(F.col("correct_year") >= first_year, F.lit(False))
    learnt, predicted = cut_lineage(films.filter(~later)), films.filter(later)
    ridge = LinearRegression(labelCol="log_gross", predictionCol="log_predicted", regParam=penalty, solver="l-bfgs", maxIter=50)
    found = predicted.withColumn("log_predicted", F.col("log_budget")) if learnt.isEmpty() else ridge.fit(learnt).transform(predicted)
    return found.select(
        "name", "released", "correct_year", "gross", F.greatest(F.coalesce(F.expm1("log_predicted"), F.lit(1.0)), F.lit(1.0)).alias("predicted_gross")
    )


def run_channel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_forecast(run_channel_history_load(spark, data_dir))


def run_gross_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return gross_prediction(clean_movies(read_table(spark, data_dir, "movies")))
