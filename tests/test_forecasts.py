"""Forecasts are better than simple guesses and don't look at what they predict."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import forecasts
from quarry.plans.audience import run_channel_history_load
from quarry.plans.movies import clean_movies
from quarry.sources import read_table


def test_views_of_known_channels(spark):
    rows = [("a", "2024-01-01", 100), ("a", "2024-02-10", 500), ("a", "2024-03-01", 700), ("a", "2024-03-03", 750),
            ("fell", "2024-02-01", 90), ("fell", "2024-02-20", 80), ("once", "2024-02-20", 5), ("a", "2024-03-02", None)]
    history = spark.createDataFrame(rows, "channel_id string, t string, views long").withColumn("fetched_at", F.col("t").cast("timestamp_ntz"))
    found = forecasts.channel_forecast(history, date(2024, 3, 1), 3).orderBy("channel_id", "forecast_date").collect()
    # From 10 February to 1 March channel a gained 200 views in 20 days.
    assert [tuple(r)[2:] for r in found] == [(710.0, None), (720.0, 750), (730.0, None), (80.0, None), (80.0, None), (80.0, None)]


def test_views_against_the_last_count(spark, sf001):
    history = run_channel_history_load(spark, sf001).cache()
    found = forecasts.channel_forecast(history).collect()
    as_of = min(r["forecast_date"] for r in found)
    known = history.filter(F.col("views").isNotNull() & (F.to_date("fetched_at") < F.lit(as_of)))
    last = dict(known.groupBy("channel_id").agg(F.max_by("views", "fetched_at")).collect())
    seen = [r for r in found if r["actual_views"] is not None]
    error = sum(abs(r["predicted_views"] - r["actual_views"]) for r in seen)
    assert seen and error <= 0.5 * sum(abs(last[r["channel_id"]] - r["actual_views"]) for r in seen)


def test_gross_against_the_median(spark, sf001):
    clean = clean_movies(read_table(spark, sf001, "movies")).cache()
    later = F.coalesce(F.col("correct_year") >= 2016, F.lit(False))
    found = forecasts.gross_prediction(clean).collect()
    median = np.median([r[0] for r in clean.filter(~later).select("gross").collect()])
    actual = np.log1p([r["gross"] for r in found])
    error = np.abs(np.log1p([r["predicted_gross"] for r in found]) - actual).mean()
    assert len(found) == clean.filter(later).count() and all(r["predicted_gross"] > 0 for r in found)
    assert error <= 0.85 * np.abs(np.log1p(median) - actual).mean()


def test_gross_of_small_tables(spark, odd):
    assert all(r["predicted_gross"] > 0 for r in forecasts.run_gross_prediction(spark, odd).collect())
    forecasts.run_channel_forecast(spark, odd).collect()


def test_gross_without_earlier_films(spark, sf001):
    late = clean_movies(read_table(spark, sf001, "movies")).filter("correct_year >= 2016")
    found = forecasts.gross_prediction(late).collect()
    assert len(found) == late.count() > 0 and all(r["predicted_gross"] > 0 for r in found)
    assert forecasts.gross_prediction(late.limit(0)).collect() == []
