"""The course of an epidemic in each country: its waves, and how long deaths follow cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.stats import pearson_pairs
from quarry.plans.epidemic import countries, typed_deaths
from quarry.sources import read_table


def daily_counts(deaths: DataFrame) -> DataFrame:
    """New cases and deaths of each country by ``day``, the number of days since 1970; a day without any value is NULL."""
    return typed_deaths(countries(deaths)).groupBy("location", F.unix_date(F.to_date("date")).alias("day")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )


def epidemic_waves(deaths: DataFrame, least_days: int = 14) -> DataFrame:
    """One row per country and wave, with its dates, its peak and its cases and deaths.

    A wave starts where the cases of the last seven days begin to exceed those of the seven days before, and
    do so for ``least_days`` days on end.  It lasts until the next wave starts, or to the country's last day.
    """
    daily = daily_counts(deaths)
    span = daily.groupBy("location").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = span.select("location", F.explode("days").alias("day")).join(daily, ["location", "day"], "left")

    by_day = Window.partitionBy("location").orderBy("day")
    week = lambda back: F.coalesce(F.sum("cases").over(by_day.rangeBetween(-6 - back, -back)), F.lit(0.0))
    rising = calendar.withColumn("weekly", week(0)).withColumn("rises", F.col("weekly") > week(7))
    # Rising days that follow each other have the same number of other days before them.
    runs = rising.withColumn("run", F.count_if(~F.col("rises")).over(by_day))
    run = Window.partitionBy("location", "run", "rises")
    first = F.col("rises") & (F.count(F.lit(1)).over(run) >= least_days) & (F.col("day") == F.min("day").over(run))
    waves = runs.withColumn("first", first).withColumn("wave", F.count_if("first").over(by_day)).filter("wave > 0")

    date = lambda day: F.date_from_unix_date(day)
    peak = F.max(F.struct("weekly", (-F.col("day")).alias("earliest")))
    return waves.groupBy("location", F.col("wave").cast("int").alias("wave")).agg(
        date(F.min("day")).alias("start_date"),
        date((-peak["earliest"]).cast("int")).alias("peak_date"),
        date(F.max("day")).alias("end_date"),
        peak["weekly"].alias("peak_weekly_cases"),
        F.sum("cases").alias("new_cases"),
        F.sum("deaths").alias("new_deaths"),
    )


def _delayed(longest: int) -> Column:
    """The deaths of this and the ``longest`` following days, each with its ``day``."""
    following = Window.partitionBy("location").orderBy("day").rangeBetween(0, longest)
    return F.collect_list(F.when(F.col("deaths").isNotNull(), F.struct("day", "deaths"))).over(following)


def death_delay(deaths: DataFrame, longest: int = 60, least_days: int = 60) -> DataFrame:
    """By how many days deaths follow cases in each country: the delay at which the two correlate best.

    Delays of 0 to ``longest`` days are tried, and count with ``least_days`` pairs of days at least.  Of delays that
    correlate equally well the shortest is taken.  All is NULL for a country where no delay counts.
    """
    daily = daily_counts(deaths)
    pairs = daily.withColumn("later", _delayed(longest)).filter("cases IS NOT NULL").select("location", "day", "cases", F.inline("later").alias("later_day", "later_deaths"))
    delayed = pairs.select("location", (F.col("later_day") - F.col("day")).alias("delay_days"), "cases", "later_deaths")
    fits = pearson_pairs(delayed, [("cases", "later_deaths")], ["location", "delay_days"]).filter((F.col("n") >= least_days) & F.col("r").isNotNull())
    best = F.max("r").over(Window.partitionBy("location"))
    found = fits.withColumn("best", best).filter(F.col("r") >= F.col("best") - 1e-9)
    chosen = found.groupBy("location").agg(F.min(F.struct("delay_days", "r", "n")).alias("fit"))
    return daily.select("location").distinct().join(chosen, "location", "left").select(
        "location", F.col("fit.delay_days").alias("delay_days"), F.col("fit.r").alias("correlation"), F.col("fit.n").alias("day_count")
    )


def run_epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_waves(read_table(spark, data_dir, "deaths"))


def run_death_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_delay(read_table(spark, data_dir, "deaths"))
