"""Epidemic panel analyses: mortality, infection, deaths and vaccination coverage.

Inputs are two daily panels keyed by location and date, ``deaths`` and
``vaccinations``.  Pre-aggregated rows (world, continents, income bands) have
a NULL ``continent``; "countries" means ``continent IS NOT NULL``.  Counts
stored as text are read as whole numbers (other text becomes NULL), and rows
sent twice are counted once wherever a sum would see them twice.  Maxima are
insensitive to repeated rows, so those queries skip the de-duplication
shuffle.

Each analysis is a ``DataFrame -> DataFrame`` function; the ``run_*``
functions read the raw tables from a data folder and apply them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarry.functions import is_bad_whole_number, percent_of, whole_number
from quarry.operators.ranking import competition_rank
from quarry.operators.windows import latest_per_key, month_bucket, running_sum
from quarry.sources import read_table
from quarry.sources.files import read_csv, read_or_empty, read_updated, update_table, write_csv, write_table
from quarry.sources.saved import refill_staging_table, save_query
from quarry.workspace import input_tag, workspace

DEATH_COUNTS = ["total_deaths", "new_deaths"]
VACCINATION_COUNTS = ["new_tests", "total_tests", "total_vaccinations", "people_vaccinated", "new_vaccinations"]

# Pre-aggregated groups left out of the per-continent death totals (besides income bands).
NOT_CONTINENTS = ["World", "European Union", "International"]

DEFAULT_START = datetime(2020, 12, 9)
DEFAULT_CUTOFF = datetime(2021, 1, 1)


# --------------------------------------------------------------------------- typing


def typed_counts(df: DataFrame, count_cols: list[str]) -> DataFrame:
    """Text counts as ``bigint`` (whole numbers only); other columns unchanged."""
    return df.select(*[whole_number(c).alias(c) if c in count_cols else F.col(c) for c in df.columns])


PANEL_KEY = ["iso_code", "date"]


def one_row_per_day(panel: DataFrame) -> DataFrame:
    """Each sent location-day once.

    The panels send some rows twice, and two rows of the same (iso_code,
    date) are always exact copies, so keeping one row per key equals
    dropping exact repeats.  Deduplicating on the key rather than on every
    column lets Spark prune the columns a query does not use before the
    shuffle, instead of reading and shuffling the whole row.  Filters on
    other columns are applied to the raw rows first (a filter keeps or drops
    all copies of a row alike), so they still reach the Parquet scan.
    """
    return panel.dropDuplicates(PANEL_KEY)


def typed_deaths(deaths: DataFrame) -> DataFrame:
    """Deaths rows, repeats removed, with their text counts typed."""
    return typed_counts(one_row_per_day(deaths), DEATH_COUNTS)


def typed_vaccinations(vaccinations: DataFrame) -> DataFrame:
    return typed_counts(one_row_per_day(vaccinations), VACCINATION_COUNTS)


def countries(df: DataFrame) -> DataFrame:
    return df.filter(F.col("continent").isNotNull())


def count_quarantine(df: DataFrame, table: str, count_cols: list[str]) -> DataFrame:
    """Text counts that do not parse, all columns checked in one pass: one row per bad value, naming column and raw text."""
    checked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"), is_bad_whole_number(c).alias("_bad"))
        for c in count_cols
    ])
    bad = F.inline(F.filter(checked, lambda value: value["_bad"]))
    return df.select(F.lit(table).alias("table_name"), "iso_code", "location", "date", bad).drop("_bad")


# --------------------------------------------------------------------------- mortality


def mortality(df: DataFrame) -> DataFrame:
    return df.withColumn("_mortality", percent_of(whole_number("total_deaths"), "total_cases"))


def peak_mortality(deaths: DataFrame) -> DataFrame:
    """Per location, the highest deaths-to-cases percentage of any day (all rows)."""
    return (
        mortality(deaths)
        .groupBy("location")
        .agg(F.max("_mortality").alias("mortality_percentage"))
    )


def latest_rows(deaths: DataFrame) -> DataFrame:
    """Rows on the latest date of the whole table (a scalar subquery, evaluated once)."""
    latest = deaths.agg(F.max("date")).scalar()
    return deaths.filter(F.col("date") == latest)


def latest_mortality(deaths: DataFrame) -> DataFrame:
    """Mortality percentage of every location reporting on the table's latest date."""
    return (
        mortality(latest_rows(deaths))
        .groupBy("location", "date")
        .agg(F.max("_mortality").alias("mortality_percentage"))
        .orderBy("location")
    )


def peer_mortality(deaths: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Latest mortality for locations with chosen iso codes, lowest first.

    Without ``codes``, the three smallest iso codes among countries are used.
    """
    spark = deaths.sparkSession
    if codes is None:
        chosen = countries(deaths).select("iso_code").distinct().orderBy("iso_code").limit(3)
    else:
        chosen = spark.createDataFrame([(c,) for c in codes], "iso_code string")
    # `chosen` holds a handful of codes: its size is bounded by the parameter.
    peers = latest_rows(deaths).join(F.broadcast(chosen), "iso_code", "left_semi").select("location")
    return (
        latest_mortality(deaths)
        .join(peers.distinct(), "location", "left_semi")
        .orderBy(F.col("mortality_percentage").asc_nulls_first(), "location")
    )


def continent_codes(deaths: DataFrame, continent: str = "Asia", view_name: str = "continent_codes") -> DataFrame:
    """Saved, rerunnable lookup of distinct (iso_code, location) of one continent."""
    query = (
        deaths.filter(F.col("continent") == F.lit(continent))
        .select("iso_code", "location")
        .distinct()
    )
    return save_query(query, view_name).orderBy("iso_code", "location")


# --------------------------------------------------------------------------- infection


def infection_rate(deaths: DataFrame) -> DataFrame:
    """Per (location, population): peak case count and peak share of population infected."""
    return (
        deaths.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("infection_to_date"),
            F.max(percent_of("total_cases", "population")).alias("infected_rate_population"),
        )
        .orderBy(F.col("infected_rate_population").desc_nulls_last(), "location")
    )


def infection_rank(deaths: DataFrame) -> DataFrame:
    """Standing of each (location, population) by peak share infected; NULL shares rank last."""
    rates = infection_rate(deaths).select("location", "population", "infected_rate_population")
    ranked = competition_rank(rates, "infected_rate_population", "infection_rank", descending=True, nulls_last=True)
    groups = rates.agg(F.count(F.lit(1))).scalar()
    return ranked.select(
        "location", "population", "infected_rate_population", "infection_rank",
        groups.alias("group_count"),
    )


def infection_timeline(deaths: DataFrame) -> DataFrame:
    """Per (location, population, date): cases to date and share infected."""
    return (
        deaths.groupBy("location", "population", "date")
        .agg(
            F.max("total_cases").alias("max_infection_count"),
            F.max(percent_of("total_cases", "population")).alias("percent_population_infected"),
        )
        .orderBy(F.col("location").asc(), F.col("date").desc())
    )


# --------------------------------------------------------------------------- deaths


def death_ranking(deaths: DataFrame, countries_only: bool = True) -> DataFrame:
    """Peak cumulative deaths per location, compared as numbers, highest first."""
    rows = countries(deaths) if countries_only else deaths
    return (
        rows.groupBy("location")
        .agg(F.max(whole_number("total_deaths")).alias("death_count"))
        .orderBy(F.col("death_count").desc_nulls_last(), "location")
    )


def country_list(deaths: DataFrame) -> DataFrame:
    return countries(deaths).select("location").distinct()


def deaths_per_population(deaths: DataFrame) -> DataFrame:
    return (
        countries(deaths)
        .groupBy("location", "population")
        .agg(F.max(whole_number("total_deaths")).alias("death_count"))
        .withColumn("death_rate_to_population", percent_of("death_count", "population"))
        .orderBy(F.col("death_rate_to_population").desc_nulls_last(), "location")
    )


def daily_totals(deaths: DataFrame) -> DataFrame:
    """Countries per date: new cases, new deaths and their ratio (not cumulative)."""
    return (
        typed_deaths(countries(deaths))
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn("death_percentage", percent_of("total_deaths", "total_cases"))
        .orderBy("date")
    )


def mortality_trend(deaths: DataFrame) -> DataFrame:
    """Countries per month: new cases, new deaths and the ratio of the two sums."""
    return (
        typed_deaths(countries(deaths))
        .groupBy("location", F.trunc("date", "month").alias("month"))
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
        .withColumn("mortality_percentage", percent_of("new_deaths", "new_cases"))
        .orderBy("location", "month")
    )


def world_summary(deaths: DataFrame) -> DataFrame:
    """One row of country totals: new cases, new deaths and death percentage."""
    return (
        typed_deaths(countries(deaths))
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn("death_percentage", percent_of("total_deaths", "total_cases"))
    )


def continent_deaths(deaths: DataFrame) -> DataFrame:
    """Total new deaths per pre-aggregated group, less world-level groups and income bands."""
    groups = typed_deaths(
        deaths.filter(
            F.col("continent").isNull()
            & ~F.col("location").isin(*NOT_CONTINENTS)
            & ~F.lower(F.col("location")).endswith("income")
        )
    )
    return (
        groups.groupBy("location")
        .agg(F.sum("new_deaths").alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last(), "location")
    )


# --------------------------------------------------------------------------- vaccinations


def daily_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Countries: population beside each day's new vaccinations (panels joined on location and date).

    Locations are matched after removing trailing spaces from both sides.
    """
    d = typed_deaths(countries(deaths)).select(
        "continent", "location", "date", "population", F.rtrim("location").alias("_loc")
    )
    v = typed_vaccinations(vaccinations).select(
        F.rtrim("location").alias("_loc"), F.col("date").alias("_date"), "new_vaccinations"
    )
    joined = d.join(v, (d["_loc"] == v["_loc"]) & (d["date"] == v["_date"]), "inner")
    return joined.select("continent", "location", "date", "population", "new_vaccinations")


def first_vaccination(vaccinations: DataFrame, cutoff: datetime | None = DEFAULT_CUTOFF) -> DataFrame:
    """Countries: first date with a reported vaccination count before ``cutoff`` (exclusive)."""
    rows = countries(vaccinations).filter(whole_number("new_vaccinations").isNotNull())
    if cutoff is not None:
        rows = rows.filter(F.col("date") < F.lit(cutoff).cast("timestamp_ntz"))
    return (
        rows.groupBy(F.rtrim("location").alias("location"))
        .agg(F.min("date").alias("first_date"))
        .orderBy("first_date", "location")
    )


def cumulative_vaccinations(
    deaths: DataFrame, vaccinations: DataFrame, start: datetime = DEFAULT_START
) -> DataFrame:
    """Daily vaccinations from ``start`` to the latest date, with a running total per location.

    The date filter runs before the total, so earlier days never count.  The
    running total is split by month so one long series spreads over tasks.
    """
    latest = deaths.agg(F.max("date")).scalar()
    in_range = (F.col("date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("date") <= latest)
    # Repeats are exact copies, so the range can be applied to the raw rows, where it
    # reaches the Parquet scans, before they are deduplicated and joined.
    rows = daily_vaccinations(deaths.filter(in_range), vaccinations.filter(in_range))
    return running_sum(
        rows, ["location"], "date", "new_vaccinations", "total_vaccinations_over_time",
        bucket=month_bucket("date"),
    )


def total_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    return daily_vaccinations(deaths, vaccinations).agg(F.sum("new_vaccinations").alias("sum_of_vaccs"))


def vaccination_coverage(deaths: DataFrame, vaccinations: DataFrame, start: datetime = DEFAULT_START) -> DataFrame:
    """Running vaccination total as a percentage of population (doses, so not capped at 100)."""
    return cumulative_vaccinations(deaths, vaccinations, start).withColumn(
        "vaccinations_percentage", percent_of("total_vaccinations_over_time", "population")
    )


STAGING_SCHEMA = StructType([
    StructField("continent", StringType()),
    StructField("location", StringType()),
    StructField("date", TimestampNTZType()),
    StructField("population", DecimalType(18, 0)),
    StructField("new_vaccinations", DecimalType(18, 0)),
    StructField("total_vaccinations", DecimalType(18, 0)),
])


def vaccination_coverage_staged(
    deaths: DataFrame, vaccinations: DataFrame, table: str, location: str, start: datetime = DEFAULT_START
) -> DataFrame:
    """Coverage computed through a typed staging table that later queries can reuse."""
    staged = refill_staging_table(
        cumulative_vaccinations(deaths, vaccinations, start), table, STAGING_SCHEMA, location
    )
    return staged.withColumn("vaccinations_percentage", percent_of("total_vaccinations", "population"))


# --------------------------------------------------------------------------- combined


def location_scorecard(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country: peak mortality, infection and death shares, first dose, latest coverage.

    The three deaths measures come from one scan: a partial aggregate per
    (location, population), as the separate analyses define them, then a
    small aggregate per location.
    """
    is_country = F.col("continent").isNotNull()
    per_population = deaths.groupBy("location", "population").agg(
        F.max(percent_of(whole_number("total_deaths"), "total_cases")).alias("_mortality"),
        F.max(percent_of("total_cases", "population")).alias("_infected"),
        F.max(F.when(is_country, whole_number("total_deaths"))).alias("_death_count"),
        F.max(is_country).alias("_country"),
    )
    per_location = per_population.groupBy("location").agg(
        F.max("_mortality").alias("mortality_percentage"),
        F.max("_infected").alias("infected_rate_population"),
        F.max(percent_of("_death_count", "population")).alias("death_rate_to_population"),
        F.max("_country").alias("_country"),
    ).filter(F.col("_country"))
    first = first_vaccination(vaccinations, cutoff=None)
    coverage = latest_per_key(
        vaccination_coverage(deaths, vaccinations).select("location", "date", "vaccinations_percentage"),
        ["location"], ["date"],
    ).select("location", "vaccinations_percentage")
    return (
        per_location.join(first, "location", "left")
        .join(coverage, "location", "left")
        .select(
            "location", "mortality_percentage", "infected_rate_population",
            "death_rate_to_population", "first_date", "vaccinations_percentage",
        )
    )


# --------------------------------------------------------------------------- jobs


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deaths")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vaccinations")


def run_panel_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type both raw panels, quarantine unparsable counts and write the typed tables.

    Returns the typed deaths table as written.
    """
    out = out_dir or workspace(spark, "panel", input_tag(data_dir))
    deaths, vacc = _deaths(spark, data_dir), _vaccinations(spark, data_dir)
    quarantine = count_quarantine(one_row_per_day(deaths), "deaths", DEATH_COUNTS).unionByName(
        count_quarantine(one_row_per_day(vacc), "vaccinations", VACCINATION_COUNTS)
    )
    write_table(quarantine, f"{out}/quarantine")
    write_table(typed_vaccinations(vacc), f"{out}/vaccinations")
    return write_table(typed_deaths(deaths), f"{out}/deaths")


def upsert_by_key(stored: DataFrame, snapshot: DataFrame, key_cols: list[str]) -> DataFrame:
    """Stored rows whose key is absent from the snapshot, plus the snapshot's distinct rows.

    A key present in both takes the snapshot's rows in full; merging the same
    snapshot again changes nothing.
    """
    fresh = snapshot.distinct()
    kept = stored.join(fresh.select(*key_cols).distinct(), key_cols, "left_anti").select(*stored.columns)
    return kept.unionByName(fresh.select(*stored.columns))


def run_panel_refresh_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the panel snapshot in ``data_dir`` into the stored typed tables by (iso_code, date).

    The first merge starts from the tables that the panel load wrote, if there are any.  Only months with revised or new days are written.
    """
    out = out_dir or workspace(spark, "panel", input_tag(data_dir))
    month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none"))
    merge = lambda stored, new: upsert_by_key(stored, new, PANEL_KEY)
    result = None
    for name, counts in (("vaccinations", VACCINATION_COUNTS), ("deaths", DEATH_COUNTS)):
        snapshot = typed_counts(read_table(spark, data_dir, name).distinct(), counts)
        path = f"{out}/{name}_updated"
        if read_updated(spark, path, snapshot.schema).isEmpty():
            snapshot = merge(read_or_empty(spark, f"{out}/{name}", snapshot.schema), snapshot)
        result = update_table(snapshot, path, month, merge)
    return result


def run_peak_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_mortality(_deaths(spark, data_dir))


def run_latest_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_mortality(_deaths(spark, data_dir))


def run_continent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return continent_codes(_deaths(spark, data_dir))


def run_peer_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return peer_mortality(_deaths(spark, data_dir))


def run_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return infection_rate(_deaths(spark, data_dir))


def run_infection_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return infection_rank(_deaths(spark, data_dir))


def run_death_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_ranking(_deaths(spark, data_dir))


def run_country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_list(_deaths(spark, data_dir))


def run_deaths_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_per_population(_deaths(spark, data_dir))


def run_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(_deaths(spark, data_dir))


def run_mortality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mortality_trend(_deaths(spark, data_dir))


def run_daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir)).orderBy("location", "date")


def run_first_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_vaccination(_vaccinations(spark, data_dir))


def run_cumulative_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir)).orderBy(
        "location", "date"
    )


def run_total_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def run_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vaccination_coverage(_deaths(spark, data_dir), _vaccinations(spark, data_dir)).orderBy(
        "location", "date"
    )


def run_vaccination_coverage_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    tag = input_tag(data_dir)
    return vaccination_coverage_staged(
        _deaths(spark, data_dir),
        _vaccinations(spark, data_dir),
        table=f"vaccination_staging_{tag}",
        location=workspace(spark, "staging", f"vaccination_staging_{tag}"),
    )


def run_world_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return world_summary(_deaths(spark, data_dir))


def run_continent_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return continent_deaths(_deaths(spark, data_dir))


def run_infection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return infection_timeline(_deaths(spark, data_dir))


def run_location_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_scorecard(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def dashboard_extracts(deaths: DataFrame) -> dict[str, DataFrame]:
    """The four result sets the dashboard reads."""
    return {
        "vis_1": world_summary(deaths),
        "vis_2": continent_deaths(deaths),
        "vis_3": infection_rate(deaths),
        "vis_4": infection_timeline(deaths),
    }


def run_epidemic_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each dashboard extract as headed CSV (replacing earlier output) and report row counts."""
    out = out_dir or workspace(spark, "extracts", input_tag(data_dir))
    counts = []
    for name, df in dashboard_extracts(_deaths(spark, data_dir)).items():
        path = f"{out}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("extract_name"), "row_count"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
