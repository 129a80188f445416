"""Film releases: cleaning, top earners, correlations and category codes.

Cleaning keeps each exact row once, drops rows with any missing value,
truncates money to whole numbers and takes the release year from the
``released`` text (the ``year`` column disagrees with it on some rows).
Every statistic is then an aggregate over the cleaned table; all column
pairs of one matrix come out of a single scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions import truncate_to_long
from quarry.operators.cleaning import drop_incomplete, null_profile
from quarry.operators.ranking import ordered_positions
from quarry.operators.stats import correlation_matrix, correlations, linear_fit, ranked_pairs
from quarry.sources import read_table
from quarry.sources.files import write_table
from quarry.workspace import cut_lineage, input_tag, workspace

NUMERIC = ["score", "votes", "budget", "gross", "runtime", "correct_year"]
MONEY = ["budget", "gross"]
# The first run of four digits in the release text is its year.
YEAR_PATTERN = r"[0-9]{4}"


def release_year(c: str = "released"):
    found = F.regexp_extract(F.col(c), YEAR_PATTERN, 0)
    return F.nullif(found, F.lit("")).cast("int")


def cleaning_steps(movies: DataFrame) -> list[tuple[str, DataFrame]]:
    """The film table after each cleaning step, in order."""
    deduplicated = movies.distinct()
    complete = drop_incomplete(deduplicated)
    typed = complete.withColumns({c: truncate_to_long(c) for c in MONEY})
    final = typed.withColumn("correct_year", release_year()).drop("year")
    return [("raw", movies), ("deduplicated", deduplicated), ("complete", complete), ("typed", typed), ("final", final)]


def clean_movies(movies: DataFrame) -> DataFrame:
    return cleaning_steps(movies)[-1][1]


def top_grossing(clean: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` highest-grossing films, numbered from 1 (a top-k: Spark keeps ``n`` rows per task)."""
    order = [F.col("gross").desc(), F.col("name").asc(), F.col("released").asc(), F.col("director").asc()]
    top = clean.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("gross_rank"),
        "name", "released", "director", "budget", "gross", "company", "correct_year",
    )


def budget_gross_fit(clean: DataFrame) -> DataFrame:
    return linear_fit(clean, "budget", "gross").select("slope", "intercept", "r2", "n")


def movie_correlations(clean: DataFrame) -> DataFrame:
    return correlation_matrix(clean, NUMERIC)


def ranked_correlations(clean: DataFrame) -> DataFrame:
    return ranked_pairs(movie_correlations(clean)).select("col_a", "col_b", "r", "abs_r")


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def category_codes(clean: DataFrame) -> DataFrame:
    """Each text column replaced by the 0-based sorted position of its value; NULL gives -1.

    All text columns are coded in one pass: their values are unpivoted to
    ``(column, value)``, made distinct, and ranked per column by one
    range-partitioned scan (never one task per column).  The codes are then
    joined back column by column; adaptive execution broadcasts the short
    code lists (rating, genre, country) by their measured size and shuffles
    the long ones (name, released).
    """
    text = text_columns(clean)
    values = clean.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value")) for c in text]))
    ).filter(F.col("_value").isNotNull()).distinct()
    codes = ordered_positions(values, ["_column"], [F.col("_value").asc()]).select(
        "_column", "_value", (F.col("_position") - 1).cast("int").alias("_code")
    )
    # Every column's join reads the codes: compute them once, in the checkpoint folder.
    codes = cut_lineage(codes)
    coded = clean
    for c in text:
        one = codes.filter(F.col("_column") == c).select(F.col("_value").alias(f"_v_{c}"), F.col("_code").alias(f"_c_{c}"))
        coded = coded.join(one, coded[c] == one[f"_v_{c}"], "left").withColumn(
            c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1))
        ).drop(f"_v_{c}", f"_c_{c}")
    return coded.select(*clean.columns)


def strong_correlations(codes: DataFrame, threshold: float = 0.4) -> DataFrame:
    strong = ranked_pairs(correlations(codes, codes.columns)).filter(F.col("abs_r") > F.lit(threshold))
    return strong.select("col_a", "col_b", "r", "abs_r")


def movie_null_profile(movies: DataFrame) -> DataFrame:
    return null_profile(movies).select(
        "column_name", F.col("null_count").cast("long").alias("null_count"), (F.col("null_count") > 0).alias("has_null")
    )


def movie_column_audit(movies: DataFrame) -> DataFrame:
    """Place, type and missing values of every column after each cleaning step, from two scans."""
    changed = {c: truncate_to_long(c) for c in MONEY} | {"correct_year": release_year()}

    def columns(step: str, table: DataFrame, among: Column) -> Column:
        typed = changed if step in ("typed", "final") else {}
        return F.array(*[
            F.struct(
                F.lit(step).alias("step"),
                F.lit(k).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count_if(among & typed.get(f.name, F.col(f.name)).isNull()).alias("null_count"),
            )
            for k, f in enumerate(table.schema.fields, 1)
        ])

    raw, deduplicated, *later = cleaning_steps(movies)
    complete = is_complete(movies)
    counted = [columns(*deduplicated, F.lit(True)), *[columns(*step, complete) for step in later]]
    first = movies.agg(columns(*raw, F.lit(True)).alias("_columns"))
    return first.unionByName(deduplicated[1].agg(F.concat(*counted).alias("_columns"))).select(F.inline("_columns"))


def is_complete(movies: DataFrame) -> Column:
    """Whether a row has a value in every column."""
    return ~reduce(lambda a, b: a | b, [
        F.col(f"`{f.name}`").isNull() | (F.isnan(f"`{f.name}`") if f.dataType.typeName() in ("double", "float") else F.lit(False))
        for f in movies.schema.fields
    ])


def movie_cleaning_audit(movies: DataFrame) -> DataFrame:
    """Rows and columns after each cleaning step, from two scans.

    The raw count is one aggregate; the deduplicated and complete counts
    come from one aggregate over the distinct rows (a distinct row is
    complete or not as a whole).  Typing and the year swap keep every row.
    """
    steps = cleaning_steps(movies)
    widths = {step: len(df.columns) for step, df in steps}
    distinct_rows = movies.distinct()
    complete = is_complete(movies)
    # One subquery for both counts, so the distinct rows are aggregated once.
    both = distinct_rows.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(complete).alias("k"))).scalar()
    deduplicated, kept = both.getField("n"), both.getField("k")
    counts = {"raw": F.col("raw"), "deduplicated": deduplicated, "complete": kept, "typed": kept, "final": kept}
    return movies.agg(F.count(F.lit(1)).alias("raw")).select(
        F.inline(F.array(*[
            F.struct(
                F.lit(step).alias("step"),
                counts[step].cast("long").alias("row_count"),
                F.lit(widths[step]).cast("int").alias("column_count"),
            )
            for step, _ in steps
        ]))
    )


# --------------------------------------------------------------------------- jobs


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def run_clean_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the film table and write it; returns the written table."""
    out = out_dir or workspace(spark, "movies", input_tag(data_dir))
    return write_table(clean_movies(_movies(spark, data_dir)), f"{out}/clean_movies")


def run_top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_grossing(clean_movies(_movies(spark, data_dir)))


def run_budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_gross_fit(clean_movies(_movies(spark, data_dir)))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_correlations(clean_movies(_movies(spark, data_dir)))


def run_ranked_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_correlations(clean_movies(_movies(spark, data_dir)))


def run_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_codes(clean_movies(_movies(spark, data_dir)))


def run_strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong_correlations(cut_lineage(category_codes(clean_movies(_movies(spark, data_dir)))))


def run_movie_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_null_profile(_movies(spark, data_dir))


def run_movie_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_cleaning_audit(_movies(spark, data_dir))


def run_movie_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_column_audit(_movies(spark, data_dir))
