"""Film analyses agree with their SQL, and constant columns give NULL correlations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import movies, movies_sql
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("clean_movies", movies.run_clean_movies, movies_sql.CLEAN_MOVIES, False),
    ("top_grossing", movies.run_top_grossing, movies_sql.TOP_GROSSING, True),
    ("budget_gross_fit", movies.run_budget_gross_fit, movies_sql.BUDGET_GROSS_FIT, False),
    ("correlation_matrix", movies.run_correlation_matrix, movies_sql.CORRELATION_MATRIX, False),
    ("ranked_correlations", movies.run_ranked_correlations, movies_sql.RANKED_CORRELATIONS, True),
    ("category_codes", movies.run_category_codes, movies_sql.CATEGORY_CODES, False),
    ("strong_correlations", movies.run_strong_correlations, movies_sql.STRONG_CORRELATIONS, True),
    ("movie_null_profile", movies.run_movie_null_profile, movies_sql.MOVIE_NULL_PROFILE, False),
    ("movie_cleaning_audit", movies.run_movie_cleaning_audit, movies_sql.MOVIE_CLEANING_AUDIT, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, ordered, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = rows_of_spark(job(spark, data_dir), digits=7)
    want = rows_of_sql(duck(data_dir), sql, digits=7)
    assert_same_rows(got, want, ordered=ordered)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in movies.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] == pytest.approx(got[("c", "a")])


def test_codes_follow_code_point_order(spark):
    rows = [("b",), ("B",), ("a",), ("é",), ("b",)]
    df = spark.createDataFrame(rows, "name string").withColumn("score", F.lit(1.0))
    got = [r.name for r in movies.category_codes(df).collect()]
    assert sorted(got) == sorted([2, 0, 1, 3, 2])


def test_release_year_takes_first_four_digits(spark):
    rows = [("June 13, 1980 (United States)",), ("1995 (Japan)",), ("Unknown",)]
    df = spark.createDataFrame(rows, "released string")
    assert [r[0] for r in df.select(movies.release_year()).collect()] == [1980, 1995, None]
