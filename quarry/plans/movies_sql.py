"""Reference SQL (DuckDB dialect) for the film analyses, over the raw ``movies`` view."""

from itertools import combinations

_TEXT = ["name", "rating", "genre", "released", "director", "writer", "star", "country", "company"]
_NUMERIC = ["score", "votes", "budget", "gross", "runtime", "correct_year"]
_ALL = ["name", "rating", "genre", "released", "score", "votes", "director", "writer", "star",
        "country", "budget", "gross", "company", "runtime", "correct_year"]

_CLEAN = """
WITH clean AS (
  SELECT name, rating, genre, released, score, votes, director, writer, star, country,
         CAST(trunc(budget) AS BIGINT) AS budget, CAST(trunc(gross) AS BIGINT) AS gross,
         company, runtime,
         CAST(nullif(regexp_extract(released, '[0-9]{4}', 0), '') AS INTEGER) AS correct_year
  FROM (SELECT DISTINCT * FROM movies)
  WHERE name IS NOT NULL AND rating IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL
    AND released IS NOT NULL AND score IS NOT NULL AND votes IS NOT NULL AND director IS NOT NULL
    AND writer IS NOT NULL AND star IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL
    AND gross IS NOT NULL AND company IS NOT NULL AND runtime IS NOT NULL
)"""

CLEAN_MOVIES = f"{_CLEAN}\nSELECT * FROM clean"

TOP_GROSSING = f"""{_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY gross DESC, name, released, director) AS INTEGER) AS gross_rank,
       name, released, director, budget, gross, company, correct_year
FROM clean ORDER BY gross DESC, name, released, director LIMIT 8
"""

BUDGET_GROSS_FIT = f"""{_CLEAN}
SELECT CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0 THEN regr_slope(gross, budget) END AS slope,
       CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0 THEN regr_intercept(gross, budget) END AS intercept,
       CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0 AND regr_syy(gross, budget) > 0
            THEN power(corr(gross, budget), 2) END AS r2,
       regr_count(gross, budget) AS n
FROM clean
"""


def _r(a: str, b: str, src: str = "") -> str:
    x, y = f"CAST({src}{a} AS DOUBLE)", f"CAST({src}{b} AS DOUBLE)"
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


CORRELATION_MATRIX = f"""{_CLEAN}
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN ({_r(a, b)}) IS NOT NULL THEN 1.0 END" if a == b else _r(a, b))
    + " AS r FROM clean"
    for a in _NUMERIC for b in _NUMERIC
) + "\n)"

RANKED_CORRELATIONS = f"""{_CLEAN}
SELECT col_a, col_b, r, abs(r) AS abs_r FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_r(a, b)} AS r FROM clean"
    for a, b in combinations(sorted(_NUMERIC), 2)
) + "\n) ORDER BY abs_r DESC NULLS LAST, col_a, col_b"

_CODES = f"""{_CLEAN},
codes AS (
  SELECT """ + ",\n         ".join(
    f"CAST(coalesce(dense_rank() OVER (ORDER BY {c}) - 1, -1) AS INTEGER) AS {c}" if c in _TEXT else c
    for c in _ALL
) + "\n  FROM clean\n)"

CATEGORY_CODES = f"{_CODES}\nSELECT * FROM codes"

STRONG_CORRELATIONS = f"""{_CODES}
SELECT col_a, col_b, r, abs(r) AS abs_r FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_r(a, b)} AS r FROM codes"
    for a, b in combinations(sorted(_ALL), 2)
) + "\n) WHERE abs(r) > 0.4 ORDER BY abs_r DESC, col_a, col_b"

_RAW = ["name", "rating", "genre", "year", "released", "score", "votes", "director", "writer", "star",
        "country", "budget", "gross", "company", "runtime"]

MOVIE_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_null FROM movies"
    for c in _RAW
)

MOVIE_CLEANING_AUDIT = f"""{_CLEAN},
dedup AS (SELECT DISTINCT * FROM movies)
SELECT 'raw' AS step, (SELECT count(*) FROM movies) AS row_count, 15 AS column_count
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM dedup), 15
UNION ALL SELECT 'complete', (SELECT count(*) FROM clean), 15
UNION ALL SELECT 'typed', (SELECT count(*) FROM clean), 15
UNION ALL SELECT 'final', (SELECT count(*) FROM clean), 15
"""
