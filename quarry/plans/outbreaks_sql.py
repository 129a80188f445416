"""DuckDB SQL stating what the analyses of :mod:`quarry.plans.outbreaks` return."""

_DAILY = r"""
    daily AS (
        SELECT location, date::DATE AS day, sum(new_cases) AS cases,
               sum(CASE WHEN regexp_full_match(new_deaths, '[+-]?[0-9]+') THEN new_deaths::BIGINT END)::BIGINT AS deaths
        FROM (SELECT DISTINCT * FROM deaths) WHERE continent IS NOT NULL GROUP BY ALL
    )
"""

DEATH_DELAY = f"""
    WITH {_DAILY}, fits AS (
        SELECT c.location, d.day - c.day AS delay_days, count(*) AS n,
               CASE WHEN min(c.cases) < max(c.cases) AND min(d.deaths) < max(d.deaths) THEN corr(c.cases, d.deaths) END AS r
        FROM daily c JOIN daily d ON c.location = d.location AND d.day BETWEEN c.day AND c.day + 60
        WHERE c.cases IS NOT NULL AND d.deaths IS NOT NULL GROUP BY ALL
    ), counted AS (
        SELECT *, max(r) OVER (PARTITION BY location) AS best FROM fits WHERE n >= 60 AND r IS NOT NULL
    )
    SELECT location, min(delay_days)::INT AS delay_days, arg_min(r, delay_days) AS correlation, arg_min(n, delay_days) AS day_count
    FROM (SELECT DISTINCT location FROM daily) LEFT JOIN (SELECT * FROM counted WHERE r >= best - 1e-9) USING (location)
    GROUP BY location
"""
