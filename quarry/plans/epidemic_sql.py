"""Reference SQL (DuckDB dialect) stating what each epidemic analysis returns.

Each constant runs over the raw tables registered as views under their own
names (``deaths``, ``vaccinations``) and is used by the tests to check the
Spark jobs.  Whole-number parsing and safe percentages are spelled out.
"""

_TYPED_DEATHS = """
typed_deaths AS (
  SELECT iso_code, continent, location, date, population, total_cases, new_cases,
         CASE WHEN regexp_full_match(total_deaths, '[+-]?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END AS total_deaths,
         CASE WHEN regexp_full_match(new_deaths, '[+-]?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS new_deaths,
         hosp_patients, reproduction_rate
  FROM (SELECT DISTINCT * FROM deaths)
)"""

_TYPED_VACCINATIONS = """
typed_vaccinations AS (
  SELECT iso_code, continent, location, date,
         CASE WHEN regexp_full_match(new_tests, '[+-]?[0-9]+') THEN TRY_CAST(new_tests AS BIGINT) END AS new_tests,
         CASE WHEN regexp_full_match(total_tests, '[+-]?[0-9]+') THEN TRY_CAST(total_tests AS BIGINT) END AS total_tests,
         positive_rate,
         CASE WHEN regexp_full_match(total_vaccinations, '[+-]?[0-9]+') THEN TRY_CAST(total_vaccinations AS BIGINT) END AS total_vaccinations,
         CASE WHEN regexp_full_match(people_vaccinated, '[+-]?[0-9]+') THEN TRY_CAST(people_vaccinated AS BIGINT) END AS people_vaccinated,
         CASE WHEN regexp_full_match(new_vaccinations, '[+-]?[0-9]+') THEN TRY_CAST(new_vaccinations AS BIGINT) END AS new_vaccinations
  FROM (SELECT DISTINCT * FROM vaccinations)
)"""

MORTALITY_TREND = f"""
WITH {_TYPED_DEATHS.strip()}
SELECT location, month, new_cases, new_deaths,
       CASE WHEN new_cases <> 0 THEN new_deaths::DOUBLE / new_cases * 100 END AS mortality_percentage
FROM (SELECT location, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(new_cases) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
      FROM typed_deaths WHERE continent IS NOT NULL GROUP BY ALL)
ORDER BY location, month
"""

_DAILY_VACCINATIONS = f"""
WITH {_TYPED_DEATHS.strip()},
{_TYPED_VACCINATIONS.strip()},
daily AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations
  FROM typed_deaths d JOIN typed_vaccinations v
    ON rtrim(d.location) = rtrim(v.location) AND d.date = v.date
  WHERE d.continent IS NOT NULL
)"""

_CUMULATIVE = f"""{_DAILY_VACCINATIONS},
cumulative AS (
  SELECT *, SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_vaccinations_over_time
  FROM daily
  WHERE date BETWEEN TIMESTAMP '2020-12-09' AND (SELECT max(date) FROM deaths)
)"""

PEAK_MORTALITY = """
SELECT location,
       max(CASE WHEN total_cases <> 0 THEN
             (CASE WHEN regexp_full_match(total_deaths, '[+-]?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END)::DOUBLE
             / total_cases * 100 END) AS mortality_percentage
FROM deaths GROUP BY location
"""

LATEST_MORTALITY = """
SELECT location, date,
       max(CASE WHEN total_cases <> 0 THEN
             (CASE WHEN regexp_full_match(total_deaths, '[+-]?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END)::DOUBLE
             / total_cases * 100 END) AS mortality_percentage
FROM deaths WHERE date = (SELECT max(date) FROM deaths)
GROUP BY location, date ORDER BY location
"""

CONTINENT_CODES = """
SELECT DISTINCT iso_code, location FROM deaths WHERE continent = 'Asia' ORDER BY iso_code, location
"""

PEER_MORTALITY = f"""
WITH latest AS ({LATEST_MORTALITY.replace('ORDER BY location', '')}),
codes AS (SELECT DISTINCT iso_code FROM deaths WHERE continent IS NOT NULL ORDER BY iso_code LIMIT 3),
peers AS (SELECT DISTINCT location FROM deaths
          WHERE date = (SELECT max(date) FROM deaths) AND iso_code IN (SELECT iso_code FROM codes))
SELECT * FROM latest WHERE location IN (SELECT location FROM peers)
ORDER BY mortality_percentage ASC NULLS FIRST, location
"""

INFECTION_RATE = """
SELECT location, population, max(total_cases) AS infection_to_date,
       max(CASE WHEN population <> 0 THEN total_cases / population * 100 END) AS infected_rate_population
FROM deaths GROUP BY location, population
ORDER BY infected_rate_population DESC NULLS LAST, location
"""

INFECTION_RANK = f"""
WITH r AS ({INFECTION_RATE.replace('ORDER BY infected_rate_population DESC NULLS LAST, location', '')})
SELECT location, population, infected_rate_population,
       CAST(CASE WHEN infected_rate_population IS NULL
            THEN 1 + (SELECT count(*) FROM r WHERE infected_rate_population IS NOT NULL)
            ELSE 1 + (SELECT count(*) FROM r r2 WHERE r2.infected_rate_population > r.infected_rate_population)
       END AS INTEGER) AS infection_rank,
       (SELECT count(*) FROM r) AS group_count
FROM r
"""

DEATH_RANKING = """
SELECT location,
       max(CASE WHEN regexp_full_match(total_deaths, '[+-]?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END) AS death_count
FROM deaths WHERE continent IS NOT NULL GROUP BY location
ORDER BY death_count DESC NULLS LAST, location
"""

COUNTRY_LIST = """
SELECT DISTINCT location FROM deaths WHERE continent IS NOT NULL
"""

DEATHS_PER_POPULATION = """
SELECT location, population, death_count,
       CASE WHEN population <> 0 THEN death_count::DOUBLE / population * 100 END AS death_rate_to_population
FROM (
  SELECT location, population,
         max(CASE WHEN regexp_full_match(total_deaths, '[+-]?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END) AS death_count
  FROM deaths WHERE continent IS NOT NULL GROUP BY location, population
)
ORDER BY death_rate_to_population DESC NULLS LAST, location
"""

DAILY_TOTALS = f"""
WITH {_TYPED_DEATHS.strip()}
SELECT date, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths::DOUBLE / total_cases * 100 END AS death_percentage
FROM (SELECT date, sum(new_cases) AS total_cases, CAST(sum(new_deaths) AS BIGINT) AS total_deaths
      FROM typed_deaths WHERE continent IS NOT NULL GROUP BY date)
ORDER BY date
"""

DAILY_VACCINATIONS = f"""{_DAILY_VACCINATIONS}
SELECT * FROM daily ORDER BY location, date
"""

FIRST_VACCINATION = """
SELECT rtrim(location) AS location, min(date) AS first_date
FROM vaccinations
WHERE continent IS NOT NULL AND date < TIMESTAMP '2021-01-01'
  AND (CASE WHEN regexp_full_match(new_vaccinations, '[+-]?[0-9]+') THEN TRY_CAST(new_vaccinations AS BIGINT) END) IS NOT NULL
GROUP BY rtrim(location) ORDER BY first_date, location
"""

CUMULATIVE_VACCINATIONS = f"""{_CUMULATIVE}
SELECT continent, location, date, population, new_vaccinations,
       CAST(total_vaccinations_over_time AS BIGINT) AS total_vaccinations_over_time
FROM cumulative ORDER BY location, date
"""

TOTAL_VACCINATIONS = f"""{_DAILY_VACCINATIONS}
SELECT CAST(sum(new_vaccinations) AS BIGINT) AS sum_of_vaccs FROM daily
"""

VACCINATION_COVERAGE = f"""{_CUMULATIVE}
SELECT continent, location, date, population, new_vaccinations,
       CAST(total_vaccinations_over_time AS BIGINT) AS total_vaccinations_over_time,
       CASE WHEN population <> 0 THEN total_vaccinations_over_time::DOUBLE / population * 100 END AS vaccinations_percentage
FROM cumulative ORDER BY location, date
"""

VACCINATION_COVERAGE_STAGED = f"""{_CUMULATIVE},
staged AS (
  SELECT continent, location, date, CAST(round(population) AS DECIMAL(18,0)) AS population,
         CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(total_vaccinations_over_time AS DECIMAL(18,0)) AS total_vaccinations
  FROM cumulative
)
SELECT *, CASE WHEN population <> 0 THEN total_vaccinations::DOUBLE / population::DOUBLE * 100 END AS vaccinations_percentage
FROM staged
"""

WORLD_SUMMARY = f"""
WITH {_TYPED_DEATHS.strip()}
SELECT total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths::DOUBLE / total_cases * 100 END AS death_percentage
FROM (SELECT sum(new_cases) AS total_cases, CAST(sum(new_deaths) AS BIGINT) AS total_deaths
      FROM typed_deaths WHERE continent IS NOT NULL)
"""

CONTINENT_DEATHS = f"""
WITH {_TYPED_DEATHS.strip()}
SELECT location, CAST(sum(new_deaths) AS BIGINT) AS total_death_count
FROM typed_deaths
WHERE continent IS NULL AND location NOT IN ('World', 'European Union', 'International')
  AND NOT lower(location) LIKE '%income'
GROUP BY location ORDER BY total_death_count DESC NULLS LAST, location
"""

INFECTION_TIMELINE = """
SELECT location, population, date, max(total_cases) AS max_infection_count,
       max(CASE WHEN population <> 0 THEN total_cases / population * 100 END) AS percent_population_infected
FROM deaths GROUP BY location, population, date
ORDER BY location ASC, date DESC
"""

PANEL_LOAD = f"""
WITH {_TYPED_DEATHS.strip()}
SELECT * FROM typed_deaths
"""

# Merging the full snapshot into an empty or an identical table gives the typed rows.
PANEL_REFRESH_UPSERT = PANEL_LOAD

EPIDEMIC_EXTRACTS = f"""
SELECT 'vis_1' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM ({WORLD_SUMMARY})
UNION ALL SELECT 'vis_2', count(*) FROM ({CONTINENT_DEATHS})
UNION ALL SELECT 'vis_3', count(*) FROM ({INFECTION_RATE})
UNION ALL SELECT 'vis_4', count(*) FROM ({INFECTION_TIMELINE})
"""

LOCATION_SCORECARD = f"""{_CUMULATIVE},
coverage AS (
  SELECT location, date,
         CASE WHEN population <> 0 THEN total_vaccinations_over_time::DOUBLE / population * 100 END AS pct
  FROM cumulative
),
latest_cov AS (
  SELECT location, max(pct) AS vaccinations_percentage FROM coverage c
  WHERE date = (SELECT max(date) FROM coverage c2 WHERE c2.location = c.location)
  GROUP BY location
),
mort AS ({PEAK_MORTALITY}),
inf AS (SELECT location, max(r) AS infected_rate_population FROM (
          SELECT location, population, max(CASE WHEN population <> 0 THEN total_cases / population * 100 END) AS r
          FROM deaths GROUP BY location, population) GROUP BY location),
dead AS (SELECT location, max(death_rate_to_population) AS death_rate_to_population FROM ({DEATHS_PER_POPULATION}) GROUP BY location),
firsts AS (
  SELECT rtrim(location) AS location, min(date) AS first_date FROM vaccinations
  WHERE continent IS NOT NULL
    AND (CASE WHEN regexp_full_match(new_vaccinations, '[+-]?[0-9]+') THEN TRY_CAST(new_vaccinations AS BIGINT) END) IS NOT NULL
  GROUP BY rtrim(location)
)
SELECT b.location, mort.mortality_percentage, inf.infected_rate_population, dead.death_rate_to_population,
       firsts.first_date, latest_cov.vaccinations_percentage
FROM (SELECT DISTINCT location FROM deaths WHERE continent IS NOT NULL) b
LEFT JOIN mort USING (location) LEFT JOIN inf USING (location) LEFT JOIN dead USING (location)
LEFT JOIN firsts USING (location) LEFT JOIN latest_cov USING (location)
"""
