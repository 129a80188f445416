"""Epidemic analyses agree with their SQL on whole test tables."""

from __future__ import annotations

import pytest

from quarry.plans import epidemic, epidemic_sql
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("peak_mortality", epidemic.run_peak_mortality, epidemic_sql.PEAK_MORTALITY),
    ("latest_mortality", epidemic.run_latest_mortality, epidemic_sql.LATEST_MORTALITY),
    ("continent_codes", epidemic.run_continent_codes, epidemic_sql.CONTINENT_CODES),
    ("peer_mortality", epidemic.run_peer_mortality, epidemic_sql.PEER_MORTALITY),
    ("infection_rate", epidemic.run_infection_rate, epidemic_sql.INFECTION_RATE),
    ("infection_rank", epidemic.run_infection_rank, epidemic_sql.INFECTION_RANK),
    ("death_ranking", epidemic.run_death_ranking, epidemic_sql.DEATH_RANKING),
    ("country_list", epidemic.run_country_list, epidemic_sql.COUNTRY_LIST),
    ("deaths_per_population", epidemic.run_deaths_per_population, epidemic_sql.DEATHS_PER_POPULATION),
    ("mortality_trend", epidemic.run_mortality_trend, epidemic_sql.MORTALITY_TREND),
    ("daily_totals", epidemic.run_daily_totals, epidemic_sql.DAILY_TOTALS),
    ("daily_vaccinations", epidemic.run_daily_vaccinations, epidemic_sql.DAILY_VACCINATIONS),
    ("first_vaccination", epidemic.run_first_vaccination, epidemic_sql.FIRST_VACCINATION),
    ("cumulative_vaccinations", epidemic.run_cumulative_vaccinations, epidemic_sql.CUMULATIVE_VACCINATIONS),
    ("total_vaccinations", epidemic.run_total_vaccinations, epidemic_sql.TOTAL_VACCINATIONS),
    ("vaccination_coverage", epidemic.run_vaccination_coverage, epidemic_sql.VACCINATION_COVERAGE),
    ("vaccination_coverage_staged", epidemic.run_vaccination_coverage_staged, epidemic_sql.VACCINATION_COVERAGE_STAGED),
    ("world_summary", epidemic.run_world_summary, epidemic_sql.WORLD_SUMMARY),
    ("continent_deaths", epidemic.run_continent_deaths, epidemic_sql.CONTINENT_DEATHS),
    ("infection_timeline", epidemic.run_infection_timeline, epidemic_sql.INFECTION_TIMELINE),
    ("location_scorecard", epidemic.run_location_scorecard, epidemic_sql.LOCATION_SCORECARD),
    ("panel_load", epidemic.run_panel_load, epidemic_sql.PANEL_LOAD),
    ("panel_refresh_upsert", epidemic.run_panel_refresh_upsert, epidemic_sql.PANEL_REFRESH_UPSERT),
    ("epidemic_extracts", epidemic.run_epidemic_extracts, epidemic_sql.EPIDEMIC_EXTRACTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = job(spark, data_dir)
    want = rows_of_sql(duck(data_dir), sql)
    assert_same_rows(rows_of_spark(got), want)
