"""Physical plans keep the properties the analyses rely on at scale.

* Filters and column pruning reach the Parquet scans.
* Global ranks and quartiles never use a window without a partition key
  (which would move every row into one task).
* No query joins without a key (nested loops or Cartesian products).
* No Python runs inside tasks.
"""

from __future__ import annotations

import re

import pytest

from quarry.plans import epidemic, housing, movies, sales, videos

ALL_JOBS = {
    "peak_mortality": epidemic.run_peak_mortality,
    "vaccination_coverage": epidemic.run_vaccination_coverage,
    "infection_rank": epidemic.run_infection_rank,
    "location_scorecard": epidemic.run_location_scorecard,
    "list_duplicates": housing.run_list_duplicates,
    "sibling_candidates": housing.run_sibling_candidates,
    "category_codes": movies.run_category_codes,
    "strong_correlations": movies.run_strong_correlations,
    "clean_sales": sales.run_clean_sales,
    "product_triples": sales.run_product_triples,
    "product_pairs_canonical": sales.run_product_pairs_canonical,
    "view_distribution": videos.run_view_distribution,
    "view_density": videos.run_view_density,
    "assemble_catalog": videos.run_assemble_catalog,
    "comment_terms": videos.run_comment_terms,
    "comment_terms_approx": videos.run_comment_terms_approx,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    return {name: _plan(job(spark, sf0001)) for name, job in ALL_JOBS.items()}


def test_filters_and_columns_reach_the_scan(plans):
    coverage = plans["vaccination_coverage"]
    pushed = re.findall(r"PushedFilters: \[([^\n]*?)ReadSchema", coverage)
    # Both panels are scanned with the date range already applied.
    assert sum("GreaterThanOrEqual(date,2020-12-09T00:00)" in p for p in pushed) >= 2, pushed
    assert "hosp_patients" not in coverage and "reproduction_rate" not in coverage
    peak = plans["peak_mortality"]
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", peak)
    assert schemas == ["struct<location:string,total_cases:double,total_deaths:string>"]


@pytest.mark.parametrize("name", ["infection_rank", "category_codes", "view_distribution", "list_duplicates"])
def test_ranks_never_use_an_unpartitioned_window(plans, name):
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plans[name]), plans[name]


def test_no_keyless_joins(plans):
    for name, plan in plans.items():
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_no_python(plans):
    for name, plan in plans.items():
        assert not re.search(r"MapInPandas|MapInArrow|ArrowEvalPython|BatchEvalPython", plan), name


def test_basket_labels_sort_the_lines_once(spark, sf0001):
    """Labels come out of the baskets; joining them with the lines again would sort and hold all lines twice in each task."""
    plan = sales.run_line_basket_labels(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
