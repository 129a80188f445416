"""Quartiles and densities against numpy, with one value on most rows, and how often jobs scan their input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.stats import gaussian_density, quartiles
from quarry.plans import epidemic, housing


@pytest.fixture(scope="module")
def mostly_equal(spark):
    """60,000 rows in two groups and one without a name; nine of ten hold the same value."""
    group = F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b")
    value = F.when(F.col("id") % 10 == 0, F.pmod(F.xxhash64("id"), F.lit(5000))).otherwise(70)
    return spark.range(60_000).select(group.alias("g"), value.alias("v")).unionByName(
        spark.createDataFrame([("a", None), ("no values", None), ("one", 3)], "g string, v long")
    )


def _groups(df):
    found = df.filter("v IS NOT NULL").groupBy("g").agg(F.sort_array(F.collect_list("v")).alias("v"))
    return {r["g"]: np.array(r["v"], dtype=float) for r in found.collect()}


def test_quartiles_with_a_frequent_value(mostly_equal):
    found = {r["g"]: tuple(r)[1:] for r in quartiles(mostly_equal, "v", "g").collect()}
    expected = {}
    for g, v in _groups(mostly_equal).items():
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        reach = 1.5 * (q3 - q1)
        expected[g] = (len(v), v[0], q1, median, q3, v[-1], v[v >= q1 - reach][0], v[v <= q3 + reach][-1])
    assert found == expected and None in found


def test_quartiles_between_values(spark):
    rows = spark.createDataFrame([("x", v) for v in (1, 2, 2, 10, 40, 41)], "g string, v long")
    found = quartiles(rows, "v", "g").first()
    assert (found["q1"], found["median"], found["q3"]) == tuple(np.percentile([1, 2, 2, 10, 40, 41], [25, 50, 75]))


def test_density_with_a_frequent_value(mostly_equal):
    found = gaussian_density(mostly_equal, "v", "g", points=7).orderBy("g", "point_index").collect()
    groups = {g: v for g, v in _groups(mostly_equal).items() if len(v) > 1}
    assert {r["g"] for r in found} == set(groups) and len(found) == 7 * len(groups)
    for r in found:
        v = groups[r["g"]]
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v[0] - 2 * h, v[-1] + 2 * h, 7)[r["point_index"]]
        assert r["view_value"] == pytest.approx(x)
        assert r["density"] == pytest.approx(np.exp(-0.5 * ((x - v) / h) ** 2).sum() / np.sqrt(2 * np.pi) / (len(v) * h))


def test_bad_counts_are_found_in_one_scan(spark, sf0001):
    panel = spark.read.parquet(f"{sf0001}/vaccinations.parquet")
    found = epidemic.count_quarantine(panel, "vaccinations", epidemic.VACCINATION_COUNTS)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_cleaned_sales_read_the_stored_fill(spark, sf0001):
    cleaned, report = housing.clean_property_sales(spark.read.parquet(f"{sf0001}/housing.parquet"))
    for df in (cleaned, report):
        assert "FileScan" not in df._jdf.queryExecution().executedPlan().toString()
