"""Property sales cleaning agrees with its SQL, and its laws hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import housing, housing_sql
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("clean_property_sales", housing.run_clean_property_sales, housing_sql.CLEAN_PROPERTY_SALES),
    ("list_duplicates", housing.run_list_duplicates, housing_sql.LIST_DUPLICATES),
    ("sibling_candidates", housing.run_sibling_candidates, housing_sql.SIBLING_CANDIDATES),
    ("vacancy_counts", housing.run_vacancy_counts, housing_sql.VACANCY_COUNTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_sql(duck(data_dir), sql))


def test_kept_and_listed_rows_partition_the_input(spark, sf001):
    raw = housing.read_table(spark, sf001, "housing")
    cleaned, _ = housing.clean_property_sales(raw)
    dups = housing.list_duplicates(raw)
    kept = {r[0] for r in cleaned.select("unique_id").collect()}
    listed = {r[0] for r in dups.select("unique_id").collect()}
    assert not kept & listed
    assert kept | listed == {r[0] for r in raw.select("unique_id").collect()}


def test_fill_takes_lowest_sibling_and_leaves_lone_rows(spark):
    rows = [(1, "P", None), (2, "P", "B"), (3, "P", "C"), (4, "Q", None), (5, None, None)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    got = dict(housing.filled_addresses(df).select("unique_id", "property_address").collect())
    assert got == {1: "B", 2: "B", 3: "C", 4: None, 5: None}


def test_address_splits_keep_spaces_and_missing_parts(spark):
    rows = [("1 Elm St, Town, X",), ("NoComma",), ("1 St. Ann Rd, Town, TN",), ("a, b",), (None,)]
    df = spark.createDataFrame(rows, "property_address string").withColumn("owner_address", F.col("property_address"))
    got = housing.split_addresses(df).select(
        "property_street", "property_city", "owner_street", "owner_city", "owner_state"
    ).collect()
    assert [tuple(r) for r in got] == [
        ("1 Elm St", " Town, X", "1 Elm St", " Town", " X"),
        ("NoComma", None, None, None, "NoComma"),
        ("1 St. Ann Rd", " Town, TN", "1 St. Ann Rd", " Town", " TN"),
        ("a", " b", None, "a", " b"),
        (None, None, None, None, None),
    ]
