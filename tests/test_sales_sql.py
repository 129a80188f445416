"""Store sales analyses agree with their SQL; baskets keep line order."""

from __future__ import annotations

import pytest

from quarry.operators import baskets as B
from quarry.plans import sales, sales_sql
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    ("clean_sales", lambda s, d: sales.run_clean_sales(s, d), sales_sql.CLEAN_SALES, False),
    ("sales_cleaning_audit", sales.run_sales_cleaning_audit, sales_sql.SALES_CLEANING_AUDIT, True),
    ("sales_null_rows", sales.run_sales_null_rows, sales_sql.SALES_NULL_ROWS, False),
    ("sales_null_profile", sales.run_sales_null_profile, sales_sql.SALES_NULL_PROFILE, False),
    ("monthly_best_sellers", sales.run_monthly_best_sellers, sales_sql.MONTHLY_BEST_SELLERS, True),
    ("monthly_sales", sales.run_monthly_sales, sales_sql.MONTHLY_SALES, True),
    ("city_sales", sales.run_city_sales, sales_sql.CITY_SALES, True),
    ("hourly_sales", sales.run_hourly_sales, sales_sql.HOURLY_SALES, True),
    ("product_demand", sales.run_product_demand, sales_sql.PRODUCT_DEMAND, True),
    ("multi_line_orders", sales.run_multi_line_orders, sales_sql.MULTI_LINE_ORDERS, False),
    ("order_baskets", sales.run_order_baskets, sales_sql.ORDER_BASKETS, False),
    ("line_basket_labels", sales.run_line_basket_labels, sales_sql.LINE_BASKET_LABELS, False),
    ("product_pairs", sales.run_product_pairs, sales_sql.PRODUCT_PAIRS, True),
    ("product_triples", sales.run_product_triples, sales_sql.PRODUCT_TRIPLES, True),
    ("product_pairs_canonical", sales.run_product_pairs_canonical, sales_sql.PRODUCT_PAIRS_CANONICAL, False),
    ("basket_size_profile", sales.run_basket_size_profile, sales_sql.BASKET_SIZE_PROFILE, True),
    ("city_hour_sales", sales.run_city_hour_sales, sales_sql.CITY_HOUR_SALES, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, ordered, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert_same_rows(got, want, ordered=ordered)


def test_pairs_follow_line_order_and_count_repeats(spark):
    lines = spark.createDataFrame(
        [(1, "f", 1, "A"), (1, "f", 2, "B"), (1, "f", 3, "A"), (2, "f", 9, "B"), (2, "f", 10, "A"), (3, "g", 1, "C")],
        "order_id long, source_file string, line_no long, product string",
    )
    multi = B.basket_lines(lines, "order_id")
    pairs = {(r[0], r[1]): r[2] for r in B.ordered_pair_counts(multi, "order_id", "product", ["source_file", "line_no"]).collect()}
    assert pairs == {("A", "B"): 1, ("A", "A"): 1, ("B", "A"): 2}
    canon = {(r[0], r[1]): r[2] for r in B.unordered_pair_counts(multi, "order_id", "product").collect()}
    assert canon == {("A", "B"): 2}
    triples = B.ordered_triple_counts(multi, "order_id", "product", ["source_file", "line_no"]).collect()
    assert [tuple(r) for r in triples] == [("A", "B", "A", 1)]


def test_long_orders_can_be_left_out(spark):
    rows = [("f", line, order, item) for order, items in ((1, "AB"), (2, "ABC"), (3, "A")) for line, item in enumerate(items)]
    clean = spark.createDataFrame(rows, "source_file string, line_no long, order_id long, product string")
    pairs = lambda **limit: {(r["first_product"], r["second_product"]): r["pair_count"] for r in sales.product_pairs(clean, **limit).collect()}
    assert pairs() == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    assert pairs(max_lines=2) == {("A", "B"): 1}
    assert [r["triple_count"] for r in sales.product_triples(clean).collect()] == [1]
    assert sales.product_triples(clean, max_lines=2).collect() == []
