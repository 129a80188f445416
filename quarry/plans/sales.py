"""Store sales: merging monthly export files, cleaning lines, sales summaries and baskets.

Cleaning order matters and follows the export format:

1. lines whose six value columns are all NULL (blank lines) are dropped;
2. lines equal in the six value columns keep only the first by
   ``(source_file, line_no)`` – this collapses lines repeated right after
   themselves and all repeated header lines into one;
3. the remaining header line (``order_date`` text ``'Order Date'``) is dropped;
4. values are cast (unparsable text gives NULL) and month, sales, city
   label, hour and minute are added.

Deduplication is done on the raw text, before casting, and with a partial
aggregate, so the many header copies never gather in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import city_label, exact_sum, parse_order_date
from quarry.operators.baskets import (
    basket_lines,
    baskets,
    ordered_pair_counts,
    ordered_triple_counts,
    unordered_pair_counts,
)
from quarry.operators.cleaning import all_null, drop_blank_rows, keep_first_copy, null_profile, rows_with_nulls
from quarry.operators.columns import with_computed_once
from quarry.operators.ranking import competition_rank, ordered_positions
from quarry.operators.sequences import frequent_runs
from quarry.sources import read_table
from quarry.sources.exports import read_export_files
from quarry.sources.files import write_table
from quarry.sources.tables import PURCHASE_ROWS
from quarry.workspace import cut_lineage, input_tag, workspace

VALUE_COLUMNS = ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]
LINE_ORDER = ["source_file", "line_no"]
# Header text of the export files, one per value column.
HEADER = {
    "order_id": "Order ID",
    "product": "Product",
    "quantity_ordered": "Quantity Ordered",
    "price_each": "Price Each",
    "order_date": "Order Date",
    "purchase_address": "Purchase Address",
}


# --------------------------------------------------------------------------- files


def read_store_files(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly export files under ``folder`` as one all-text table.

    Files are headed CSV exports laid out as ``source_file=<name>/``; columns
    are matched by their header text, so a column missing from one file reads
    as NULL there.  Each line keeps its file name and its number after the
    header; nothing is trimmed or cast.
    """
    return read_export_files(spark, folder, HEADER).select(*PURCHASE_ROWS.fieldNames())


def merge_store_files(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Read every monthly file under ``folder`` and write the merged table once, at ``out_path``.

    ``out_path`` must lie outside ``folder`` so a rerun never reads its own output.
    """
    if out_path.rstrip("/").startswith(folder.rstrip("/") + "/"):
        raise ValueError("the merged table must be written outside the input folder")
    return write_table(read_store_files(spark, folder), out_path)


# --------------------------------------------------------------------------- cleaning


def cleaning_steps(rows: DataFrame) -> list[tuple[str, DataFrame]]:
    """The store lines after each cleaning step, in order."""
    blank_dropped = drop_blank_rows(rows, VALUE_COLUMNS)
    deduplicated = keep_first_copy(blank_dropped, VALUE_COLUMNS, LINE_ORDER)
    headers_dropped = deduplicated.filter(~F.col("order_date").eqNullSafe(F.lit(HEADER["order_date"])))
    return [("raw", rows), ("blank_dropped", blank_dropped), ("deduplicated", deduplicated), ("headers_dropped", headers_dropped)]


def typed_sales(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cast the text values and add month, sales, city label, hour and minute.

    Columns named in ``keep`` are carried along unchanged after the others.
    The order date is parsed once per line, also when a later filter on its
    hour or minute is pushed below this projection.
    """
    parsed = with_computed_once(lines, {"_order_ts": parse_order_date("order_date")})
    order_date = F.col("_order_ts")
    quantity = F.col("quantity_ordered").try_cast("int")
    price = F.col("price_each").try_cast("double")
    return parsed.select(
        "source_file",
        "line_no",
        F.col("order_id").try_cast("bigint").alias("order_id"),
        "product",
        quantity.alias("quantity_ordered"),
        price.alias("price_each"),
        order_date.alias("order_date"),
        "purchase_address",
        F.substring("order_date", 1, 2).try_cast("int").alias("month"),
        (quantity * price).alias("sales"),
        city_label("purchase_address").alias("city"),
        F.hour(order_date).alias("hour"),
        F.minute(order_date).alias("minute"),
        *(keep or []),
    )


def clean_sales(rows: DataFrame) -> DataFrame:
    return typed_sales(cleaning_steps(rows)[-1][1])


def sales_cleaning_audit(rows: DataFrame) -> DataFrame:
    """Lines removed by each cleaning step and lines left after it, from two scans.

    Raw and blank counts come from one aggregate over the lines; the
    deduplicated and header counts from one aggregate over the distinct raw
    lines (the deduplication's own grouping), instead of one scan per step.
    """
    totals = rows.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(all_null(VALUE_COLUMNS)).alias("blank"),
    )
    distinct_lines = drop_blank_rows(rows, VALUE_COLUMNS).groupBy(*VALUE_COLUMNS).agg(F.lit(1).alias("_one"))
    # One subquery for both counts, so the distinct lines are aggregated once.
    both = distinct_lines.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("order_date").eqNullSafe(F.lit(HEADER["order_date"]))).alias("h"),
        )
    ).scalar()
    dedup, headers = both.getField("n"), both.getField("h")
    raw, blank = F.col("raw"), F.col("blank")
    steps = [
        ("raw", F.lit(0).cast("long"), raw),
        ("blank_dropped", blank, raw - blank),
        ("deduplicated", raw - blank - dedup, dedup),
        ("headers_dropped", headers, dedup - headers),
    ]
    return totals.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(step).alias("step"),
                removed.cast("long").alias("rows_removed"),
                left.cast("long").alias("rows_left"),
            )
            for step, removed, left in steps
        ]))
    )


def sales_null_rows(rows: DataFrame) -> DataFrame:
    return rows_with_nulls(rows, VALUE_COLUMNS)


def sales_null_profile(rows: DataFrame) -> DataFrame:
    return null_profile(rows).select("column_name", F.col("null_count").cast("long").alias("null_count"))


# --------------------------------------------------------------------------- summaries


def monthly_sales(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("quantity_ordered").cast("long").alias("quantity_ordered"), exact_sum("sales").alias("sales"))
        .orderBy("month")
    )


def monthly_best_sellers(clean: DataFrame) -> DataFrame:
    """Products of each month ranked by units sold; equal units share a rank, unknown units come last."""
    sold = clean.groupBy("month", "product").agg(
        F.sum("quantity_ordered").cast("long").alias("quantity_ordered"), exact_sum("sales").alias("sales")
    )
    ranked = competition_rank(sold, "quantity_ordered", "quantity_rank", group_cols=["month"])
    return ranked.orderBy("month", "quantity_rank", "product")


def city_sales(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("city")
        .agg(exact_sum("sales").alias("sales"), F.sum("quantity_ordered").cast("long").alias("quantity_ordered"))
        .orderBy(F.col("sales").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def hourly_sales(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy("hour")
    )


def product_demand(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("product")
        .agg(F.sum("quantity_ordered").cast("long").alias("quantity_ordered"), F.avg("price_each").alias("mean_price"))
        .orderBy(F.col("quantity_ordered").desc_nulls_last(), F.col("product").asc_nulls_last())
    )


def city_hour_sales(clean: DataFrame) -> DataFrame:
    """Order lines and revenue per city label and hour of day, to time advertising per market."""
    return (
        clean.filter(F.col("hour").isNotNull())
        .groupBy("city", "hour")
        .agg(F.count(F.lit(1)).alias("line_count"), exact_sum("sales").alias("sales"))
    )


# --------------------------------------------------------------------------- baskets


def multi_line_orders(clean: DataFrame, max_lines: int | None = None) -> DataFrame:
    """The lines of orders with two or more lines, and ``max_lines`` at most if given."""
    return basket_lines(clean.select("source_file", "line_no", "order_id", "product"), "order_id", max_lines=max_lines).select(
        "source_file", "line_no", "order_id", "product", F.col("line_count").cast("long").alias("line_count")
    )


def _baskets_with_lines(clean: DataFrame) -> DataFrame:
    return baskets(multi_line_orders(clean), "order_id", "product", LINE_ORDER).withColumn("basket", F.array_join("items", ", "))


def order_baskets(clean: DataFrame) -> DataFrame:
    return _baskets_with_lines(clean).select("order_id", F.col("items").alias("products"), "basket", "n_lines")


def basket_size_profile(clean: DataFrame) -> DataFrame:
    """Orders per number of lines, with their revenue and its share of all revenue.

    Single-line orders are included (size 1), so the shares add up to 1.
    Order sizes come from one partial aggregate per order id; lines without
    an order id are left out.
    """
    orders = clean.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("sales").cast("decimal(38,10)")).alias("_sales")
    )
    sizes = orders.groupBy("n_lines").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_sales").alias("_sales")
    )
    total = orders.agg(F.sum("_sales")).scalar()
    return sizes.select(
        F.col("n_lines").cast("int").alias("n_lines"),
        "order_count",
        F.col("_sales").cast("double").alias("sales"),
        F.try_divide(F.col("_sales").cast("double"), total.cast("double")).alias("sales_share"),
    ).orderBy("n_lines")


def line_basket_labels(clean: DataFrame) -> DataFrame:
    """The lines come out of the baskets again, so they are sorted and held once, not joined with their labels."""
    return _baskets_with_lines(clean).select("order_id", "basket", F.inline("lines")).select(
        "source_file", "line_no", "order_id", "product", "basket"
    )


def product_pairs(clean: DataFrame, top: int = 10, max_lines: int | None = None) -> DataFrame:
    """The ``top`` most frequent in-order product pairs (a top-k report); orders of over ``max_lines`` lines don't count if given."""
    counts = ordered_pair_counts(multi_line_orders(clean, max_lines), "order_id", "product", LINE_ORDER)
    order = [F.col("pair_count").desc(), F.col("first_item").asc_nulls_last(), F.col("second_item").asc_nulls_last()]
    return counts.orderBy(*order).limit(top).select(
        F.col("first_item").alias("first_product"),
        F.col("second_item").alias("second_product"),
        "pair_count",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pair_rank"),
    )


def product_triples(clean: DataFrame, top: int = 10, max_lines: int | None = None) -> DataFrame:
    """The ``top`` most frequent in-order product triples (a top-k report); orders of over ``max_lines`` lines don't count if given."""
    counts = ordered_triple_counts(multi_line_orders(clean, max_lines), "order_id", "product", LINE_ORDER)
    order = [
        F.col("triple_count").desc(),
        F.col("first_item").asc_nulls_last(),
        F.col("second_item").asc_nulls_last(),
        F.col("third_item").asc_nulls_last(),
    ]
    return counts.orderBy(*order).limit(top).select(
        F.col("first_item").alias("first_product"),
        F.col("second_item").alias("second_product"),
        F.col("third_item").alias("third_product"),
        "triple_count",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("triple_rank"),
    )


def product_rules(clean: DataFrame, min_orders: int = 2, min_share: float = 0.0001) -> DataFrame:
    """How much likelier each product of a bundle is in orders that hold the bundle's other products.

    A bundle is any set of products that at least ``min_orders`` orders and a share of ``min_share`` of all orders
    hold.  Bundles are mined by parallel FP-growth, which never lists the combinations of an order.
    """
    lines = clean.filter(F.col("order_id").isNotNull() & F.col("product").isNotNull())
    orders = cut_lineage(lines.groupBy("order_id").agg(F.collect_set("product").alias("items")).select("items"))
    n = orders.count()
    least = max(min_orders, math.ceil(n * min_share))
    # Half an order less keeps rounding from asking for one order more.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n, 1)), minConfidence=0.0).fit(orders)
    count = F.round(F.col("support") * n).cast("long")
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        count.alias("order_count"),
        (count / F.lit(float(n))).alias("support"),
        "confidence",
        "lift",
    )


def purchase_sequences(clean: DataFrame, min_customers: int = 2, min_share: float = 0.0001) -> DataFrame:
    """Products that customers buy in orders directly following each other, in runs of any length.

    An address is a customer, whose orders follow each other by their earliest date and then their number.  Returned is every run that at
    least ``min_customers`` customers and a share of ``min_share`` of those with two or more orders have.
    """
    lines = clean.filter(F.col("order_id").isNotNull() & F.col("product").isNotNull() & F.col("purchase_address").isNotNull())
    lines = cut_lineage(lines.select(F.col("purchase_address").alias("owner"), "order_id", "order_date", "product"))
    dated = lambda rows: rows.groupBy("owner", "order_id").agg(F.min("order_date").alias("date")).filter("date IS NOT NULL")
    repeated = dated(lines).groupBy("owner").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = cut_lineage(repeated.select("owner", F.monotonically_increasing_id().alias("number")))
    n = repeated.count()
    # From here on numbers stand for the addresses, so that little is moved.
    lines = cut_lineage(lines.join(repeated, "owner").select(F.col("number").alias("owner"), "order_id", "order_date", "product"))
    placed = ordered_positions(dated(lines), ["owner"], [F.col("date").asc(), F.col("order_id").asc()])
    steps = lines.join(placed, ["owner", "order_id"]).select("owner", F.col("_position").alias("step"), F.col("product").alias("item"))
    runs = frequent_runs(steps, max(min_customers, math.ceil(n * min_share)))
    return runs.select(F.col("items").alias("products"), F.col("owner_count").alias("customer_count"), (F.col("owner_count") / F.lit(float(n))).alias("share"))


def product_pairs_canonical(clean: DataFrame) -> DataFrame:
    return unordered_pair_counts(multi_line_orders(clean), "order_id", "product").select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "basket_count"
    )


# --------------------------------------------------------------------------- jobs


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_rows")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(_rows(spark, data_dir))


def run_clean_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the store lines and write them; returns the written table."""
    out = out_dir or workspace(spark, "sales", input_tag(data_dir))
    return write_table(_clean(spark, data_dir), f"{out}/clean_sales")


def run_sales_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cleaning_audit(_rows(spark, data_dir))


def run_sales_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_null_rows(_rows(spark, data_dir))


def run_sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_null_profile(_rows(spark, data_dir))


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(_clean(spark, data_dir))


def run_monthly_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_best_sellers(_clean(spark, data_dir))


def run_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_sales(_clean(spark, data_dir))


def run_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_sales(_clean(spark, data_dir))


def run_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand(_clean(spark, data_dir))


def run_city_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_hour_sales(_clean(spark, data_dir))


def run_basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size_profile(_clean(spark, data_dir))


def run_multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_line_orders(_clean(spark, data_dir))


def run_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_baskets(_clean(spark, data_dir))


def run_line_basket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_basket_labels(_clean(spark, data_dir))


def run_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pairs(_clean(spark, data_dir))


def run_product_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_triples(_clean(spark, data_dir))


def run_product_pairs_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pairs_canonical(_clean(spark, data_dir))


def run_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rules(_clean(spark, data_dir))


def run_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_sequences(_clean(spark, data_dir))
