"""Incremental ingestion: any arrival order and restarts give the batch result, each line once."""

from __future__ import annotations

import tempfile

from quarry.plans import sales
from quarry.sources.tables import PURCHASE_ROWS
from quarry.streaming.store_ingest import ingest_store_files

# Made-up store lines: file b holds a repeat of a line of file a, and a header line.
LINE = ("1", "Cable", "2", "5.0", "04/01/19 10:00", "1 Main St, Town, ST 00000")
ROWS = [
    ("a.csv", 1, *LINE),
    ("a.csv", 2, *LINE),
    ("a.csv", 3, None, None, None, None, None, None),
    ("b.csv", 1, "Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"),
    ("b.csv", 2, *LINE),
    ("b.csv", 3, "2", "Phone", "1", "600", "04/02/19 11:30", "2 Elm St, City, XY 11111"),
]


def _export(lines, folder):
    """Write made-up lines as headed CSV exports, one file per source file, in line order."""
    out = lines.select("source_file", "line_no", *[lines[c].alias(t) for c, t in sales.HEADER.items()])
    (
        out.repartition("source_file").sortWithinPartitions("source_file", "line_no").drop("line_no")
        .write.mode("append").partitionBy("source_file")
        .options(header="true", escape='"', nullValue="", emptyValue='""')
        .csv(folder)
    )


def test_later_file_first_then_restart(spark):
    run = tempfile.mkdtemp(prefix="ingest-")
    incoming, table, checkpoint = f"{run}/in", f"{run}/table", f"{run}/cp"
    df = spark.createDataFrame(ROWS, PURCHASE_ROWS)
    _export(df.filter("source_file = 'b.csv'"), incoming)
    first = ingest_store_files(spark, incoming, table, checkpoint)
    assert sorted((r.source_file, r.line_no) for r in first.collect()) == [("b.csv", 2), ("b.csv", 3)]
    _export(df.filter("source_file = 'a.csv'"), incoming)
    final = ingest_store_files(spark, incoming, table, checkpoint)
    again = ingest_store_files(spark, incoming, table, checkpoint)
    want = sorted(tuple(r) for r in sales.clean_sales(df).collect())
    assert sorted(tuple(r) for r in final.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want
    assert [(r.source_file, r.line_no) for r in sales.clean_sales(df).orderBy("source_file").collect()] == [
        ("a.csv", 1), ("b.csv", 3)
    ]
