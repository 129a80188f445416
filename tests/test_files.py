"""Headed CSV output reads back value for value; rebuilding the catalog rewrites the same tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from quarry.plans import videos
from quarry.sources.exports import read_export_files
from quarry.sources.files import read_csv, write_csv
from support import rows_of_spark


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up rows covering quotes, commas, newlines, spaces, empty text, NULLs, arrays and non-ASCII text.
    rows = [
        ("a", ' "quoted", text ', "line one\nline two", ["x", "y, z"], 1.5, dt.datetime(2022, 1, 2, 3, 4, 5, 600000)),
        ("b", "", None, [], None, None),
        (None, "  leading and trailing  ", "naïve — ñ 😂", None, -0.0, dt.datetime(2020, 12, 31)),
        ("d", "back\\slash", "tab\there", ['quote " inside'], 1e300, dt.datetime(1999, 1, 1)),
    ]
    schema = "k string, t string, u string, tags array<string>, x double, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="csv-") + "/table"
    write_csv(df, out)
    back = read_csv(spark, out, df.schema)
    assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(df), key=repr)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_catalog_rebuild_is_stable(spark, sf001):
    out = tempfile.mkdtemp(prefix="catalog-")
    first = dict(videos.run_video_catalog_build(spark, sf001, out).collect())
    tables = {n: sorted(rows_of_spark(spark.read.parquet(f"{out}/{n}")), key=repr) for n in first}
    second = dict(videos.run_video_catalog_build(spark, sf001, out).collect())
    assert first == second
    for name, rows in tables.items():
        assert sorted(rows_of_spark(spark.read.parquet(f"{out}/{name}")), key=repr) == rows


def test_export_lines_match_columns_by_header(spark, tmp_path):
    # Made-up export files: columns in different orders, one column missing, quoted commas and empty text.
    files = {
        "a.csv": 'Product,Order ID\nCable,1\n"Desk, oak",2\n,\n',
        "b.csv": 'Order ID,Price Each,Product\n3,1.5,""\n4,2.5,"say ""hi"""',
    }
    for name, text in files.items():
        (tmp_path / f"source_file={name}").mkdir()
        (tmp_path / f"source_file={name}" / "part-0.csv").write_text(text)
    header = {"order_id": "Order ID", "product": "Product", "price_each": "Price Each"}
    got = sorted(tuple(r) for r in read_export_files(spark, str(tmp_path), header).collect())
    assert got == [
        ("a.csv", 1, "1", "Cable", None),
        ("a.csv", 2, "2", "Desk, oak", None),
        ("a.csv", 3, None, None, None),
        ("b.csv", 1, "3", "", "1.5"),
        ("b.csv", 2, "4", 'say "hi"', "2.5"),
    ]
