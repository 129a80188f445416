"""Edges of text parsing, positions over large inputs, kept rejects and tables that outlive a write."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import after_first, duration_seconds, part_from_right, utc_wall_clock, whole_number
from quarry.operators.ranking import ordered_positions
from quarry.operators.terms import term_occurrences
from quarry.plans import videos
from quarry.sources.files import read_updated, update_table


def test_a_final_line_break_is_other_text(spark):
    row = spark.range(1).select(whole_number(F.lit("12\n")), whole_number(F.lit("12")), duration_seconds(F.lit("PT5S\n")), duration_seconds(F.lit("PT5S")))
    assert tuple(row.first()) == (None, 12, None, 5.0)


def test_parts_are_trimmed_on_request(spark):
    address = F.lit("1 OAK ST, TOWN , TN")
    parts = [after_first(address), after_first(address, trim=True), part_from_right(address, 2), part_from_right(address, 2, trim=True)]
    assert tuple(spark.range(1).select(*parts).first()) == (" TOWN , TN", "TOWN , TN", " TOWN ", "TOWN")


def test_numbers_of_any_script_are_no_terms(spark):
    words = spark.createDataFrame([(["12", "१२३", "word"],)], "words array<string>")
    assert [r[0] for r in term_occurrences(words, "words").collect()] == ["word"]


def test_instants_at_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2022-11-06T05:30:00Z",), ("2022-11-06T06:30:00Z",), ("1969-12-31T23:59:59.5Z",), ("x",)], "t string")
        found = [r[0] for r in times.select(utc_wall_clock("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2022-11-06 05:30:00", "2022-11-06 06:30:00", "1969-12-31 23:59:59.5", None]


def test_positions_of_many_rows_with_a_further_column(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("more"))
    found = ordered_positions(rows, [], [F.col("v").asc()], num_slices=16)
    row = found.agg(F.count_distinct("_position"), F.min("_position"), F.max("_position"), F.count("more")).first()
    assert tuple(row) == (2_000_000, 1, 2_000_000, 2_000_000)


def test_flatten_jobs_write_their_rejects(spark, odd):
    jobs = {
        "channel_pages": videos.run_flatten_channels,
        "playlist_pages": videos.run_flatten_playlist_pages,
        "video_pages": videos.run_flatten_videos,
        "comment_pages": videos.run_flatten_comments,
    }
    for table, job in jobs.items():
        job(spark, odd)
        rejects = spark.read.parquet(videos.rejects_path(spark, odd, table))
        assert {"request_key", "page_no", "fetched_at", "reason"} <= set(rejects.columns)
        bad = spark.read.parquet(f"{odd}/{table}.parquet").filter(F.try_parse_json("body").isNull()).distinct().count()
        assert rejects.filter("reason = 'malformed'").count() == bad


def _files(path) -> set[str]:
    return {str(p) for p in path.rglob("*.parquet")}


def test_updates_write_changed_buckets_only(spark, tmp_path):
    path, bucket = str(tmp_path), (F.col("id") % 4).cast("string")
    newer = lambda stored, new: stored.join(new, "id", "left_anti").unionByName(new)
    rows = spark.range(20).withColumn("v", F.lit("a"))
    assert read_updated(spark, path, rows.schema).collect() == []
    update_table(rows, path, bucket, newer)
    before = _files(tmp_path / "rows")
    update_table(rows.filter("id < 9"), path, bucket, newer)
    assert _files(tmp_path / "rows") == before  # nothing has changed
    changed = update_table(spark.createDataFrame([(4, "b"), (24, "b")], rows.schema), path, bucket, newer)
    added = _files(tmp_path / "rows") - before
    assert added and all("_bucket=0" in name for name in added)
    want = sorted([(i, "b" if i == 4 else "a") for i in range(20)] + [(24, "b")])
    assert sorted(map(tuple, changed.collect())) == want

    # A job that stops before its update is noted changes nothing, and the next one takes its place.
    stray = spark.createDataFrame([(5, "lost", "1", 3)], "id long, v string, _bucket string, _update int")
    stray.write.mode("append").partitionBy("_update", "_bucket").parquet(f"{path}/rows")
    assert sorted(map(tuple, read_updated(spark, path, rows.schema).collect())) == want
    again = update_table(spark.createDataFrame([(5, "c")], rows.schema), path, bucket, newer)
    assert sorted(map(tuple, again.collect())) == sorted([r for r in want if r[0] != 5] + [(5, "c")])
