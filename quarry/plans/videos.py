"""Video catalog: stored service responses turned into tables, features and statistics.

The catalog is built from four stored response tables (channels, uploads
playlist pages, video details, comment threads).  Bodies are parsed once;
malformed and error responses become rejects instead of failing the job.
Videos fetched more than once keep their latest fetch.  Features (weekday,
tag count, duration in seconds, engagement per thousand views, title
length) feed the per-channel statistics and the topic word counts.

Per-channel statistics leave out videos without a channel title; where an
overall row is returned it has ``channel_title`` NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import WEEKDAYS, duration_seconds, per_thousand, ratio, weekday_name, weekday_position
from quarry.operators.ranking import competition_rank
from quarry.operators.stats import (
    approx_quartiles,
    counts_over_domain,
    fit_band,
    gaussian_density,
    linear_fit,
    pearson_pairs,
    quartiles,
    shared_bins,
)
from quarry.operators.terms import approx_term_counts, term_counts, term_occurrences, top_terms, words
from quarry.sources import read_table
from quarry.sources import responses as R
from quarry.sources.files import read_csv, update_table, write_csv, write_table
from quarry.sources.responses import flatten_videos
from quarry.workspace import cut_lineage, input_tag, workspace

# --------------------------------------------------------------------------- tables


def latest_videos(video_pages: DataFrame) -> DataFrame:
    return R.latest_videos(flatten_videos(video_pages))


def upsert_videos(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored videos merged with new fetches: per video id the latest fetch wins, in full.

    The merge is a max over (fetched_at, view_count), so it is idempotent
    and independent of the order in which fetches are merged.
    """
    return R.latest_videos(stored.select(*R.VIDEO_COLUMNS).unionByName(fetched.select(*R.VIDEO_COLUMNS)))


def catalog_tables(channel: DataFrame, playlist: DataFrame, video: DataFrame, comment: DataFrame) -> dict[str, DataFrame]:
    return {
        "channels": R.flatten_channels(channel),
        "playlist_items": R.flatten_playlist_pages(playlist),
        "videos": latest_videos(video),
        "comments": R.flatten_comments(comment),
        "rejects": R.all_rejects(channel, playlist, video, comment),
    }


def assemble_catalog(channels: DataFrame, items: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Channel → uploads playlist → video → comments, one row per listed video that was returned."""
    ch = channels.select("channel_id", "channel_name", "playlist_id")
    vi = videos.select("video_id", "title", "view_count")
    return (
        items.join(ch, "playlist_id")
        .join(vi, "video_id")
        .join(comments, "video_id", "left")
        .select("channel_id", "channel_name", "playlist_id", "video_order", "video_id", "title", "view_count", "comments")
    )


def catalog_reconciliation(
    channels: DataFrame, items: DataFrame, videos: DataFrame, comments: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Per channel: reported videos against listed, returned and commented ones, and comment failures."""
    listed = items.select("playlist_id", "video_id")
    returned = videos.select("video_id", F.lit(True).alias("_returned"))
    commented = comments.select("video_id", F.lit(True).alias("_commented"))
    failed = (
        rejects.filter(F.col("source_table") == "comment_pages")
        .select(F.col("request_key").alias("video_id"))
        .distinct()
        .withColumn("_failed", F.lit(True))
    )
    flags = (
        listed.join(returned, "video_id", "left")
        .join(commented, "video_id", "left")
        .join(failed, "video_id", "left")
    )
    per_playlist = flags.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("listed_videos"),
        F.count_distinct(F.when(F.col("_returned"), F.col("video_id"))).alias("returned_videos"),
        F.count_distinct(F.when(F.col("_commented"), F.col("video_id"))).alias("comment_rows"),
        F.count_distinct(F.when(F.col("_failed"), F.col("video_id"))).alias("rejected_comments"),
    )
    counts = ["listed_videos", "returned_videos", "comment_rows", "rejected_comments"]
    return channels.join(per_playlist, "playlist_id", "left").select(
        "channel_id",
        F.col("total_videos").alias("reported_videos"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


# --------------------------------------------------------------------------- features


def video_features(videos: DataFrame) -> DataFrame:
    """Typed features of each video; favourites, description, tags and raw duration left out."""
    return videos.select(
        "video_id",
        "channel_id",
        "channel_title",
        "title",
        "published_at",
        weekday_name("published_at").alias("published_day"),
        F.when(F.col("tags").isNull(), F.lit(0)).otherwise(F.size("tags")).cast("int").alias("tags_sum"),
        duration_seconds("duration").alias("duration_seconds"),
        "view_count",
        "like_count",
        "comment_count",
        per_thousand("like_count", "view_count").alias("like_ratio_1k_views"),
        per_thousand("comment_count", "view_count").alias("comment_ratio_1k_views"),
        F.char_length("title").cast("int").alias("title_length"),
        "definition",
        "caption",
    )


def channel_reach(channels: DataFrame) -> DataFrame:
    """Channels with views per subscriber per video and competition ranks (1 = highest)."""
    base = channels.withColumn(
        "views_per_subscriber_per_video", ratio(ratio("views", "subscribers"), "total_videos")
    )
    for value, rank in (
        ("subscribers", "subscriber_rank"),
        ("views", "view_rank"),
        ("views_per_subscriber_per_video", "ratio_rank"),
    ):
        base = competition_rank(base, value, rank).withColumn(
            rank, F.when(F.col(value).isNotNull(), F.col(rank))
        )
    return base.select(
        "channel_id", "channel_name", "subscribers", "views", "total_videos",
        "views_per_subscriber_per_video", "subscriber_rank", "view_rank", "ratio_rank",
    )


def view_distribution(features: DataFrame) -> DataFrame:
    return quartiles(features, "view_count", "channel_title")


def view_outliers(features: DataFrame) -> DataFrame:
    """Videos whose view count lies outside its channel's 1.5·IQR fences: the points a box plot draws.

    ``side`` is ``'low'`` or ``'high'``.  The fences come from the exact
    per-channel quartiles (one small row per channel), joined to the videos.
    """
    fences = quartiles(features, "view_count", "channel_title").select(
        F.col("channel_title").alias("_title"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high"),
    )
    v = F.col("view_count").cast("double")
    side = F.when(v < F.col("_low"), F.lit("low")).when(v > F.col("_high"), F.lit("high"))
    return (
        features.filter(F.col("view_count").isNotNull())
        .join(fences, F.col("channel_title").eqNullSafe(F.col("_title")))
        .select("channel_title", "video_id", "title", "view_count", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def view_distribution_approx(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles from a mergeable sketch; rank error at most n/``accuracy`` (0.1 % by default)."""
    return approx_quartiles(features, "view_count", "channel_title", accuracy)


def view_density(features: DataFrame, points: int = 100) -> DataFrame:
    return gaussian_density(features, "view_count", "channel_title", points)


def duration_histogram(features: DataFrame, cutoff: float = 7200.0, width: float = 100.0) -> DataFrame:
    kept = features.filter(F.col("duration_seconds") < F.lit(cutoff))
    return shared_bins(kept, "duration_seconds", width, "channel_title")


def _effects(features: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r and n of each (x, y) pair per channel title and over all videos (title NULL)."""
    per_channel = pearson_pairs(features.filter(F.col("channel_title").isNotNull()), pairs, ["channel_title"])
    overall = pearson_pairs(features, pairs).withColumn("channel_title", F.lit(None).cast("string"))
    both = per_channel.unionByName(overall)
    return both.select(
        F.col("col_a").alias("x_measure"), F.col("col_b").alias("y_measure"), "channel_title", "r", "n"
    )


def duration_effect(features: DataFrame) -> DataFrame:
    return _effects(features, [("duration_seconds", y) for y in ("view_count", "like_count", "comment_count")])


def engagement_ratios(features: DataFrame) -> DataFrame:
    return _effects(features, [(x, "view_count") for x in ("like_ratio_1k_views", "comment_ratio_1k_views")])


def metadata_effect(features: DataFrame) -> DataFrame:
    return _effects(features, [(x, "view_count") for x in ("title_length", "tags_sum")])


ENGAGEMENT_MEASURES = ("like_count", "comment_count")


def engagement_fit(features: DataFrame) -> DataFrame:
    fits = [
        linear_fit(features, x, "view_count").select(
            F.lit(x).alias("x_measure"), "slope", "intercept", "r2", "n"
        )
        for x in ENGAGEMENT_MEASURES
    ]
    return reduce(DataFrame.unionByName, fits)


def engagement_fit_band(features: DataFrame, points: int = 100) -> DataFrame:
    bands = [
        fit_band(features, x, "view_count", points).select(F.lit(x).alias("x_measure"), "*")
        for x in ENGAGEMENT_MEASURES
    ]
    return reduce(DataFrame.unionByName, bands)


def upload_schedule(features: DataFrame) -> DataFrame:
    counts = (
        features.filter(F.col("published_at").isNotNull())
        .groupBy("published_day")
        .agg(F.count(F.lit(1)).alias("video_count"))
    )
    return counts_over_domain(counts, "published_day", "video_count", list(WEEKDAYS), "day_position").select(
        "published_day", F.col("day_position").cast("int").alias("day_position"), "video_count"
    ).orderBy("day_position")


def upload_schedule_by_channel(features: DataFrame) -> DataFrame:
    return (
        features.filter(F.col("published_at").isNotNull())
        .groupBy("channel_title", "published_day", weekday_position("published_at").cast("int").alias("day_position"))
        .agg(F.count(F.lit(1)).alias("video_count"))
        .select("channel_title", "published_day", "day_position", "video_count")
    )


def title_tokens(features: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    return features.select("video_id", words("title", stop_words).alias("title_words"))


def title_terms(features: DataFrame, stop_words: list[str] | None = None, top: int = 200) -> DataFrame:
    occurrences = term_occurrences(title_tokens(features, stop_words), "title_words", stop_words)
    return top_terms(term_counts(occurrences), top)


def comment_words(comments: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """One row per comment text with its words (first pass)."""
    texts = comments.select(F.explode("comments").alias("_text"))
    return texts.select(words("_text", stop_words).alias("comment_words"))


def comment_terms(comments: DataFrame, stop_words: list[str] | None = None, top: int = 200) -> DataFrame:
    occurrences = term_occurrences(comment_words(comments, stop_words), "comment_words", stop_words)
    return top_terms(term_counts(occurrences), top)


def comment_terms_approx(comments: DataFrame, stop_words: list[str] | None = None, top: int = 200, tracked: int = 10_000) -> DataFrame:
    """Approximate top terms of all comments; each count at most 0.00035 of all occurrences above the true one."""
    occurrences = term_occurrences(comment_words(comments, stop_words), "comment_words", stop_words)
    return top_terms(approx_term_counts(occurrences, top, tracked), top)


# --------------------------------------------------------------------------- jobs


def _pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_videos(_pages(spark, data_dir, "video_pages"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_features(_videos(spark, data_dir))


def _features_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video features parsed once and checkpointed, for analyses that read them several times.

    Parsing the JSON bodies is the costly step; the features are a small,
    description-free row per video, so storing them in the reliable
    checkpoint folder is cheaper than parsing again for every use.
    """
    return cut_lineage(_features(spark, data_dir))


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_comments(_pages(spark, data_dir, "comment_pages"))


def _channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_channels(_pages(spark, data_dir, "channel_pages"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_playlist_pages(_pages(spark, data_dir, "playlist_pages"))


def _all_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(_pages(spark, data_dir, n) for n in ("channel_pages", "playlist_pages", "video_pages", "comment_pages"))


def run_video_catalog_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five catalog tables (replacing earlier output) and report their row counts.

    Each response table is parsed once and kept while its rows and its
    rejects are written, instead of parsing every body twice.
    """
    out = out_dir or workspace(spark, "catalog", input_tag(data_dir))
    pages = [R.parsed(p).persist(StorageLevel.MEMORY_AND_DISK) for p in _all_pages(spark, data_dir)]
    counts = []
    try:
        for name, df in catalog_tables(*pages).items():
            written = write_table(df, f"{out}/{name}")
            counts.append(
                written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            )
    finally:
        for p in pages:
            p.unpersist()
    return reduce(DataFrame.unionByName, counts)


def rejects_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where the flatten jobs write the rejected responses of a table."""
    return workspace(spark, "rejects", input_tag(data_dir), table)


def _write_rejects(spark: SparkSession, data_dir: str, table: str, rejects: DataFrame) -> None:
    write_table(rejects.distinct(), rejects_path(spark, data_dir, table))


def run_flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir, "channel_pages")
    _write_rejects(spark, data_dir, "channel_pages", R.malformed_rejects(pages, "channel_pages"))
    return R.flatten_channels(pages)


def run_flatten_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir, "playlist_pages")
    _write_rejects(spark, data_dir, "playlist_pages", R.malformed_rejects(pages, "playlist_pages"))
    return R.flatten_playlist_pages(pages)


def run_flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir, "video_pages")
    _write_rejects(spark, data_dir, "video_pages", R.malformed_rejects(pages, "video_pages"))
    return flatten_videos(pages)


def run_flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir, "comment_pages")
    _write_rejects(spark, data_dir, "comment_pages", R.comment_rejects(pages))
    return R.flatten_comments(pages)


def run_video_latest_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Upsert the video fetches of ``data_dir`` into the stored videos table and return it.

    Videos lie in ``buckets`` by their id, which must stay the same for a table; only buckets with changed videos are written.
    """
    path = f"{out_dir or workspace(spark, 'catalog', input_tag(data_dir))}/videos_updated"
    fetched = latest_videos(_pages(spark, data_dir, "video_pages"))
    return update_table(fetched, path, F.pmod(F.xxhash64("video_id"), F.lit(buckets)).cast("string"), upsert_videos)


def run_assemble_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_catalog(
        _channels(spark, data_dir), _items(spark, data_dir), _videos(spark, data_dir), _comments(spark, data_dir)
    )


def run_catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    channel, playlist, video, comment = _all_pages(spark, data_dir)
    return catalog_reconciliation(
        R.flatten_channels(channel),
        R.flatten_playlist_pages(playlist),
        latest_videos(video),
        R.flatten_comments(comment),
        R.comment_rejects(comment),
    )


def csv_round_trip(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table as headed CSV, read it back with its schema and compare row for row.

    Each table is first written as Parquet, so the CSV and the comparison
    read the same stored rows instead of recomputing them.
    """
    reports = []
    for name, df in tables.items():
        stored = write_table(df, f"{out}/{name}_stored")
        write_csv(stored, f"{out}/{name}_csv")
        back = read_csv(spark, f"{out}/{name}_csv", stored.schema)
        differ = stored.exceptAll(back).unionByName(back.exceptAll(stored))
        reports.append(
            stored.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table_name"),
                "rows_written",
                back.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
                differ.agg(F.count(F.lit(1)) == 0).scalar().alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def run_catalog_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace(spark, "catalog_csv", input_tag(data_dir))
    tables = {
        "channels": _channels(spark, data_dir),
        "videos": _features(spark, data_dir),
        "comments": _comments(spark, data_dir),
    }
    return csv_round_trip(spark, tables, out)


def run_video_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def run_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    # Three rankings read the channels; parse their responses once.
    return channel_reach(cut_lineage(_channels(spark, data_dir)))


def run_view_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_distribution(_features_once(spark, data_dir))


def run_view_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_outliers(_features_once(spark, data_dir))


def run_view_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_distribution_approx(_features(spark, data_dir))


def run_view_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_density(_features_once(spark, data_dir))


def run_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_histogram(_features_once(spark, data_dir))


def run_duration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_effect(_features_once(spark, data_dir))


def run_engagement_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_fit(_features_once(spark, data_dir))


def run_engagement_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_fit_band(_features_once(spark, data_dir))


def run_engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_ratios(_features_once(spark, data_dir))


def run_metadata_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata_effect(_features_once(spark, data_dir))


def run_upload_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return upload_schedule(_features(spark, data_dir))


def run_upload_schedule_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return upload_schedule_by_channel(_features(spark, data_dir))


def run_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_tokens(_features(spark, data_dir))


def run_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_terms(_features(spark, data_dir))


def run_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_terms(_comments(spark, data_dir))


def run_comment_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_terms_approx(_comments(spark, data_dir))

