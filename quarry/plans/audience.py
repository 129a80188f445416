"""How channels are received: their daily history, growth, comments, words and scatter plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sentiment import FAVOURABLE, HOSTILE, text_tones, toned_terms, word_links, word_tones
from quarry.operators.stats import grid_counts
from quarry.operators.terms import term_counts, term_occurrences, top_terms_per_group, words
from quarry.plans.movies import clean_movies
from quarry.plans.videos import latest_videos, video_features
from quarry.sources import read_table
from quarry.sources import responses as R
from quarry.sources.files import write_table
from quarry.workspace import cut_lineage, input_tag, workspace

#: Pairs of video measures that are plotted against each other.
VIDEO_PLOTS = [
    ("duration_seconds", "view_count"), ("duration_seconds", "like_count"), ("duration_seconds", "comment_count"),
    ("like_ratio_1k_views", "view_count"), ("comment_ratio_1k_views", "view_count"),
    ("title_length", "view_count"), ("tags_sum", "view_count"),
]


def channel_growth(history: DataFrame, from_time: str | None = None, to_time: str | None = None) -> DataFrame:
    """Views and subscribers gained between a channel's earliest and latest fetch in a span of time, ends included.

    A count that is missing in one of the two fetches gives a NULL gain; no other fetch stands in for it.
    """
    if from_time:
        history = history.filter(F.col("fetched_at") >= F.lit(from_time).cast("timestamp_ntz"))
    if to_time:
        history = history.filter(F.col("fetched_at") <= F.lit(to_time).cast("timestamp_ntz"))
    fetch = F.struct("fetched_at", "channel_name", "views", "subscribers")
    ends = history.groupBy("channel_id").agg(
        F.min_by(fetch, "fetched_at").alias("a"), F.max_by(fetch, "fetched_at").alias("b")
    ).filter("a.fetched_at < b.fetched_at")
    return ends.select(
        "channel_id",
        "b.channel_name",
        F.col("a.fetched_at").alias("first_fetched_at"),
        F.col("b.fetched_at").alias("last_fetched_at"),
        F.col("a.views").alias("first_views"),
        F.col("b.views").alias("last_views"),
        (F.col("b.views") - F.col("a.views")).alias("views_gained"),
        F.col("a.subscribers").alias("first_subscribers"),
        F.col("b.subscribers").alias("last_subscribers"),
        (F.col("b.subscribers") - F.col("a.subscribers")).alias("subscribers_gained"),
    )


def channel_terms(videos: DataFrame, comments: DataFrame, stop_words: list[str] | None = None, top: int = 200) -> DataFrame:
    """The most frequent terms in the titles and in the comments of each channel (NULL: channel unknown)."""
    by = ["channel_title", "source"]
    titles = videos.select("channel_title", F.lit("title").alias("source"), words("title", stop_words).alias("words"))
    said = comments.join(videos.select("video_id", "channel_title"), "video_id", "left")
    said = said.select("channel_title", F.lit("comment").alias("source"), F.explode("comments").alias("text"))
    lists = titles.unionByName(said.select(*by, words("text", stop_words).alias("words")))
    return top_terms_per_group(term_counts(term_occurrences(lists, "words", stop_words, by), by), by, top)


def comment_sentiment(videos: DataFrame, comments: DataFrame, least: float = 0.1) -> DataFrame:
    """How favourable the comments on each channel are, one row per channel with comments (NULL: channel unknown).

    A comment is favourable or hostile if its tone is at least ``least`` away from 0, else neutral.  Tones of
    words are learnt from all comments (see :mod:`quarry.operators.sentiment`).  ``sentiment`` is the mean tone of
    the channel's comments, from -1 to 1, neutral ones counted as 0.
    """
    key = ["video_id", "comment_id"]
    texts = cut_lineage(comments.select(*key, toned_terms(F.col("comment")).alias("terms")))
    tones = text_tones(texts, key, word_tones(word_links(texts), FAVOURABLE, HOSTILE))
    tone = F.when(F.abs("tone") >= least, F.col("tone")).otherwise(0.0)
    judged = texts.select(*key).join(tones, key, "left").groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(tone > 0).alias("up"), F.count_if(tone < 0).alias("down"), F.sum(tone).alias("tones")
    )
    title = F.max_by("channel_title", F.struct("fetched_at", "video_id")).alias("channel_title")
    titles = videos.groupBy("channel_id").agg(title)
    per_channel = judged.join(videos.select("video_id", "channel_id"), "video_id", "left").groupBy("channel_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "up", "down", "tones")]
    )
    named = per_channel.join(titles.withColumnRenamed("channel_id", "_id"), F.col("channel_id").eqNullSafe(F.col("_id")), "left")
    return named.select(
        "channel_id",
        "channel_title",
        F.col("n").alias("comment_count"),
        F.col("up").alias("favourable_count"),
        F.col("down").alias("hostile_count"),
        (F.col("tones") / F.col("n")).alias("sentiment"),
    )


def scatter_grids(features: DataFrame, films: DataFrame, cells: int = 100) -> DataFrame:
    """Point counts per channel behind the plots of videos, and of films by budget and gross, on one grid a plot."""

    def point(x: str, y: str):
        names = [F.lit(x).alias("x_measure"), F.lit(y).alias("y_measure")]
        return F.struct(*names, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))

    points = features.select("channel_title", F.inline(F.array(*[point(*p) for p in VIDEO_PLOTS])))
    of_films = films.select(F.lit(None).cast("string").alias("channel_title"), F.inline(F.array(point("budget", "gross"))))
    return grid_counts(points.unionByName(of_films), ["x_measure", "y_measure"], "channel_title", cells).select(
        "x_measure", "y_measure", "channel_title", "x_cell", "y_cell", "x_start", "y_start", "point_count"
    )


# --------------------------------------------------------------------------- jobs


def run_channel_history_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed channel history and the rejected responses; returns the history as written."""
    out = out_dir or workspace(spark, "audience", input_tag(data_dir))
    pages = read_table(spark, data_dir, "channel_history")
    write_table(R.comment_rejects(pages, "channel_history").distinct(), f"{out}/channel_history_rejects")
    return write_table(R.channel_history(pages), f"{out}/channel_history")


def run_comment_threads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all comments, the rejected pages and the videos with comments missing; returns the comments as written."""
    out = out_dir or workspace(spark, "audience", input_tag(data_dir))
    pages = read_table(spark, data_dir, "comment_thread_pages")
    write_table(R.comment_rejects(pages, "comment_thread_pages").distinct(), f"{out}/comment_thread_rejects")
    write_table(R.broken_paging(pages), f"{out}/broken_paging")
    return write_table(R.comment_threads(pages), f"{out}/comment_threads")


def run_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_growth(R.channel_history(read_table(spark, data_dir, "channel_history")))


def run_channel_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    videos = cut_lineage(latest_videos(read_table(spark, data_dir, "video_pages")).select("video_id", "channel_title", "title"))
    return channel_terms(videos, R.flatten_comments(read_table(spark, data_dir, "comment_pages")))


def run_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    videos = cut_lineage(latest_videos(read_table(spark, data_dir, "video_pages")).select("video_id", "fetched_at", "channel_id", "channel_title"))
    return comment_sentiment(videos, R.comment_threads(read_table(spark, data_dir, "comment_thread_pages")))


def run_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    features = cut_lineage(video_features(latest_videos(read_table(spark, data_dir, "video_pages"))))
    return scatter_grids(features, clean_movies(read_table(spark, data_dir, "movies")))
