"""Stored responses of a video service, parsed into typed rows.

Each stored page holds one JSON body.  A body is parsed once into Spark's
``variant`` type (``try_parse_json``): a body that is not valid JSON parses
to NULL and is routed to the rejects table instead of failing the job.
Fields are then read with declared types; counters arrive as text
(``"41789138"``) and become ``bigint`` only when they are whole numbers.

Rejects carry the source table, the page's key, number and fetch time and a
reason: ``'malformed'`` for unparsable JSON, or the service's own error
reason for error bodies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import utc_wall_clock, whole_number
from quarry.operators.columns import with_computed_once

PAGE_KEY = ["request_key", "page_no", "fetched_at"]

CHANNEL_ITEMS = (
    "array<struct<id:string,snippet:struct<title:string>,"
    "statistics:struct<viewCount:string,subscriberCount:string,videoCount:string>,"
    "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>"
)
PLAYLIST_ITEMS = "array<struct<contentDetails:struct<videoId:string>>>"
VIDEO_ITEMS = (
    "array<struct<id:string,"
    "snippet:struct<channelId:string,channelTitle:string,title:string,description:string,"
    "tags:array<string>,publishedAt:string>,"
    "statistics:struct<viewCount:string,likeCount:string,favoriteCount:string,commentCount:string>,"
    "contentDetails:struct<duration:string,definition:string,caption:string>>>"
)
COMMENT_ITEMS = "array<struct<snippet:struct<topLevelComment:struct<snippet:struct<textOriginal:string>>>>>"

THREAD_ITEMS = (
    "array<struct<id:string,snippet:struct<totalReplyCount:string,topLevelComment:struct<snippet:struct<"
    "textOriginal:string,authorDisplayName:string,likeCount:string,publishedAt:string>>>>>"
)

VIDEO_COLUMNS = [
    "video_id", "fetched_at", "channel_id", "channel_title", "title", "description", "tags",
    "published_at", "view_count", "like_count", "favorite_count", "comment_count",
    "duration", "definition", "caption",
]


def parsed(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed into ``_v`` (NULL when the body is not valid JSON).

    Pages that are already parsed pass through unchanged, so a job can parse
    a table once and derive both its rows and its rejects from the result.
    """
    if "_v" in pages.columns:
        return pages
    # Filters on the parsed value must not repeat the parse.
    return with_computed_once(pages, {"_v": F.try_parse_json("body")}, keep=PAGE_KEY)


def _items(item_type: str) -> Column:
    return F.try_variant_get(F.col("_v"), "$.items", item_type)


def malformed_rejects(pages: DataFrame, table: str) -> DataFrame:
    """Pages whose body is not valid JSON, as rejects."""
    return parsed(pages).filter(F.col("_v").isNull()).select(
        F.lit(table).alias("source_table"), *PAGE_KEY, F.lit("malformed").alias("reason")
    )


def _latest(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (NULL lowest).

    A ``max_by`` aggregate, which Spark combines map-side before the
    shuffle, so a key fetched many times never gathers in one task.
    """
    others = [c for c in df.columns if c not in key_cols]
    best = F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*key_cols).agg(best).select(*key_cols, *[F.col(f"_best.{c}").alias(c) for c in others])


def channel_rows(pages: DataFrame) -> DataFrame:
    """Every channel item of every valid page, with the page's fetch time."""
    items = parsed(pages).filter(F.col("_v").isNotNull()).select(
        "fetched_at", F.explode(_items(CHANNEL_ITEMS)).alias("i")
    )
    stats = F.col("i.statistics")
    return items.select(
        F.col("i.id").alias("channel_id"),
        F.col("i.snippet.title").alias("channel_name"),
        whole_number(stats["subscriberCount"]).alias("subscribers"),
        whole_number(stats["viewCount"]).alias("views"),
        whole_number(stats["videoCount"]).alias("total_videos"),
        F.col("i.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
        "fetched_at",
    )


def flatten_channels(pages: DataFrame) -> DataFrame:
    """One row per channel id, from its latest fetched item."""
    rows = channel_rows(pages).filter(F.col("channel_id").isNotNull())
    return _latest(rows, ["channel_id"], ["fetched_at", "views"]).drop("fetched_at")


def flatten_playlist_pages(pages: DataFrame) -> DataFrame:
    """Every listed video id with its 0-based order within the playlist.

    Only the latest fetch of a (playlist, page) counts.  The order of an item
    is the number of items on earlier pages plus its position on its page;
    the per-page counts are a small table (one row per page), so no window
    ever runs over a whole playlist's items.
    """
    valid = parsed(pages).filter(F.col("_v").isNotNull())
    latest = _latest(
        valid.select("request_key", "page_no", "fetched_at", _items(PLAYLIST_ITEMS).alias("_items")),
        ["request_key", "page_no"],
        ["fetched_at"],
    )
    items = latest.select(
        F.col("request_key").alias("playlist_id"),
        "page_no",
        F.posexplode("_items").alias("position", "i"),
    ).select("playlist_id", "page_no", F.col("position").cast("int").alias("position"), F.col("i.contentDetails.videoId").alias("video_id"))
    sizes = items.groupBy("playlist_id", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("playlist_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("playlist_id", "page_no", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return items.join(offsets, ["playlist_id", "page_no"]).select(
        "playlist_id",
        (F.col("_offset") + F.col("position")).cast("int").alias("video_order"),
        "page_no",
        "position",
        "video_id",
    )


def flatten_videos(pages: DataFrame) -> DataFrame:
    """Every video item of every valid page, one row per item and fetch."""
    items = parsed(pages).filter(F.col("_v").isNotNull()).select(
        "fetched_at", F.explode(_items(VIDEO_ITEMS)).alias("i")
    )
    sn, st, cd = F.col("i.snippet"), F.col("i.statistics"), F.col("i.contentDetails")
    return items.select(
        F.col("i.id").alias("video_id"),
        "fetched_at",
        sn["channelId"].alias("channel_id"),
        sn["channelTitle"].alias("channel_title"),
        sn["title"].alias("title"),
        sn["description"].alias("description"),
        sn["tags"].alias("tags"),
        utc_wall_clock(sn["publishedAt"]).alias("published_at"),
        whole_number(st["viewCount"]).alias("view_count"),
        whole_number(st["likeCount"]).alias("like_count"),
        whole_number(st["favoriteCount"]).alias("favorite_count"),
        whole_number(st["commentCount"]).alias("comment_count"),
        cd["duration"].alias("duration"),
        cd["definition"].alias("definition"),
        cd["caption"].alias("caption"),
    )


def latest_videos(videos: DataFrame) -> DataFrame:
    """One row per video id: the latest fetch, the higher view count on equal fetch times."""
    return _latest(videos.filter(F.col("video_id").isNotNull()), ["video_id"], ["fetched_at", "view_count"]).select(
        *VIDEO_COLUMNS
    )


def _comment_pages(pages: DataFrame) -> DataFrame:
    """Parsed comment pages with ``_error``: the top-level ``error`` member, when present."""
    return parsed(pages).withColumn("_error", F.try_variant_get(F.col("_v"), "$.error", "variant"))


def _good_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages with a valid body that isn't an error."""
    return _comment_pages(pages).filter(F.col("_v").isNotNull() & F.col("_error").isNull())


def comment_rejects(pages: DataFrame, table: str = "comment_pages") -> DataFrame:
    """Pages of ``table`` that failed: malformed bodies and error bodies with the error's reason."""
    v = _comment_pages(pages)
    reason = F.coalesce(
        F.try_variant_get(F.col("_v"), "$.error.errors[0].reason", "string"),
        F.try_variant_get(F.col("_v"), "$.error.message", "string"),
        F.lit("error"),
    )
    return v.filter(F.col("_v").isNull() | F.col("_error").isNotNull()).select(
        F.lit(table).alias("source_table"),
        *PAGE_KEY,
        F.when(F.col("_v").isNull(), F.lit("malformed")).otherwise(reason).alias("reason"),
    )


def flatten_comments(pages: DataFrame, limit: int = 10) -> DataFrame:
    """One row per video: the texts of its first ``limit`` top-level comments, from its latest good page."""
    v = _comment_pages(pages).filter(F.col("_v").isNotNull() & F.col("_error").isNull())
    texts = F.transform(
        F.coalesce(_items(COMMENT_ITEMS), F.array().cast(COMMENT_ITEMS)),
        lambda i: i["snippet"]["topLevelComment"]["snippet"]["textOriginal"],
    )
    rows = v.select(F.col("request_key").alias("video_id"), "fetched_at", F.slice(texts, 1, limit).alias("comments"))
    return _latest(rows, ["video_id"], ["fetched_at"]).select("video_id", "comments")


def channel_history(pages: DataFrame) -> DataFrame:
    """One row per channel and fetch; of a channel's items with equal fetch times the one with the highest counts."""
    rows = channel_rows(_good_pages(pages)).filter(F.col("channel_id").isNotNull()).drop("playlist_id")
    latest = _latest(rows, ["channel_id", "fetched_at"], ["views", "subscribers", "total_videos", "channel_name"])
    return latest.select("channel_id", "fetched_at", "channel_name", "subscribers", "views", "total_videos")


def comment_threads(pages: DataFrame) -> DataFrame:
    """Every top-level comment of every video, as last seen over all pages and fetches."""
    items = _good_pages(pages).select(*PAGE_KEY, F.posexplode(_items(THREAD_ITEMS)).alias("place", "i"))
    said = F.col("i.snippet.topLevelComment.snippet")
    rows = items.filter(F.col("i.id").isNotNull()).select(
        F.col("request_key").alias("video_id"),
        F.col("i.id").alias("comment_id"),
        said["authorDisplayName"].alias("author"),
        said["textOriginal"].alias("comment"),
        whole_number(said["likeCount"]).alias("like_count"),
        whole_number(F.col("i.snippet.totalReplyCount")).alias("reply_count"),
        utc_wall_clock(said["publishedAt"]).alias("published_at"),
        "fetched_at", "page_no", "place",
    )
    seen = ["fetched_at", "page_no", "place"]
    return _latest(rows, ["video_id", "comment_id"], seen).drop(*seen)


def broken_paging(pages: DataFrame) -> DataFrame:
    """Videos (``video_id``) with comments missing: a page before the last can't be read, or the last names a next one."""
    v = _comment_pages(pages)
    good = F.col("_v").isNotNull() & F.col("_error").isNull()
    more = F.try_variant_get(F.col("_v"), "$.nextPageToken", "string").isNotNull()
    per_page = v.groupBy("request_key", "page_no").agg(
        F.max(good).alias("good"), F.max_by(more, F.when(good, F.col("fetched_at"))).alias("more")
    )
    return (
        per_page.groupBy(F.col("request_key").alias("video_id"))
        .agg(F.max("page_no").alias("last"), F.count_if("good").alias("n"), F.max_by(F.struct("good", "more"), "page_no").alias("end"))
        .filter((F.col("n") - F.col("end.good").cast("int") < F.col("last")) | (F.col("end.good") & F.col("end.more")))
        .select("video_id")
    )


def all_rejects(channel: DataFrame, playlist: DataFrame, video: DataFrame, comment: DataFrame) -> DataFrame:
    """Every rejected stored response, each once."""
    parts = [
        malformed_rejects(channel, "channel_pages"),
        malformed_rejects(playlist, "playlist_pages"),
        malformed_rejects(video, "video_pages"),
        comment_rejects(comment),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
