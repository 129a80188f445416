"""Keeping the latest-per-video table current while stored video responses arrive.

Stored responses arrive as files of response pages, in any order: a fetch
made earlier may arrive after a later one.  Spark's state store holds the latest row of
every video, by fetch time and view count, and each malformed page once.  A micro-batch
appends the videos it touches, as the state then has them, to the video log, and its malformed pages to
the rejects log; it reads nothing that earlier batches have written.  Readers take
the latest row per video over the log, so an earlier fetch arriving late can
never overwrite a later one.  Batch logs and the stream checkpoint make every
response count once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import responses as R
from quarry.sources.tables import RESPONSE_PAGES
from quarry.streaming.logs import append_batch, read_log, run_available


def _schema(spark: SparkSession):
    return R.flatten_videos(spark.createDataFrame([], RESPONSE_PAGES)).schema


def _rejects_schema(spark: SparkSession):
    return R.malformed_rejects(spark.createDataFrame([], RESPONSE_PAGES), "video_pages").schema


def latest_or_rejected(pages: DataFrame) -> DataFrame:
    """``video``, the latest row of each video, or ``reject``, a malformed page: one of the two is NULL."""
    parsed = R.parsed(pages)
    videos, rejects = R.flatten_videos(parsed), R.malformed_rejects(parsed, "video_pages")
    none = lambda df: F.lit(None).cast(df.select(F.struct("*")).schema[0].dataType)
    both = videos.filter(F.col("video_id").isNotNull()).select("video_id", F.struct("*").alias("video"), none(rejects).alias("reject"))
    both = both.unionByName(rejects.select(F.lit(None).cast("string").alias("video_id"), none(videos).alias("video"), F.struct("*").alias("reject")))
    latest = F.max_by("video", F.struct("video.fetched_at", "video.view_count"))
    return both.groupBy("video_id", "reject").agg(latest.alias("video"))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return R.latest_videos(read_log(spark, table, _schema(spark)))


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return read_log(spark, rejects, _rejects_schema(spark)).distinct()


def stream_latest_videos(
    spark: SparkSession, incoming: str, table: str, rejects: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every response file now in ``incoming`` (resuming from ``checkpoint``); return the latest videos."""
    stream = spark.readStream.schema(RESPONSE_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(incoming)

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        append_batch(changed.filter("reject IS NOT NULL").select("reject.*"), rejects, batch_id)
        append_batch(changed.filter("reject IS NULL").select("video.*"), table, batch_id)
        changed.unpersist()

    writer = latest_or_rejected(stream).writeStream.outputMode("update").foreachBatch(process)
    run_available(writer.option("checkpointLocation", checkpoint))
    return read_latest(spark, table)
