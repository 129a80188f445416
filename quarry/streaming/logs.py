"""Batch logs: exactly-once appends from ``foreachBatch`` and merge-on-read.

A streaming job appends each micro-batch to its own folder,
``<table>/batch=<id>``, replacing that folder if it exists.  When a batch
is replayed after a stop (the query restarts from its checkpoint and gets
the same batch id and the same input), the replay overwrites the partial or
complete output of the first attempt instead of adding to it, so every
input is written once.  Readers merge the log (for example keep the latest
row per key), which makes the result independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch"


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the log entry of ``batch_id``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_log(spark: SparkSession, table: str, schema: StructType, before_batch: int | None = None) -> DataFrame:
    """Rows of the log (without the batch column), optionally only those of batches before ``before_batch``."""
    try:
        log = spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}=*")
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if before_batch is not None:
        log = log.filter(F.col(BATCH_COLUMN) < F.lit(before_batch))
    return log.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_available(stream_writer) -> None:
    """Start a stream writer with the available-now trigger and wait until it has processed all input."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
