"""Incremental cleaning of monthly store export files as they arrive.

The incoming folder holds one headed CSV export per store and month
(``source_file=<name>/``).  Two streams follow each other.  The first picks up
new files, a few per micro-batch, and stores their lines as they are.  The second reads
these lines and keeps, in Spark's state store, where each distinct line was first seen by
file and line number; whenever that changes, the line is cleaned exactly as the batch job cleans the whole
table and appended to the cleaned table's batch log.

Files may arrive in any order, so a line can be appended again with an earlier
place; the reader takes the first.  No batch reads what earlier ones have written.  Both streams keep their progress in checkpoint
folders, and lines that are stored twice when a batch is replayed change nothing, so a
restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import drop_blank_rows
from quarry.plans.sales import HEADER, LINE_ORDER, VALUE_COLUMNS, typed_sales
from quarry.sources.exports import read_export_files, stream_export_files
from quarry.sources.tables import PURCHASE_ROWS
from quarry.streaming.logs import append_batch, read_log, run_available

RAW_LINE = "raw_line"


def _with_raw_line(lines: DataFrame) -> DataFrame:
    """Typed sales rows plus the raw six values as one struct, the key for repeats across files."""
    return typed_sales(lines.withColumn(RAW_LINE, F.struct(*VALUE_COLUMNS)), keep=[RAW_LINE])


def first_places(lines: DataFrame) -> DataFrame:
    """Every distinct line that is neither blank nor a header, with the first file and line number it was seen at."""
    kept = drop_blank_rows(lines, VALUE_COLUMNS).filter(~F.col("order_date").eqNullSafe(F.lit(HEADER["order_date"])))
    return kept.groupBy(*VALUE_COLUMNS).agg(F.min(F.struct(*LINE_ORDER)).alias("first")).select("first.*", *VALUE_COLUMNS)


def ingested_schema(spark: SparkSession):
    empty = spark.createDataFrame([], PURCHASE_ROWS)
    return _with_raw_line(empty).schema


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned table: every raw line once, at its first place."""
    log = read_log(spark, table, ingested_schema(spark))
    firsts = log.groupBy(RAW_LINE).agg(F.min_by(F.struct(*[c for c in log.columns if c != RAW_LINE]), F.struct(*LINE_ORDER)).alias("_first"))
    return firsts.select("_first.*")


def ingest_store_files(
    spark: SparkSession, incoming: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every file now present in ``incoming`` (resuming from ``checkpoint``); return the cleaned table.

    The files' lines are stored in ``<table>_lines``.
    """
    lines = f"{table.rstrip('/')}_lines"

    def store(batch: DataFrame, batch_id: int) -> None:
        names = [r["source_file"] for r in batch.distinct().collect()]  # files_per_batch of them at most
        append_batch(read_export_files(spark, incoming, HEADER, names).select(*PURCHASE_ROWS.fieldNames()), lines, batch_id)

    def clean(batch: DataFrame, batch_id: int) -> None:
        append_batch(_with_raw_line(batch), table, batch_id)

    names = stream_export_files(spark, incoming, files_per_batch)
    run_available(names.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint}/files"))
    stored = spark.readStream.schema(PURCHASE_ROWS).parquet(lines)
    changed = first_places(stored).writeStream.outputMode("update").foreachBatch(clean)
    run_available(changed.option("checkpointLocation", f"{checkpoint}/lines"))
    return read_ingested(spark, table)
