"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quarry.workspace import workspace


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared workspace and return the written rows.

    Cuts the lineage, so neither a lost executor nor a second reader computes
    the rows again.  The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = workspace(spark, "llm", uuid4().hex)
    df.write.parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_blocks(rows: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Rows of ``rows`` (an id and a text) for the driver, numbered through, in blocks of about ``size`` characters."""
    held, chars = [], 0
    for number, (name, text) in enumerate(rows.toLocalIterator()):
        held.append((number, name, text))
        chars += len(text or "") + 1
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held
