"""Headed CSV export files read with their line numbers, columns matched by header name.

Store systems export one CSV file per store and month: a header line, then
one record per order line.  Spark's CSV reader streams each file record by record, so no
file is held in memory as a whole, and a file is never split, so its records follow each
other in one task and their places there number them.  Every wanted column is taken from
where its header text stands in that file; a column whose header is missing is NULL there.
Fields may hold commas, quotes and line breaks; a header stands on one line.

Files are laid out as ``<folder>/source_file=<file name>/<part file>``, so the
file name comes back from the folder name for batch and streaming reads alike.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import CSV_READ_OPTIONS

#: Records may be shorter or longer than the header; missing values are NULL.
READ_OPTIONS = CSV_READ_OPTIONS | {"mode": "PERMISSIVE"}


def _titles(spark: SparkSession, folder: str, names: list[str] | None) -> dict[str, list[str]]:
    """The files under ``folder`` by their header line, which is their first line that isn't empty."""
    lines = spark.read.schema("value string, source_file string").text(folder)
    if names is not None:
        lines = lines.filter(F.col("source_file").isin(names))
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    first = lines.select("source_file", "value", place.alias("place")).filter("value <> ''").groupBy("source_file").agg(F.min_by("value", "place").alias("line"))
    return {r["line"]: r["files"] for r in first.groupBy("line").agg(F.collect_list("source_file").alias("files")).collect()}


def _numbered(spark: SparkSession, folder: str, files: list[str], titles: list[str], header: dict[str, str]) -> DataFrame:
    """The records of files with the same header, numbered from 1 in each file."""
    titles = [title.strip() for title in titles]
    schema = ", ".join(f"c{k} string" for k in range(len(titles))) + ", source_file string"
    records = spark.read.schema(schema).options(**READ_OPTIONS).csv(folder).filter(F.col("source_file").isin(files))
    values = {title: F.col(f"c{k}") for k, title in reversed(list(enumerate(titles)))}
    # In files that mix line ends, a carriage return before a line feed is no part of the last field.
    values[titles[-1]] = F.regexp_replace(values[titles[-1]], r"\r\z", "")
    columns = [values.get(title, F.lit(None).cast("string")).alias(c) for c, title in header.items()]
    placed = records.select("source_file", *columns, F.monotonically_increasing_id().alias("_place"))
    firsts = placed.groupBy(F.col("source_file").alias("_file")).agg(F.min("_place").alias("_first"))
    number = (F.col("_place") - F.col("_first") + 1).alias("line_no")
    return placed.join(firsts, F.col("source_file") == F.col("_file")).select("source_file", number, *header)


def read_export_files(spark: SparkSession, folder: str, header: dict[str, str], names: list[str] | None = None) -> DataFrame:
    """``(source_file, line_no, *header columns)``: every line of the export files under ``folder``, or of those in ``names``.

    ``header`` maps each output column to its header text.  An unquoted empty
    field is NULL, a quoted one is empty text.  A record of commas alone is a
    line of NULLs; a line with nothing on it is skipped and not numbered, wherever it stands.
    """
    parts = [
        _numbered(spark, folder, files, next(csv.reader([line])), header)
        for line, files in sorted(_titles(spark, folder, names).items())
    ]
    empty = spark.createDataFrame([], ", ".join(["source_file string", "line_no long", *(f"`{c}` string" for c in header)]))
    return reduce(DataFrame.unionByName, parts, empty)


def stream_export_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the names (``source_file``) of export files arriving under ``folder``; their content isn't read."""
    names = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary, source_file string")
    return names.option("maxFilesPerTrigger", files_per_batch).load(folder).select("source_file")
