"""Writing tables and headed text files, and reading them back.

CSV options are chosen so that a round trip is exact: quotes are escaped by
doubling, leading and trailing spaces are kept, embedded newlines are read
back with ``multiLine``, and NULL is written as an empty unquoted field
while an empty string is written as ``""`` (and each reads back as itself).  Arrays do not fit a CSV cell and
are written as JSON text, then parsed back with their declared type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from quarry.workspace import cut_lineage

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field (how NULL is written) is handed to Spark as
# the NUL character, which Spark then turns into NULL, while a quoted empty
# field stays an empty string.  Text consisting of a single NUL character is
# the one value that does not survive a round trip.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # first load: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


#: Where a row of an updated table lies: its bucket, and the update that wrote the bucket.
BUCKET, UPDATE = "_bucket", "_update"


def _updates(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, int]:
    """Rows of the newest complete state of every bucket, with its ``BUCKET``, and the number of the last update."""
    done = read_or_empty(spark, f"{path}/updates", StructType([StructField(UPDATE, IntegerType()), StructField(BUCKET, StringType())]))
    last = done.agg(F.max(UPDATE)).first()[0] or 0
    if not last:
        return spark.createDataFrame([], StructType([*schema.fields, StructField(BUCKET, StringType())])), 0
    rows = read_or_empty(spark, f"{path}/rows", StructType([*schema.fields, StructField(BUCKET, StringType()), StructField(UPDATE, IntegerType())]))
    newest = done.groupBy(BUCKET).agg(F.max(UPDATE).alias(UPDATE))
    return rows.join(newest, [BUCKET, UPDATE], "left_semi").drop(UPDATE), last


def read_updated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that :func:`update_table` keeps at ``path``; empty before the first update."""
    return _updates(spark, path, schema)[0].drop(BUCKET)


def update_table(fetched: DataFrame, path: str, bucket: Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``fetched`` into the table at ``path`` and return the table as stored.

    Rows are kept in buckets: ``bucket`` is text that is the same for rows that ``merge(stored, fetched)`` may bring together.
    Only buckets that ``fetched`` changes are written, each beside its earlier state, and count once the whole update is
    noted.  So merging the same rows again writes nothing, and a job that stops midway leaves the table as it was.
    Bucket names must not be NULL.
    """
    spark, columns = fetched.sparkSession, fetched.columns
    stored, last = _updates(spark, path, fetched.schema)
    fetched = cut_lineage(fetched.withColumn(BUCKET, bucket))
    touched = stored.join(fetched.select(BUCKET).distinct(), BUCKET, "left_semi")
    merged = cut_lineage(merge(touched.select(*columns), fetched.select(*columns)).withColumn(BUCKET, bucket))
    state = lambda rows: rows.groupBy(BUCKET).agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).alias("state"))
    changed = cut_lineage(state(merged).join(state(touched), [BUCKET, "state"], "left_anti").select(BUCKET))
    if not changed.isEmpty():
        new = F.lit(last + 1).alias(UPDATE)
        rows = merged.join(changed, BUCKET, "left_semi").select(*columns, BUCKET, new)
        # An earlier attempt that stopped before it was noted may have left rows under this number.
        rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(UPDATE, BUCKET).parquet(f"{path}/rows")
        changed.select(new, BUCKET).coalesce(1).write.mode("append").parquet(f"{path}/updates")
    return read_updated(spark, path, fetched.drop(BUCKET).schema)


def _nested(dtype) -> bool:
    return isinstance(dtype, (ArrayType, MapType, StructType))


def to_text_columns(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text; other columns unchanged."""
    return df.select(*[
        F.to_json(F.col(f"`{f.name}`")).alias(f.name) if _nested(f.dataType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def from_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Inverse of :func:`to_text_columns` for a declared ``schema``."""
    return df.select(*[
        F.from_json(F.col(f"`{f.name}`"), f.dataType).alias(f.name) if _nested(f.dataType) else F.col(f"`{f.name}`")
        for f in schema.fields
    ])


def text_schema(schema: StructType) -> StructType:
    """``schema`` with nested fields replaced by strings (their CSV form)."""
    return StructType([
        StructField(f.name, StringType(), True) if _nested(f.dataType) else f for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed, comma-separated text without an index, replacing ``path``."""
    to_text_columns(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` back with the declared ``schema``."""
    raw = spark.read.schema(text_schema(schema)).options(**CSV_READ_OPTIONS).csv(path)
    return from_text_columns(raw, schema)
