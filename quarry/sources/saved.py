"""Saved queries and typed staging tables.

A saved query is a named, rerunnable relation: the DataFrame's logical plan
is registered as a temporary view and later jobs call it by name, which is
what a parameterless stored procedure gives a SQL user.

A staging table is a real catalog table with a declared schema stored in the
shared workspace.  It is dropped if present, recreated, filled by position
with ``INSERT OVERWRITE`` and read back, so later queries can reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def save_query(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` and return the saved relation as later callers see it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def refill_staging_table(df: DataFrame, table: str, schema: StructType, location: str) -> DataFrame:
    """Drop, recreate and fill ``table`` (stored at ``location``) from ``df`` by position.

    Values are converted to the declared column types on insert (for example a
    double population into ``decimal(18,0)``, rounding half away from zero).
    """
    spark = df.sparkSession
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{table}: {len(df.columns)} values for {len(schema.fields)} columns")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
    view = f"_fill_{table.replace('.', '_')}"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
    return spark.table(table)
