"""Declared schemas of the raw tables and readers that apply them.

Raw tables arrive as Parquet files named ``<table>.parquet`` inside one data
folder.  Every reader passes an explicit schema, so a file with a drifted
type fails loudly instead of silently changing the meaning of a query, and
Spark never has to sample files to infer types.  Timestamps are zone-free
(``timestamp_ntz``): they are wall-clock values as recorded by the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, TS = StringType(), DoubleType(), LongType(), IntegerType(), TimestampNTZType()

# Epidemic panel: one row per location and day; counts partly stored as text.
DEATHS = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", TS),
    ("population", D), ("total_cases", D), ("new_cases", D),
    ("total_deaths", S), ("new_deaths", S), ("hosp_patients", D),
    ("reproduction_rate", D),
)

VACCINATIONS = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", TS),
    ("new_tests", S), ("total_tests", S), ("positive_rate", D),
    ("total_vaccinations", S), ("people_vaccinated", S), ("new_vaccinations", S),
)

# Property sales: one row per recorded sale.
HOUSING = _schema(
    ("unique_id", L), ("parcel_id", S), ("land_use", S), ("property_address", S),
    ("sale_date", TS), ("sale_price", D), ("legal_reference", S),
    ("sold_as_vacant", S), ("owner_name", S), ("owner_address", S),
    ("acreage", D), ("tax_district", S), ("land_value", L),
    ("building_value", L), ("total_value", L), ("year_built", I),
    ("bedrooms", I), ("full_bath", I), ("half_bath", I),
)

# Property sales as clerks typed them from paper, some more than once.
SALE_ENTRIES = _schema(
    ("entry_id", L), ("entered_at", TS), ("property_address", S), ("buyer_name", S), ("sale_date", TS), ("sale_price", D),
)

# Film releases.
MOVIES = _schema(
    ("name", S), ("rating", S), ("genre", S), ("year", L), ("released", S),
    ("score", D), ("votes", D), ("director", S), ("writer", S), ("star", S),
    ("country", S), ("budget", D), ("gross", D), ("company", S), ("runtime", D),
)

# Lines of the monthly store export files, all values still text.
PURCHASE_ROWS = _schema(
    ("source_file", S), ("line_no", L), ("order_id", S), ("product", S),
    ("quantity_ordered", S), ("price_each", S), ("order_date", S),
    ("purchase_address", S),
)

# Stored responses of the video service: one row per fetched page.
RESPONSE_PAGES = _schema(
    ("request_key", S), ("page_no", I), ("fetched_at", TS), ("body", S),
)

SCHEMAS: dict[str, StructType] = {
    "deaths": DEATHS,
    "vaccinations": VACCINATIONS,
    "housing": HOUSING,
    "sale_entries": SALE_ENTRIES,
    "movies": MOVIES,
    "purchase_rows": PURCHASE_ROWS,
    "channel_pages": RESPONSE_PAGES,
    "playlist_pages": RESPONSE_PAGES,
    "video_pages": RESPONSE_PAGES,
    "comment_pages": RESPONSE_PAGES,
    "channel_history": RESPONSE_PAGES,
    "comment_thread_pages": RESPONSE_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
