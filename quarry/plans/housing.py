"""Property sales cleaning: dates, address fill, address splits, Yes/No recode, duplicates.

The steps run in this order, because the address fill changes the business
key used to find duplicate sales:

1. ``sale_date_converted`` = calendar date of ``sale_date``;
2. a missing ``property_address`` takes the address of the sibling sale of
   the same parcel with the lowest ``unique_id`` that has one;
3. the filled address splits at its first comma into street and city, the
   owner address splits into street, city and state counted from the right;
4. ``sold_as_vacant`` ``Y``/``N`` become ``Yes``/``No``;
5. sales equal in parcel, filled address, date, price and legal reference
   (NULLs equal) keep only the lowest ``unique_id``;
6. the raw address, district and timestamp columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import after_first, before_first, part_from_right
from quarry.operators.cleaning import fill_from_siblings, keep_lowest_per_key, recode
from quarry.operators.components import connected_components
from quarry.operators.ranking import number_within_groups
from quarry.operators.similar import similar_pairs
from quarry.sources import read_table
from quarry.sources.files import write_table
from quarry.workspace import cut_lineage, input_tag, workspace

VACANCY_CODES = {"Y": "Yes", "N": "No"}
SALE_KEY = ["parcel_id", "property_address", "sale_date", "sale_price", "legal_reference"]
DROPPED = ["owner_address", "property_address", "tax_district", "sale_date"]


def filled_addresses(housing: DataFrame) -> DataFrame:
    """Sales with missing property addresses filled from their parcel; adds ``_filled``."""
    filled, _ = fill_from_siblings(housing, "parcel_id", "unique_id", "property_address")
    return filled


def split_addresses(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "property_street": before_first("property_address", ","),
        "property_city": after_first("property_address", ","),
        "owner_street": part_from_right("owner_address", 3, ","),
        "owner_city": part_from_right("owner_address", 2, ","),
        "owner_state": part_from_right("owner_address", 1, ","),
    })


def clean_property_sales(housing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned sales table and a one-row report of rows filled and duplicates removed.

    The filled sales are stored once; the duplicate search and the report read them from there.
    """
    dated = housing.withColumn("sale_date_converted", F.to_date("sale_date"))
    filled = cut_lineage(filled_addresses(dated))
    shaped = split_addresses(filled).withColumn("sold_as_vacant", recode("sold_as_vacant", VACANCY_CODES))
    kept = keep_lowest_per_key(shaped, SALE_KEY, "unique_id")
    columns = [c for c in housing.columns if c not in DROPPED] + [
        "sale_date_converted", "property_street", "property_city", "owner_street", "owner_city", "owner_state",
    ]
    cleaned = kept.select(*columns)
    report = filled.agg(
        F.count_if(F.col("_filled")).alias("rows_filled"),
        F.count(F.lit(1)).alias("rows_in"),
    ).select(
        "rows_filled",
        (F.col("rows_in") - kept.agg(F.count(F.lit(1))).scalar()).alias("duplicates_removed"),
    )
    return cleaned, report


def sibling_candidates(housing: DataFrame) -> DataFrame:
    """Every (sale without address, other sale of its parcel) pair and the address it could take.

    Only sales lacking an address are joined, so the join output is the
    candidate list itself.
    """
    a = housing.filter(F.col("property_address").isNull() & F.col("parcel_id").isNotNull()).select(
        F.col("unique_id").alias("a_unique_id"), F.col("parcel_id")
    )
    b = housing.select(
        F.col("parcel_id").alias("_b_parcel"),
        F.col("unique_id").alias("b_unique_id"),
        F.col("property_address").alias("b_property_address"),
    )
    pairs = a.join(b, (a["parcel_id"] == b["_b_parcel"]) & (a["a_unique_id"] != b["b_unique_id"]), "inner")
    return pairs.select(
        "a_unique_id", "parcel_id", "b_unique_id", "b_property_address",
        F.col("b_property_address").alias("property_address_fix"),
    )


def list_duplicates(housing: DataFrame) -> DataFrame:
    """Sales repeating an earlier one on the business key (after the fill), with their position."""
    filled = filled_addresses(housing).select(
        "unique_id", "parcel_id", "property_address", "sale_date", "sale_price", "legal_reference"
    )
    numbered = number_within_groups(filled, SALE_KEY, "unique_id", "row_num")
    return numbered.filter(F.col("row_num") > 1)


def vacancy_counts(housing: DataFrame) -> DataFrame:
    """Sales per sold-as-vacant value, as stored and after the Yes/No recode."""
    raw = housing.groupBy("sold_as_vacant").agg(F.count(F.lit(1)).alias("row_count"))
    recoded = (
        housing.select(recode("sold_as_vacant", VACANCY_CODES).alias("sold_as_vacant"))
        .groupBy("sold_as_vacant")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return raw.select(F.lit("raw").alias("stage"), "sold_as_vacant", "row_count").unionByName(
        recoded.select(F.lit("recoded").alias("stage"), "sold_as_vacant", "row_count")
    )


def resale_gains(cleaned: DataFrame) -> DataFrame:
    """Each sale of a parcel sold before, with the days and the price change since the sale before it."""
    earlier = Window.partitionBy("parcel_id").orderBy("sale_date_converted", "unique_id")
    before = F.lag(F.struct("unique_id", "sale_date_converted", "sale_price")).over(earlier)
    change = F.col("sale_price") - F.col("_before.sale_price")
    return cleaned.withColumn("_before", before).filter(F.col("_before").isNotNull()).select(
        "unique_id",
        "parcel_id",
        F.col("_before.unique_id").alias("previous_unique_id"),
        "sale_date_converted",
        F.date_diff("sale_date_converted", "_before.sale_date_converted").alias("days_held"),
        "sale_price",
        F.col("_before.sale_price").alias("previous_price"),
        change.alias("price_change"),
        (change / F.nullif(F.col("_before.sale_price"), F.lit(0.0)) * 100).alias("change_percent"),
    )


def repeated_sale_entries(entries: DataFrame, max_edits: int = 2, max_days: int = 31) -> DataFrame:
    """Each entry with the sale it belongs to: the lowest ``entry_id`` among the entries of the same sale, and their number.

    Entries are linked if address and buyer are within ``max_edits`` edits each and the sale dates within ``max_days``
    days; case and the amount of white space don't count.  Entries linked through others are one sale.  An entry
    without address or buyer is a sale of its own.  Entries that agree in all three are compared once.
    """
    plain = lambda c: F.nullif(F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")), F.lit(""))
    typed = entries.select("entry_id", plain("property_address").alias("address"), plain("buyer_name").alias("buyer"), F.to_date("sale_date").alias("day"))
    same = ["address", "buyer", "day"]
    typed = cut_lineage(typed.withColumn("id", F.min("entry_id").over(Window.partitionBy(*same))))
    known = typed.filter("entry_id = id AND address IS NOT NULL AND buyer IS NOT NULL").select("id", "address", "buyer", F.unix_date("day").alias("day"))
    components = connected_components(similar_pairs(known, ["address", "buyer"], max_edits, near=("day", max_days)))
    own = F.when(F.col("address").isNull() | F.col("buyer").isNull(), F.col("entry_id")).otherwise(F.coalesce("component_id", "id"))
    sales = typed.join(components, "id", "left").select("entry_id", own.alias("sale_id"))
    counts = sales.groupBy("sale_id").agg(F.count(F.lit(1)).alias("entry_count"))
    return sales.join(counts, "sale_id").select("entry_id", "sale_id", "entry_count")


# --------------------------------------------------------------------------- jobs


def _housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing")


def run_clean_property_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the sales table, write it with a fill/duplicate report, return the written table."""
    out = out_dir or workspace(spark, "housing", input_tag(data_dir))
    cleaned, report = clean_property_sales(_housing(spark, data_dir))
    result = write_table(cleaned, f"{out}/clean_property_sales")
    write_table(report, f"{out}/clean_property_sales_report")
    return result


def run_sibling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sibling_candidates(_housing(spark, data_dir))


def run_list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_duplicates(_housing(spark, data_dir))


def run_vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancy_counts(_housing(spark, data_dir))


def run_resale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return resale_gains(clean_property_sales(_housing(spark, data_dir))[0])


def run_repeated_sale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_sale_entries(read_table(spark, data_dir, "sale_entries"))
