"""Putting a silver table right that was kept under another rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_upsert
from tidewater.operators.changes import latest_changes
from tidewater.schemas import BRONZE_COLUMNS, SALE_FIELDS


def repair_changes(silver: DataFrame, log: DataFrame) -> DataFrame:
    """The changes that make silver hold each sale as its last change in the log
    left it: c for a sale that is missing, u for one with other values or
    several rows, d (with the values held) for one that should be gone.

    Each keeps the times and file of the sale's last change. Sales without a
    valid change in the log are left alone. Values are compared exactly; null
    equals null and NaN equals NaN."""
    latest = latest_changes(log)
    values = F.struct(*SALE_FIELDS)
    touched = silver.join(latest.select("sale_id"), "sale_id", "left_semi")
    held = touched.groupBy("sale_id").agg(F.count("*").alias("_rows"), F.max(values).alias("_held"))
    there, wanted = F.col("_rows").isNotNull(), is_upsert()
    same = (F.col("_rows") == 1) & F.col("_held").eqNullSafe(values)
    op = F.when(wanted & ~there, "c").when(wanted & ~same, "u").when(~wanted & there, "d")
    found = latest.join(held, "sale_id", "left").withColumn("_op", op).filter(F.col("_op").isNotNull())
    image = [F.when(F.col("_op") == "d", F.col("_held")[c]).otherwise(F.col(c)).alias(c) for c in SALE_FIELDS]
    others = [c for c in BRONZE_COLUMNS if c not in (*SALE_FIELDS, "cdc_op")]
    return found.select(*image, F.col("_op").alias("cdc_op"), *others).select(*BRONZE_COLUMNS)
