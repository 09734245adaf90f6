"""Distributed sequential numbering.

A window without partitioning numbers rows in a single task. Instead rows
are split into buckets by equal-width ranges of the ordering value, numbered
within each bucket, and shifted by the row counts of the buckets before
them. The bucket of a row is a plain function of its value, so the two uses
of the input (numbering and counting) always agree, and the counts are one
row per bucket, a broadcast of known size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numeric(df: DataFrame, order_col: str):
    dtype = dict(df.dtypes)[order_col]
    c = F.col(order_col)
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def row_numbers(df: DataFrame, order_col: str, name: str = "row_no", buckets: int | None = None,
                start: int = 0) -> DataFrame:
    """Adds ``name``: ``start``, ``start + 1``, ... in increasing
    ``order_col`` (a number, date or timestamp; nulls first; ties in any
    order), computed across many tasks."""
    n = buckets or max(1, df.sparkSession.sparkContext.defaultParallelism)
    value = _numeric(df, order_col)
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None:
        bucket = F.lit(0)
    else:
        width = (hi - lo) / n if hi > lo else 1.0
        bucket = F.when(value.isNull(), F.lit(-1)).otherwise(F.least(F.floor((value - F.lit(lo)) / F.lit(width)), F.lit(n - 1)))
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    numbered = local.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") - 1 + F.lit(start)).cast("long")).drop(
        "_bucket", "_local", "_offset"
    )
