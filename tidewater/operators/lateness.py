"""Telling changes that come too late from those still awaited.

A change's lateness is measured against the newest source time that any earlier
ingest batch brought, so it doesn't depend on how a stream cuts its
micro-batches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REACH = T.StructType([T.StructField(c, T.TimestampType()) for c in ("_ingested_at", "newest", "newest_before")])


def ingest_reach(changes: DataFrame, reached: DataFrame, floor: Column) -> DataFrame:
    """One row for each ingest batch: its `newest` source time and that of all
    batches before it, `newest_before`, which is ``floor`` at least.

    ``reached`` holds the last ingest batch seen so far, or no row. Batches are
    put in order within each day, and the days after that."""
    seen = changes.select("_ingested_at", F.col("_source_modified").alias("newest")).unionByName(reached.select("_ingested_at", "newest"))
    batches = seen.filter(F.col("_ingested_at").isNotNull()).groupBy("_ingested_at").agg(F.max("newest").alias("newest")).withColumn("_day", F.to_date("_ingested_at"))
    before = Window.unboundedPreceding, -1
    same_day = Window.partitionBy("_day").orderBy("_ingested_at").rowsBetween(*before)
    earlier_days = Window.orderBy("_day").rowsBetween(*before)
    days = batches.groupBy("_day").agg(F.max("newest").alias("_newest")).select("_day", F.max("_newest").over(earlier_days).alias("_earlier"))
    newest_before = F.greatest(F.max("newest").over(same_day), F.col("_earlier"), floor)
    return batches.join(days, "_day").select("_ingested_at", "newest", newest_before.alias("newest_before"))


def mark_late(changes: DataFrame, reach: DataFrame, limit: timedelta) -> DataFrame:
    """The changes with `_late`: whether the source time is more than ``limit``
    before the newest one of all earlier ingest batches. Rows without a source
    or ingest time are not late.

    The newest time before any batch of an hour bounds that of all its batches.
    The few changes that are late by this bound are looked up by their batch; the
    others are on time and aren't shuffled."""
    late_after = lambda newest: F.coalesce(F.col("_source_modified") < F.col(newest) - F.lit(limit), F.lit(False))
    hour = F.date_trunc("hour", "_ingested_at").alias("_hour")
    hours = reach.groupBy(hour).agg(F.max("newest_before").alias("_bound"))
    bounded = changes.select("*", hour).join(F.broadcast(hours), "_hour", "left").withColumn("_maybe", late_after("_bound"))
    on_time = bounded.filter("NOT _maybe").select(*changes.columns, F.lit(False).alias("_late"))
    looked_up = bounded.filter("_maybe").join(reach.drop("newest"), "_ingested_at", "left")
    return on_time.unionByName(looked_up.select(*changes.columns, late_after("newest_before").alias("_late")))
