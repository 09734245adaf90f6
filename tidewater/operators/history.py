"""How sales changed over time: every version of a sale with the time it was
valid, and what later changes did to the sales figures of past days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import is_upsert
from tidewater.operators.changes import first_per_key, valid_changes
from tidewater.operators.metrics import finalize_metrics, metric_components, with_sale_date
from tidewater.schemas import SALE_FIELDS


def change_timeline(log: DataFrame) -> DataFrame:
    """Every valid change once, with two times (null if no change follows):

    - ``_next_change``: source time of the sale's next change;
    - ``_superseded_at``: when the first of all later changes was ingested.
      From then on the table showed that change, even if it came early.

    A sale's changes are put in order within each day of their source time, and
    its days after that, so no sale is ever sorted whole in one task."""
    copies = ["sale_id", "_source_modified", "_source_file"]
    once = first_per_key(valid_changes(log), copies, [F.col("_ingested_at")]).withColumn("_day", F.to_date("_source_modified"))
    # Latest first, so that each minimum is carried on from row to row.
    before = Window.unboundedPreceding, -1
    same_day = Window.partitionBy("sale_id", "_day").orderBy(F.desc("_source_modified"), F.desc("_source_file")).rowsBetween(*before)
    later_days = Window.partitionBy("sale_id").orderBy(F.desc("_day")).rowsBetween(*before)
    times = {"_next_change": "_source_modified", "_superseded_at": "_ingested_at"}
    days = once.groupBy("sale_id", "_day").agg(*[F.min(time).alias(time) for time in times.values()])
    days = days.select("sale_id", "_day", *[F.min(time).over(later_days).alias(f"{name}_later") for name, time in times.items()])
    ordered = once.select("*", *[F.min(time).over(same_day).alias(name) for name, time in times.items()]).join(days, ["sale_id", "_day"])
    return ordered.select(*log.columns, *[F.least(name, f"{name}_later").alias(name) for name in times])


def _with_first_change(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Snapshot rows with the source time of their sale's first change and the
    time at which any change of it was first ingested, both null without one."""
    first = valid_changes(log).groupBy("sale_id").agg(F.min("_source_modified").alias("_next_change"), F.min("_ingested_at").alias("_superseded_at"))
    return snapshot.join(first, "sale_id", "left")


def sale_history(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each version of a sale: its values, the op that set them, and
    from when to when it was valid by source time.

    Snapshot rows come before all changes and have no start. A delete ends a
    version and makes none. The rows with ``is_current`` are those that merging
    the log into the snapshot gives."""
    columns = [*SALE_FIELDS, "cdc_op"]
    old = _with_first_change(snapshot, log).select(*columns, F.lit(None).cast("timestamp").alias("valid_from"), F.col("_next_change").alias("valid_to"))
    new = change_timeline(log).filter(is_upsert()).select(*columns, F.col("_source_modified").alias("valid_from"), F.col("_next_change").alias("valid_to"))
    return old.unionByName(new).withColumn("is_current", F.col("valid_to").isNull())


def daily_sales_restated(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Orders and revenue of each sale day as the table showed them when the day
    ended (``first_``), and as it shows them after all changes (``final_``).

    Each version of a sale was on show from its ingest until any later change
    was ingested. So one pass finds what every day's closing figures held, with
    no merge for each day."""
    shown = _with_first_change(snapshot, log).withColumn("_ingested_at", F.lit(None).cast("timestamp"))
    columns = [*SALE_FIELDS, "_ingested_at", "_superseded_at"]
    versions = shown.select(*columns).unionByName(change_timeline(log).filter(is_upsert()).select(*columns))
    closing = F.date_add("sale_date", 1).cast("timestamp")
    came = F.col("_ingested_at").isNull() | (F.col("_ingested_at") <= closing)
    at_close = came & (F.col("_superseded_at").isNull() | (F.col("_superseded_at") > closing))
    tags = F.array_compact(F.array(F.when(at_close, "first"), F.when(F.col("_superseded_at").isNull(), "final")))
    counted = with_sale_date(versions).filter(F.col("sale_date").isNotNull()).withColumn("_when", F.explode(tags))
    metrics = finalize_metrics(metric_components(counted, ["sale_date", "_when"]), ["sale_date", "_when"])
    figures = []
    for tag in ("first", "final"):
        of_tag = F.col("_when") == tag
        figures.append(F.coalesce(F.max(F.when(of_tag, F.col("total_orders"))), F.lit(0)).alias(f"{tag}_orders"))
        figures.append(F.max(F.when(of_tag, F.col("total_revenue"))).alias(f"{tag}_revenue"))
    return metrics.groupBy("sale_date").agg(*figures)
