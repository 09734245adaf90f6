"""Diagnostic reports over the change log, the landing files and the
current-state table: what a merge would reject, reorder, delete, move or
fail to see."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import is_upsert, is_valid_change
from tidewater.operators.changes import latest_changes, valid_changes
from tidewater.operators.envelope import first_versions, flatten, parse_envelopes
from tidewater.operators.merge import cdc_merge, keyed_upsert, merge_parts
from tidewater.operators.metrics import customer_metrics


def batch_change_summary(log: DataFrame) -> DataFrame:
    """Per ingest micro-batch (one `_ingested_at` value): all rows, valid
    creates, updates and deletes, invalid rows, and distinct valid keys."""
    valid = is_valid_change()
    op = F.col("cdc_op")
    return log.groupBy(F.col("_ingested_at").alias("batch_ingested_at")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(valid & (op == "c")).alias("create_count"),
        F.count_if(valid & (op == "u")).alias("update_count"),
        F.count_if(valid & (op == "d")).alias("delete_count"),
        F.count_if(~valid).alias("invalid_count"),
        F.count_distinct(F.when(valid, F.col("sale_id"))).alias("key_count"),
    )


def duplicate_keys(table: DataFrame, key: str = "sale_id") -> DataFrame:
    """Non-null keys held by more than one row, with their distinct ops
    sorted and comma-joined."""
    return (
        table.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.array_join(F.sort_array(F.collect_set("cdc_op")), ",").alias("ops"))
        .filter(F.col("row_count") > 1)
    )


def stale_changes(log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Valid changes ingested after a change of the same sale that is later
    in source order: rows an unordered merge would let overwrite newer
    state.

    Copies of one file are collapsed first. A key's files are then split
    into time buckets of their source modification time, so a key with very
    many changes is ordered in many tasks: the smallest later ingest time is
    the least of the later files in the same bucket and the minimum of every
    later bucket."""
    valid = valid_changes(log)
    keys = ["sale_id", "_source_modified", "_source_file"]
    per_file = valid.groupBy(*keys).agg(F.min("_ingested_at").alias("_first_ingest")).withColumn(
        "_bucket", F.floor(F.unix_micros("_source_modified") / F.lit(bucket_seconds * 1_000_000))
    )
    # Latest first, so that each minimum is carried on from row to row.
    in_bucket = Window.partitionBy("sale_id", "_bucket").orderBy(F.desc("_source_modified"), F.desc("_source_file")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_buckets = Window.partitionBy("sale_id").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    bucket_min = (
        per_file.groupBy("sale_id", "_bucket")
        .agg(F.min("_first_ingest").alias("_bucket_min"))
        .withColumn("_later_buckets_min", F.min("_bucket_min").over(later_buckets))
        .drop("_bucket_min")
    )
    bounds = (
        per_file.withColumn("_later_in_bucket", F.min("_first_ingest").over(in_bucket))
        .join(bucket_min, ["sale_id", "_bucket"], "inner")
        .select(*keys, F.least("_later_in_bucket", "_later_buckets_min").alias("_later_min_ingest"))
    )
    return (
        valid.join(bounds, keys, "inner")
        .filter(F.col("_later_min_ingest") < F.col("_ingested_at"))
        .select(*log.columns)
    )


def deleted_sales(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Tombstones: keys whose latest valid change is a delete, the delete's
    source time, and whether the key was in the snapshot."""
    deletes = latest_changes(log).filter(F.col("cdc_op") == "d")
    known = snapshot.filter(F.col("sale_id").isNotNull()).select("sale_id").distinct().withColumn("_known", F.lit(True))
    return deletes.join(known, "sale_id", "left").select(
        "sale_id",
        F.col("_source_modified").alias("deleted_at"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_snapshot"),
    )


def redelivered_changes(log: DataFrame) -> DataFrame:
    """Landing files ingested more than once: copies, distinct batches, and
    first and last ingest times."""
    return (
        log.groupBy("_source_file")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_ingested_at").alias("batches"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") > 1)
    )


def overwritten_files(files: DataFrame) -> DataFrame:
    """Landing paths written under more than one modification time, whose
    later versions an incremental ingest never reads."""
    return (
        files.groupBy("path")
        .agg(
            F.count_distinct("modified").alias("versions"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
            F.coalesce(F.min("content") != F.max("content"), F.lit(False)).alias("content_changed"),
        )
        .filter(F.col("versions") > 1)
    )


def reassigned_sales(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Sales whose customer changes through the merge: one row per key and
    distinct old customer that differs, null-safely, from the new one."""
    new = latest_changes(log).filter(is_upsert("cdc_op")).select("sale_id", F.col("customer_id").alias("new_customer_id"))
    old = (
        snapshot.filter(F.col("sale_id").isNotNull())
        .select("sale_id", F.col("customer_id").alias("old_customer_id"))
        .distinct()
    )
    return (
        old.join(new, "sale_id", "inner")
        .filter(~F.col("old_customer_id").eqNullSafe(F.col("new_customer_id")))
        .select("sale_id", "old_customer_id", "new_customer_id")
    )


def upsert_only_gold(snapshot: DataFrame, log: DataFrame, clock: Column | None = None) -> DataFrame:
    """Gold as an upsert-only pipeline keeps it: metrics of the snapshot,
    with customers touched by the merge's written rows replaced by metrics of
    those rows alone, and nothing ever deleted."""
    parts = merge_parts(snapshot, log)
    written = parts["update"].unionByName(parts["insert"])
    stamp = clock if clock is not None else F.current_timestamp()
    target = customer_metrics(snapshot, stamp)
    source = customer_metrics(written, stamp)
    return keyed_upsert(target, source, ["customer_id"])


def _cents(c: Column) -> Column:
    return F.round(c, 2)


def gold_reconcile(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Customers whose gold row is missing on one side or differs (to the
    cent; null equals null, NaN equals NaN) from the recomputed metrics."""
    e = expected.select(
        F.col("customer_id").alias("_e_customer"),
        F.col("total_orders").alias("expected_orders"),
        F.col("total_revenue").alias("expected_revenue"),
        F.col("avg_order_value").alias("expected_avg"),
        F.lit(True).alias("_e_present"),
    )
    a = actual.select(
        F.col("customer_id").alias("_a_customer"),
        F.col("total_orders").alias("actual_orders"),
        F.col("total_revenue").alias("actual_revenue"),
        F.col("avg_order_value").alias("actual_avg"),
        F.lit(True).alias("_a_present"),
    )
    joined = e.join(a, e["_e_customer"].eqNullSafe(a["_a_customer"]), "full_outer")
    same = (
        F.col("_e_present").isNotNull()
        & F.col("_a_present").isNotNull()
        & F.col("expected_orders").eqNullSafe(F.col("actual_orders"))
        & _cents(F.col("expected_revenue")).eqNullSafe(_cents(F.col("actual_revenue")))
        & _cents(F.col("expected_avg")).eqNullSafe(_cents(F.col("actual_avg")))
    )
    return joined.filter(~same).select(
        F.when(F.col("_e_present").isNotNull(), F.col("_e_customer")).otherwise(F.col("_a_customer")).alias("customer_id"),
        "expected_orders",
        "actual_orders",
        "expected_revenue",
        "actual_revenue",
        "expected_avg",
        "actual_avg",
    )


def state_as_of(snapshot: DataFrame, log: DataFrame, as_of: Column) -> DataFrame:
    """Current state as it stood at ingest time ``as_of``: only changes
    ingested by then are merged into the snapshot."""
    return cdc_merge(snapshot, log.filter(F.col("_ingested_at") <= as_of))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats and null rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upserts_only(log: DataFrame) -> DataFrame:
    """Creates and updates only, exact case, untrimmed; nothing else is
    tested."""
    return log.filter(is_upsert("cdc_op"))


def split_null_keys(log: DataFrame, key: str = "sale_id") -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rows with a non-null key, and the rows whose key is
    null. Empty or blank keys are kept."""
    return log.filter(F.col(key).isNotNull()), log.filter(F.col(key).isNull())


def positive_measures(log: DataFrame) -> DataFrame:
    """Rows whose quantity and price are both strictly positive; a NaN price
    counts as above every number."""
    return log.filter(F.coalesce((F.col("quantity") > 0) & (F.col("price") > 0), F.lit(False)))


def orphan_changes(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Valid updates and deletes of sales that have no create anywhere in
    the log and no row in the snapshot: changes of keys the merge has never
    seen created, which insert from an update image or delete nothing."""
    valid = valid_changes(log)
    created = valid.filter(F.col("cdc_op") == "c").select("sale_id")
    known = snapshot.filter(F.col("sale_id").isNotNull()).select("sale_id")
    return (
        valid.filter(F.col("cdc_op").isin("u", "d"))
        .join(created, "sale_id", "left_anti")
        .join(known, "sale_id", "left_anti")
    )


def ingest_lag(log: DataFrame) -> DataFrame:
    """Per ingest day: rows, and the average and largest delay in seconds
    between a landing file's modification and its ingest."""
    lag = F.unix_micros(F.col("_ingested_at")) - F.unix_micros(F.col("_source_modified"))
    return log.groupBy(F.to_date("_ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.avg(lag) / 1e6).alias("avg_lag_seconds"),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )


def file_outcomes(files: DataFrame) -> DataFrame:
    """What became of each version of each landing file in silver:

    - ignored: the path was read before, in an earlier version;
    - unparsed: the text is not one JSON object;
    - rejected: it names no sale or no known op;
    - superseded: a later change of the sale, in the file ``decided_by``, decides;
    - deleted or current: this is the sale's last change."""
    read = flatten(parse_envelopes(first_versions(files), flag_unparsed=True)).select(
        F.col("_source_file").alias("path"), F.col("_source_modified").alias("modified"), "sale_id", "cdc_op", "unparsed"
    )
    last = valid_changes(read).groupBy("sale_id").agg(F.max(F.struct("modified", "path")).alias("_last"))
    versions = files.select("path", "modified").distinct()
    traced = versions.join(read.join(last, "sale_id", "left"), ["path", "modified"], "left")
    superseded = F.col("_last.path") != F.col("path")
    outcome = (
        F.when(F.col("unparsed").isNull(), "ignored").when(F.col("unparsed"), "unparsed").when(~is_valid_change(), "rejected")
        .when(superseded, "superseded").when(F.col("cdc_op") == "d", "deleted").otherwise("current")
    )
    decided_by = F.when(F.col("outcome") == "superseded", F.col("_last.path"))
    return traced.withColumn("outcome", outcome).select("path", "modified", "sale_id", "outcome", decided_by.alias("decided_by"))
