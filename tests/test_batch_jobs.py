"""Batch jobs against independent DuckDB SQL over the same tables."""

import os

import pytest

from frames import assert_same_rows, duck
from tidewater.plans import batch, batch_sql, streams

SILVER9 = ["sale_id", "customer_id", "product_id", "event_ts", "quantity", "price", "cdc_op", "_ingested_at", "_source"]
GOLD4 = ["customer_id", "total_orders", "total_revenue", "avg_order_value"]

CASES = [
    (batch.reject_invalid_changes, batch_sql.REJECTED_CHANGES, None),
    (batch.filter_upserts, batch_sql.UPSERT_CHANGES, None),
    (batch.filter_null_keys, batch_sql.NON_NULL_KEY_CHANGES, None),
    (batch.filter_positive, batch_sql.POSITIVE_CHANGES, None),
    (batch.audit_columns, batch_sql.AUDITED_CHANGES, None),
    (batch.changes_latest, batch_sql.LATEST_CHANGES, None),
    (batch.cdc_merge, batch_sql.MERGED_SILVER, SILVER9),
    (batch.cdc_merge_update, batch_sql.MERGE_UPDATES, None),
    (batch.cdc_merge_insert, batch_sql.MERGE_INSERTS, None),
    (batch.cdc_merge_delete, batch_sql.MERGE_DELETES, None),
    (batch.cdc_merge_deltas, batch_sql.MERGE_DELTAS, None),
    (batch.state_as_of, batch_sql.STATE_AS_OF, None),
    (batch.customer_metrics, batch_sql.SNAPSHOT_CUSTOMER_METRICS, GOLD4),
    (batch.metrics_incremental, batch_sql.MERGED_CUSTOMER_METRICS, None),
    (batch.daily_metrics, batch_sql.MERGED_DAILY_METRICS, None),
    (batch.grouped_sums, batch_sql.GROUPED_SUMS, None),
    (batch.batch_change_summary, batch_sql.BATCH_CHANGE_SUMMARY, None),
    (batch.duplicate_keys, batch_sql.DUPLICATE_KEYS, None),
    (batch.stale_changes, batch_sql.STALE_CHANGES, None),
    (batch.deleted_sales, batch_sql.DELETED_SALES, None),
    (batch.redelivered_changes, batch_sql.REDELIVERED_CHANGES, None),
    (batch.overwritten_files, batch_sql.OVERWRITTEN_FILES, None),
    (batch.reassigned_sales, batch_sql.REASSIGNED_SALES, None),
    (batch.row_counts, batch_sql.ROW_COUNTS, None),
    (batch.bronze_quality_suite, batch_sql.BRONZE_QUALITY_REPORT, None),
    (batch.quality_report, batch_sql.SNAPSHOT_QUALITY_REPORT, None),
    (batch.sale_history, batch_sql.SALE_HISTORY, None),
    (batch.daily_sales_restated, batch_sql.RESTATED_DAILY_SALES, None),
    (batch.silver_clean_load, batch_sql.CLEAN_SILVER, SILVER9),
    (batch.silver_repair, batch_sql.SILVER_REPAIRS, None),
    (batch.customer_cohorts, batch_sql.CUSTOMER_COHORTS, None),
    (batch.orphan_changes, batch_sql.ORPHAN_CHANGES, None),
    (batch.ingest_lag, batch_sql.INGEST_LAG, None),
    (batch.approx_orders, batch_sql.APPROX_ORDERS_EXACT, ["customer_id", "total_orders"]),
    (streams.table_scan, "SELECT * FROM sale_snapshot", None),
    (streams.compact_cluster, "SELECT * FROM sale_snapshot", None),
]


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("tables_dir", _dirs())
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql, columns):
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql, columns)


def test_gold_reconcile_lists_exactly_the_disagreeing_customers(spark, small_dir):
    diff = batch.gold_reconcile(spark, small_dir).collect()
    actual = {r["customer_id"]: r for r in batch.keyed_upsert(spark, small_dir).collect()}
    expected = {r["customer_id"]: r for r in batch.metrics_incremental(spark, small_dir).collect()}
    differing = {c for c in set(actual) | set(expected)
                 if c not in actual or c not in expected
                 or (actual[c]["total_orders"], actual[c]["total_revenue"]) != (expected[c]["total_orders"], expected[c]["total_revenue"])
                 or actual[c]["avg_order_value"] != expected[c]["avg_order_value"]}
    assert {r["customer_id"] for r in diff} == differing
    assert len(diff) > 0


def test_approx_orders_within_tolerance(spark, small_dir):
    rows = batch.approx_orders(spark, small_dir).collect()
    assert all(r["within_tolerance"] for r in rows)


def test_reject_and_accept_partition_the_log(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/change_log.parquet")
    rejected = batch.reject_invalid_changes(spark, small_dir)
    from tidewater.operators.changes import reject_invalid

    accepted, _ = reject_invalid(log)
    assert accepted.count() + rejected.count() == log.count()


@pytest.mark.parametrize("bucket_seconds", [1, 60, 86400 * 365])
def test_stale_changes_do_not_depend_on_buckets(spark, small_dir, bucket_seconds):
    from tidewater.operators.inspections import stale_changes

    log = spark.read.parquet(f"{small_dir}/change_log.parquet")
    assert_same_rows(stale_changes(log, bucket_seconds), duck(small_dir), batch_sql.STALE_CHANGES)
