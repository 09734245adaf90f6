"""Batch jobs over the landing files, the bronze change log and the silver
snapshot."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes as ch
from tidewater.operators import cohorts
from tidewater.operators import envelope as env
from tidewater.operators import history as hs
from tidewater.operators import inspections as ins
from tidewater.operators import merge as mg
from tidewater.operators import metrics as mt
from tidewater.operators import quality as qa
from tidewater.plans import flows
from tidewater.plans.tables import load
from tidewater.schemas import BRONZE_COLUMNS, SALE_FIELDS
from tidewater.session import work_folder
from tidewater.streaming.silver import read_silver, silver_table

# Fixed clock for reproducible audit stamps, and the past ingest time the
# as-of state is rebuilt for.
AUDIT_CLOCK = datetime(2026, 6, 10, tzinfo=timezone.utc)
AS_OF = datetime(2026, 4, 15, tzinfo=timezone.utc)

IMAGE = SALE_FIELDS + ["cdc_op"]


def _log(spark, d):
    return load(spark, d, "change_log")


def _snapshot(spark, d):
    return load(spark, d, "sale_snapshot")


def _files(spark, d):
    return load(spark, d, "cdc_files")


def merged_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after merging the whole change log into the snapshot."""
    return mg.cdc_merge(_snapshot(spark, tables_dir), _log(spark, tables_dir))


# Filters and quarantines


def reject_invalid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows that can never be applied (null key or unknown op), with
    the reason, as written to their quarantine table."""
    return flows.set_aside(ch.reject_invalid(_log(spark, tables_dir))[1], f"{work_folder(spark, 'rejected')}/changes")


def filter_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.upserts_only(_log(spark, tables_dir))


def filter_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.split_null_keys(_log(spark, tables_dir))[0]


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.positive_measures(_log(spark, tables_dir))


def audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows stamped with a fixed processing time and the source tag."""
    return env.audit_columns(_log(spark, tables_dir), F.lit(AUDIT_CLOCK).cast("timestamp"))


# Merge and its parts


def changes_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.latest_changes(_log(spark, tables_dir)).select(*BRONZE_COLUMNS)


def cdc_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A silver table started from the snapshot, after merging the whole
    change log into it as one new version."""
    work = work_folder(spark, "merge")
    silver_table(f"{work}/silver").create(mg.to_stored(_snapshot(spark, tables_dir)))
    flows.merge_batch(_log(spark, tables_dir), f"{work}/silver", f"{work}/rejected_changes")
    return read_silver(spark, f"{work}/silver")


def silver_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver started from the snapshot, after merging the changes of the log
    that pass every quality check; the others are in the quarantine table."""
    work = work_folder(spark, "clean")
    silver_table(f"{work}/silver").create(mg.to_stored(_snapshot(spark, tables_dir)))
    flows.load_clean(_log(spark, tables_dir), f"{work}/silver", f"{work}/quarantine")
    return read_silver(spark, f"{work}/silver")


def silver_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from the whole log alone, starting empty."""
    silver_dir, _ = flows.rebuild_silver(_log(spark, tables_dir), work_folder(spark, "rebuild"))
    return read_silver(spark, silver_dir)


def silver_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes that put a silver table right in which only the first change
    of each sale and op was applied. They are merged into it as a new version."""
    work = work_folder(spark, "repair")
    log = _log(spark, tables_dir)
    silver_table(f"{work}/silver").create(mg.apply_changes(mg.to_stored(_snapshot(spark, tables_dir)), ch.first_per_op_changes(log)))
    return flows.repair_silver(log, f"{work}/silver", f"{work}/repairs").select(*IMAGE)


def cdc_merge_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.merge_parts(_snapshot(spark, tables_dir), _log(spark, tables_dir))["update"]


def cdc_merge_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.merge_parts(_snapshot(spark, tables_dir), _log(spark, tables_dir))["delete"]


def cdc_merge_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.merge_parts(_snapshot(spark, tables_dir), _log(spark, tables_dir))["insert"]


def cdc_merge_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mg.merge_deltas(_snapshot(spark, tables_dir), _log(spark, tables_dir))


def state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as it stood at the fixed past ingest time."""
    out = ins.state_as_of(_snapshot(spark, tables_dir), _log(spark, tables_dir), F.lit(AS_OF).cast("timestamp"))
    return out.select(*IMAGE)


def sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.sale_history(_snapshot(spark, tables_dir), _log(spark, tables_dir))


# Metrics


def daily_sales_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hs.daily_sales_restated(_snapshot(spark, tables_dir), _log(spark, tables_dir))


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.customer_metrics(_snapshot(spark, tables_dir), F.current_timestamp())


def approx_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.approx_orders(_snapshot(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.daily_metrics(merged_silver(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(merged_silver(spark, tables_dir))


def grouped_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.grouped_sums(_log(spark, tables_dir), ["customer_id"], ["quantity", "price"])


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold maintained by upserts only: touched customers replaced by metrics
    of the written rows, nothing ever retracted."""
    return ins.upsert_only_gold(_snapshot(spark, tables_dir), _log(spark, tables_dir))


def metrics_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot metrics with the merge's signed rows applied."""
    snapshot, log = _snapshot(spark, tables_dir), _log(spark, tables_dir)
    group = ["customer_id"]
    state = mt.metric_components(snapshot, group)
    delta = mt.metric_components(mg.merge_deltas(snapshot, log), group, sign="sign")
    return mt.finalize_metrics(mt.combine_components(state, delta, group), group)


def gold_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers where upsert-only gold differs from recomputed gold."""
    snapshot, log = _snapshot(spark, tables_dir), _log(spark, tables_dir)
    actual = ins.upsert_only_gold(snapshot, log)
    expected = mt.customer_metrics(mg.cdc_merge(snapshot, log))
    return ins.gold_reconcile(actual, expected)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.row_counts({n: load(spark, tables_dir, n) for n in ("cdc_files", "change_log", "sale_snapshot")})


# Inspections


def batch_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.batch_change_summary(_log(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.duplicate_keys(_snapshot(spark, tables_dir))


def stale_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.stale_changes(_log(spark, tables_dir))


def deleted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.deleted_sales(_log(spark, tables_dir), _snapshot(spark, tables_dir))


def redelivered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.redelivered_changes(_log(spark, tables_dir))


def reassigned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.reassigned_sales(_snapshot(spark, tables_dir), _log(spark, tables_dir))


def overwritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.overwritten_files(_files(spark, tables_dir))


def orphan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.orphan_changes(_log(spark, tables_dir), _snapshot(spark, tables_dir))


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.ingest_lag(_log(spark, tables_dir))


def unparsed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that hold no JSON object, as written to their quarantine
    table."""
    found = env.unparsed_files(env.first_versions(_files(spark, tables_dir)))
    return flows.set_aside(found, f"{work_folder(spark, 'unparsed')}/files")


def landing_file_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.file_outcomes(_files(spark, tables_dir))


def landing_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.field_report(env.first_versions(_files(spark, tables_dir)))


# Landing envelopes


def landing_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.parse_envelopes(env.first_versions(_files(spark, tables_dir)))


def ingest_json_stream_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_envelopes(spark, tables_dir).select("op", "before", "after", "_source_file", "_source_modified")


def changes_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.flatten(landing_envelopes(spark, tables_dir), image="field").drop("_source_modified")


def changes_flatten_row_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return env.flatten(landing_envelopes(spark, tables_dir), image="row").drop("_source_modified")


def changes_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = env.flatten(landing_envelopes(spark, tables_dir), image="field")
    return env.cast_payload(flat, keep_text=True).select("_source_file", "quantity_text", "quantity", "price_text", "price")


def changes_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot exported as create envelopes."""
    return env.export_envelopes(_snapshot(spark, tables_dir))


# Quality


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.quality_report(_snapshot(spark, tables_dir))


def bronze_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-check report over the whole bronze log. Use
    `quality.enforce_gate` on it to stop a flow when a check fails."""
    return qa.quality_report(_log(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate summary of the bronze report; `quality.enforce_gate` raises on
    the same report."""
    return qa.gate_summary(qa.quality_report(_log(spark, tables_dir)))


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = env.to_bronze(landing_envelopes(spark, tables_dir))
    return qa.quality_report(bronze)


def check_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.column_exists_report(spark, _log(spark, tables_dir), ["sale_id", "customer_id", "product_id", "event_ts"])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    suite = tuple(qa.Check("not_null", c) for c in ("cdc_op", "sale_id", "event_ts"))
    return qa.check_details(_log(spark, tables_dir), suite)


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.check_details(_log(spark, tables_dir), (qa.Check("in_set", "cdc_op", values=("c", "u", "d")),))


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    suite = (qa.Check("regex", "customer_id", pattern="^C[0-9]+$"), qa.Check("regex", "product_id", pattern="^P[0-9]+$"))
    return qa.check_details(_log(spark, tables_dir), suite)


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    suite = (qa.Check("between", "quantity", min_value=1), qa.Check("between", "price", min_value=1))
    return qa.check_details(_log(spark, tables_dir), suite)
