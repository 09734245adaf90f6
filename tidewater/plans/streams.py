"""Streaming jobs over the tables of a folder, each run as a finite
catch-up (`availableNow`) in a fresh work folder under the session's
checkpoint folder, returning a batch read of the table it maintained."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import envelope as env
from tidewater.operators.metrics import customer_metrics
from tidewater.operators.quality import QualityGateError
from tidewater.plans.tables import load, load_stream
from tidewater.schemas import BRONZE, ENVELOPE_OF_FILE, LANDING_FILE, SILVER
from tidewater.session import work_folder
from tidewater.sources import tables
from tidewater.streaming import bronze, silver, stateful
from tidewater.streaming.sources import table_stream


def change_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log of the folder read as a stream."""
    return load_stream(spark, tables_dir, "change_log", BRONZE)


def landing_listing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing file listing of the folder read as a stream."""
    return load_stream(spark, tables_dir, "cdc_files", LANDING_FILE)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_json_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files as envelopes, each path once in its earliest version."""
    work = work_folder(spark, "envelopes")
    job = bronze.ListingIngest(f"{work}/table", env.parse_envelopes)
    _await(bronze.start_listing_ingest(landing_listing_stream(spark, tables_dir), job, f"{work}/checkpoint", available_now=True))
    return tables.read_all_versions(spark, job.table_dir, ENVELOPE_OF_FILE)


def bronze_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files to the append-only bronze table."""
    work = work_folder(spark, "bronze")
    job = bronze.ListingIngest(f"{work}/bronze")
    _await(bronze.start_listing_ingest(landing_listing_stream(spark, tables_dir), job, f"{work}/checkpoint", available_now=True))
    return tables.read_all_versions(spark, job.table_dir, BRONZE)


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log streamed into an append-only table, read back."""
    work = work_folder(spark, "append")
    _await(bronze.start_bronze_append(change_log_stream(spark, tables_dir), f"{work}/bronze", f"{work}/checkpoint",
                                      available_now=True))
    return spark.read.schema(BRONZE).parquet(f"{work}/bronze")


def table_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the change-log stream delivers, collected in a table."""
    return bronze_append(spark, tables_dir)


def _silver_job(spark, tables_dir, name, **kw) -> tuple[silver.SilverMerge, str]:
    work = work_folder(spark, name)
    job = silver.SilverMerge(silver_dir=f"{work}/silver", **{k: v.format(work=work) if isinstance(v, str) else v
                                                             for k, v in kw.items()})
    job.prepare(spark, load(spark, tables_dir, "sale_snapshot"))
    query = silver.start_silver_merge(change_log_stream(spark, tables_dir), job, f"{work}/checkpoint", available_now=True)
    _await(query)
    return job, work


def silver_merge_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job, _ = _silver_job(spark, tables_dir, "silver")
    return silver.read_silver(spark, job.silver_dir)


def silver_merge_first_per_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    job, _ = _silver_job(spark, tables_dir, "silver-first", dedup="first_per_op")
    return silver.read_silver(spark, job.silver_dir)


def gold_customer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job, _ = _silver_job(spark, tables_dir, "gold", gold_dir="{work}/gold")
    return silver.read_gold(spark, job.gold_dir)


def gold_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job, _ = _silver_job(spark, tables_dir, "daily", daily_dir="{work}/daily")
    return silver.read_daily(spark, job.daily_dir)


def stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch log of the silver merge stream."""
    job, _ = _silver_job(spark, tables_dir, "merge-log", log_dir="{work}/log")
    return tables.read_all_versions(spark, job.log_dir, silver.BATCH_LOG)


def gated_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as it stands when the quality gate stops the merge stream (or
    after the last batch when every batch passes)."""
    work = work_folder(spark, "gated")
    job = silver.SilverMerge(silver_dir=f"{work}/silver", gate=True, gate_report_dir=f"{work}/gate_report")
    job.prepare(spark, load(spark, tables_dir, "sale_snapshot"))
    query = silver.start_silver_merge(change_log_stream(spark, tables_dir), job, f"{work}/checkpoint", available_now=True)
    try:
        query.awaitTermination()
    except StreamingQueryException as stopped:
        if QualityGateError.__name__ not in str(stopped):
            raise
    return silver.read_silver(spark, job.silver_dir)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_folder(spark, "dedup")
    _await(stateful.start_stream_dedup(change_log_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
                                       available_now=True))
    return stateful.pair_table(f"{work}/out", BRONZE).read(spark)


def stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_folder(spark, "running")
    _await(stateful.start_running_metrics(change_log_stream(spark, tables_dir), f"{work}/gold", f"{work}/checkpoint",
                                          available_now=True))
    return silver.read_gold(spark, f"{work}/gold")


def landing_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow as chained streams: landing to bronze, then bronze to
    silver and gold in one merge stream, starting from empty tables."""
    work = work_folder(spark, "flow")
    ingest = bronze.ListingIngest(f"{work}/bronze")
    tables.create_table(spark, ingest.table_dir, BRONZE)
    _await(bronze.start_listing_ingest(landing_listing_stream(spark, tables_dir), ingest, f"{work}/bronze_checkpoint", available_now=True))
    job = silver.SilverMerge(silver_dir=f"{work}/silver", gold_dir=f"{work}/gold")
    job.prepare(spark, None)
    changes = table_stream(spark, ingest.table_dir, BRONZE, recursive=True)
    _await(silver.start_silver_merge(changes, job, f"{work}/silver_checkpoint", available_now=True))
    return silver.read_gold(spark, job.gold_dir)


# Snapshot-table storage


def _imported_snapshot(spark: SparkSession, tables_dir: str, name: str) -> str:
    work = work_folder(spark, name)
    tables.write_version(load(spark, tables_dir, "sale_snapshot"), f"{work}/silver", 1)
    return f"{work}/silver"


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete version of a snapshot table holding the silver
    snapshot."""
    return tables.read_table(spark, _imported_snapshot(spark, tables_dir, "scan"))


def table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creating silver where a complete table exists keeps its rows."""
    path = _imported_snapshot(spark, tables_dir, "create")
    tables.create_table(spark, path, SILVER)
    tables.create_table(spark, path, SILVER)
    return tables.read_table(spark, path)


def table_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh gold table with the customer metrics' schema and no rows."""
    path = f"{work_folder(spark, 'bootstrap')}/gold"
    from pyspark.sql import functions as F

    tables.bootstrap_table(spark, path, customer_metrics(load(spark, tables_dir, "sale_snapshot"), F.current_timestamp()))
    return tables.read_table(spark, path)


def compact_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table compacted and clustered by sale key."""
    path = _imported_snapshot(spark, tables_dir, "compact")
    tables.compact_cluster(spark, path, "sale_id")
    return tables.read_table(spark, path)
