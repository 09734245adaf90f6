"""The merge with a limit: late changes are set aside, old state is forgotten,
and nothing newer than the limit is lost."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck, rows_of_spark
from tidewater.operators.lateness import REACH, ingest_reach, mark_late
from tidewater.operators.merge import cdc_merge
from tidewater.plans import batch_sql
from tidewater.schemas import BRONZE, SILVER_STORED
from tidewater.sources import tables
from tidewater.streaming import silver
from tidewater.streaming.cutoff import CutoffMerge, read_late
from tidewater.streaming.sources import table_stream

SILVER9 = ["sale_id", "customer_id", "product_id", "event_ts", "quantity", "price", "cdc_op", "_ingested_at", "_source"]
START = datetime(2026, 3, 2)


def change(sale, op, quantity, modified, ingested, file="f"):
    """Source and ingest time in hours."""
    return (sale, "C1", "P1", "2026-03-02 10:00:00", quantity, 2.0, op, START + timedelta(hours=ingested), file, START + timedelta(hours=modified))


def arrive(spark, folder, job, changes, name):
    """One more file of changes, merged by a stream that starts anew."""
    changes.coalesce(1).write.parquet(f"{folder}/arrivals/{name}")
    stream = table_stream(spark, f"{folder}/arrivals", BRONZE, recursive=True)
    silver.start_silver_merge(stream, job, f"{folder}/checkpoint", available_now=True).awaitTermination()


@pytest.mark.parametrize("cuts", [[], [0.2, 0.5, 0.8]])
def test_result_does_not_depend_on_micro_batches(spark, small_dir, tmp_path, cuts):
    log = spark.read.parquet(f"{small_dir}/change_log.parquet")
    seconds = F.unix_micros("_ingested_at")
    edges = log.select(seconds.alias("t")).approxQuantile("t", cuts, 0.0) if cuts else []
    job = CutoffMerge(str(tmp_path / "silver"), fold_every=2)
    job.prepare(spark, spark.read.parquet(f"{small_dir}/sale_snapshot.parquet"))
    for nr, (low, high) in enumerate(zip([float("-inf"), *edges], [*edges, float("inf")])):
        arrive(spark, tmp_path, job, log.filter((seconds > low) & (seconds <= high)), nr)
    con = duck(small_dir)
    assert_same_rows(silver.read_silver(spark, job.silver_dir), con, batch_sql.SILVER_WITHOUT_LATE_CHANGES, SILVER9)
    assert_same_rows(read_late(spark, job), con, batch_sql.LATE_CHANGES)
    assert read_late(spark, job).count() > 0


def test_without_late_rows_it_is_the_plain_merge(spark, small_dir, tmp_path):
    log, snapshot = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("change_log", "sale_snapshot"))
    job = CutoffMerge(str(tmp_path / "silver"), limit=timedelta(days=3650))
    job.prepare(spark, snapshot)
    arrive(spark, tmp_path, job, log, "all")
    assert rows_of_spark(silver.read_silver(spark, job.silver_dir), SILVER9) == rows_of_spark(cdc_merge(snapshot, log), SILVER9)
    assert read_late(spark, job).count() == 0


def test_old_deletes_are_forgotten_and_stay_deleted(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(list(rows), BRONZE)
    job = CutoffMerge(str(tmp_path / "silver"), fold_every=1)
    job.prepare(spark)
    arrive(spark, tmp_path, job, frame(change("gone", "d", 1, 5, 5), change("stays", "c", 1, 5, 5), change("recent", "d", 1, 40, 41)), 1)
    # 40 h is the newest time before these: 16 h is just on time, 15 h is late.
    arrive(spark, tmp_path, job, frame(
        change("gone", "u", 2, 4, 50), change("stays", "u", 2, 15, 50), change("edge", "c", 3, 16, 50), change("recent", "u", 2, 39, 50),
        change(None, "u", 9, 1, 50), change("new", "c", 4, 70, 51),
    ), 2)
    seen = {r.sale_id: r.quantity for r in silver.read_silver(spark, job.silver_dir).collect()}
    assert seen == {"stays": 1, "edge": 3, "new": 4}
    assert sorted((r.sale_id or "", r.quantity) for r in read_late(spark, job).collect()) == [("", 9), ("gone", 2), ("stays", 2)]
    state = {r.sale_id: (r._deleted, r._seq_modified is not None) for r in tables.read_table(spark, job.silver_dir, SILVER_STORED).collect()}
    assert state == {"recent": (True, True), "stays": (False, False), "edge": (False, True), "new": (False, True)}
    # The same ingest batch goes on: it is judged by what came before it.
    arrive(spark, tmp_path, job, frame(change("same", "c", 5, 30, 51), change("next", "c", 5, 30, 52)), 3)
    seen = {r.sale_id for r in silver.read_silver(spark, job.silver_dir).collect()}
    assert "same" in seen and "next" not in seen


def test_changes_on_time_are_not_shuffled(spark):
    # Made up: an ingest batch every minute; the change of every 500th is two days old.
    ingested = F.lit(START) + F.make_dt_interval(mins=F.col("id").cast("int"))
    age = F.make_dt_interval(hours=F.when(F.col("id") % 500 == 499, 48).otherwise(0))
    changes = spark.range(0, 4000, 1, 4).select(
        ingested.alias("_ingested_at"), (ingested - age).alias("_source_modified"), F.spark_partition_id().alias("came_in"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ingest batches than can be broadcast
    try:
        reach = ingest_reach(changes, spark.createDataFrame([], REACH), F.lit(None).cast("timestamp"))
        rows = mark_late(changes, reach, timedelta(days=1)).withColumn("lies_in", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.id for r in rows if r._late) == list(range(499, 4000, 500))
    assert len(rows) == 4000 and len({(r.came_in, r.lies_in) for r in rows if not r._late}) == 4


def test_first_per_op_takes_no_limit(tmp_path):
    with pytest.raises(ValueError):
        CutoffMerge(str(tmp_path / "silver"), dedup="first_per_op")
