"""Tables kept as a base and appended segments. Rows are made up for the tests."""

import os
from datetime import datetime, timedelta

import pytest
from frames import rows_of_spark
from pyspark.sql import functions as F

from tidewater.operators import merge as mg
from tidewater.operators import metrics as mt
from tidewater.schemas import BRONZE, SILVER
from tidewater.sources import tables
from tidewater.sources.segments import SegmentedTable
from tidewater.streaming import silver
from tidewater.streaming.cutoff import CutoffMerge

T0 = datetime(2026, 3, 1)
SALES = ["sale_id", "customer_id", "quantity", "price", "cdc_op"]
GOLD = ["customer_id", "total_orders", "total_revenue", "avg_order_value"]


def changes(spark, batch, items):
    rows = [(k, c, "P1", "2026-03-01 10:00:00", q, 2.0, op, T0 + timedelta(hours=batch), f"f{batch}-{i}", T0 + timedelta(minutes=100 * batch + i))
            for i, (op, k, c, q) in enumerate(items)]
    return spark.createDataFrame(rows, BRONZE)


BATCHES = [
    [("c", "a", "C1", 1), ("c", "b", "C1", 2), ("c", "n", None, 5)],
    [("u", "a", "C2", 3), ("x", "b", "C1", 9), ("c", None, "C1", 1)],
    [("d", "b", "C1", 2), ("c", "e", "C3", 1)],
    [("d", "e", "C3", 1), ("c", "b", "C2", 7)],
    [("d", "n", None, 5)],
]


def make_job(tmp_path, **options):
    return silver.SilverMerge(str(tmp_path / "silver"), gold_dir=str(tmp_path / "gold"), **options)


def folder_size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_tables_equal_the_batch_result_after_every_batch_fold_and_replay(spark, tmp_path):
    job = make_job(tmp_path, fold_every=2)
    job.prepare(spark)
    log = spark.createDataFrame([], BRONZE)
    for i, items in enumerate(BATCHES):
        batch = changes(spark, i, items)
        log = log.unionByName(batch)
        want = mg.cdc_merge(spark.createDataFrame([], SILVER), log)
        for _ in range(2):  # the second run is a replay
            job(batch, i)
            assert rows_of_spark(silver.read_silver(spark, job.silver_dir), SALES) == rows_of_spark(want, SALES)
            assert rows_of_spark(silver.read_gold(spark, job.gold_dir), GOLD) == rows_of_spark(mt.customer_metrics(want), GOLD)
    assert sorted(tables.complete_versions(spark, job.silver_dir)) == [0, 1, 3, 5]


def test_a_batch_writes_its_changes_and_not_the_table(spark, tmp_path):
    job = make_job(tmp_path)
    ids = F.sha2(F.col("id").cast("string"), 256)
    initial = spark.range(50_000).select(ids.alias("sale_id"), ids.alias("customer_id"), F.lit("P1").alias("product_id"), F.lit("").alias("event_ts"), F.lit(1).alias("quantity"), F.lit(2.0).alias("price"),
                                         F.lit("c").alias("cdc_op"), F.lit(T0).alias("_ingested_at"), F.lit(T0).alias("_processed_at"), F.lit("bronze").alias("_source"))
    job.prepare(spark, initial)
    job(changes(spark, 0, BATCHES[0]), 0)  # folded at once
    table = folder_size(tmp_path)
    job(changes(spark, 1, BATCHES[1]), 1)
    assert folder_size(tmp_path) - table < table / 50


def test_replay_repairs_a_crash_between_silver_and_gold(spark, tmp_path, monkeypatch):
    job = make_job(tmp_path)
    job.prepare(spark)
    job(changes(spark, 0, BATCHES[0]), 0)
    append = SegmentedTable.append

    def crash_at_gold(table, rows, version):
        if table.folder == job.gold_dir:
            raise OSError("executor lost")
        append(table, rows, version)

    with monkeypatch.context() as patched:
        patched.setattr(SegmentedTable, "append", crash_at_gold)
        with pytest.raises(OSError):
            job(changes(spark, 1, BATCHES[1]), 1)
    make_job(tmp_path)(changes(spark, 1, BATCHES[1]), 1)
    assert rows_of_spark(silver.read_gold(spark, job.gold_dir), GOLD) == rows_of_spark(mt.customer_metrics(silver.read_silver(spark, job.silver_dir)), GOLD)


@pytest.mark.parametrize("kind", [silver.SilverMerge, CutoffMerge])
def test_without_gold_a_batch_does_not_read_silver(spark, tmp_path, monkeypatch, kind):
    job = kind(str(tmp_path / "silver"), traffic_dir=str(tmp_path / "traffic"))
    job.prepare(spark)
    job(changes(spark, 2, BATCHES[2]), 0)
    with monkeypatch.context() as patched:
        patched.setattr(SegmentedTable, "read", lambda *_, **__: pytest.fail("silver was read"))
        job(changes(spark, 1, BATCHES[1]), 1)
        job(changes(spark, 0, BATCHES[0]), 2)
    # The batches came in reverse: the delete of b stays, and a keeps its update.
    assert {r.sale_id: r.quantity for r in silver.read_silver(spark, job.silver_dir).collect()} == {"a": 3, "e": 1, "n": 5}
    assert [r.batch for r in silver.read_traffic(spark, job.traffic_dir).orderBy("batch").collect()] == [1, 2, 3]


def test_a_fold_takes_the_keys_of_new_changes_only(spark, tmp_path):
    stored = mg.changes_to_stored(changes(spark, 0, BATCHES[0]))
    stored.write.parquet(str(tmp_path / "base"))
    base = spark.read.parquet(str(tmp_path / "base"))
    segments = mg.changes_to_stored(changes(spark, 2, BATCHES[2])).withColumn("_segment", F.lit(3))
    plan = silver.latest_sales(base, segments)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # sales with an order and sales without one
