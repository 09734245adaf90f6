"""Hand-worked merge cases: the truth table of the merge and a multi-batch
scenario with updates, moves between customers, deletes, re-creates and a
late redelivery, run as a stream in five micro-batches."""

from datetime import datetime, timedelta

import pytest

from tidewater.operators import merge as mg
from tidewater.schemas import BRONZE, SILVER
from tidewater.sources import tables
from tidewater.streaming import silver
from tidewater.streaming.sources import table_stream

T0 = datetime(2026, 3, 1)

# (seq, batch, op, sale, customer, quantity, price)
SCENARIO = [
    (1, 0, "c", "S1", "C1", 2, 100.0),
    (2, 0, "c", "S2", "C1", 1, 200.0),
    (3, 0, "c", "S3", "C2", 1, 50.0),
    (4, 1, "u", "S1", "C1", 3, 100.0),
    (5, 1, "u", "S4", "C2", 2, 10.0),
    (6, 1, "d", "S9", "C3", 1, 5.0),
    (7, 2, "u", "S1", "C2", 5, 100.0),
    (8, 2, "d", "S2", "C1", 1, 200.0),
    (9, 3, "c", "S5", "C3", 1, 30.0),
    (10, 3, "d", "S5", "C3", 1, 30.0),
    (11, 4, "c", "S2", "C3", 4, 25.0),
    (4, 4, "u", "S1", "C1", 3, 100.0),
]


def change_row(seq, batch, op, sale, customer, quantity, price):
    return (sale, customer, "P00001", "2026-03-01 10:00:00", quantity, price, op,
            T0 + timedelta(hours=batch), f"landing/sales/cdc_{seq:03d}.json", T0 + timedelta(minutes=seq))


def scenario_df(spark, batches=None):
    rows = [change_row(*r) for r in SCENARIO if batches is None or r[1] in batches]
    return spark.createDataFrame(rows, BRONZE)


def run_stream(spark, tmp_path, dedup):
    arrivals = tmp_path / "arrivals"
    for b in range(5):
        scenario_df(spark, {b}).coalesce(1).write.parquet(str(arrivals / f"batch={b}"))
    job = silver.SilverMerge(silver_dir=str(tmp_path / "silver"), gold_dir=str(tmp_path / "gold"),
                             daily_dir=str(tmp_path / "daily"), dedup=dedup)
    job.prepare(spark, None)
    stream = table_stream(spark, str(arrivals), BRONZE, max_files_per_trigger=1, recursive=True)
    q = silver.start_silver_merge(stream, job, str(tmp_path / "chk"), available_now=True)
    q.awaitTermination()
    return job


EXPECTED = {
    "latest": (
        {("S1", "C2", 5), ("S2", "C3", 4), ("S3", "C2", 1), ("S4", "C2", 2)},
        {("C2", 3, 570.0, 190.0), ("C3", 1, 100.0, 100.0)},
    ),
    "first_per_op": (
        {("S1", "C1", 3), ("S3", "C2", 1), ("S4", "C2", 2)},
        {("C1", 1, 300.0, 300.0), ("C2", 2, 70.0, 35.0)},
    ),
}


@pytest.mark.parametrize("dedup", ["latest", "first_per_op"])
def test_multi_batch_stream(spark, tmp_path, dedup):
    job = run_stream(spark, tmp_path, dedup)
    want_silver, want_gold = EXPECTED[dedup]
    got_silver = {(r.sale_id, r.customer_id, r.quantity) for r in silver.read_silver(spark, job.silver_dir).collect()}
    got_gold = {(r.customer_id, r.total_orders, r.total_revenue, r.avg_order_value)
                for r in silver.read_gold(spark, job.gold_dir).collect()}
    assert got_silver == want_silver
    assert got_gold == want_gold
    # Five non-empty batches, each a segment; the first was folded at once.
    assert job.silver.versions(spark) == [1, 2, 3, 4, 5]
    assert sorted(tables.complete_versions(spark, job.silver_dir)) == [0, 1]


def test_batch_merge_equals_stream(spark):
    merged = mg.cdc_merge(spark.createDataFrame([], SILVER), scenario_df(spark))
    assert {(r.sale_id, r.customer_id, r.quantity) for r in merged.collect()} == EXPECTED["latest"][0]


def test_truth_table(spark):
    target = spark.createDataFrame(
        [("K1", "C1", "P1", "t", 1, 1.0, "c", T0, T0, "bronze"),
         ("K2", "C1", "P1", "t", 1, 1.0, "c", T0, T0, "bronze"),
         ("K3", "C1", "P1", "t", 1, 1.0, "c", T0, T0, "bronze"),
         ("K4", "C1", "P1", "t", 1, 1.0, "c", T0, T0, "bronze"),
         ("K4", "C1", "P1", "t", 2, 1.0, "u", T0, T0, "bronze"),
         (None, "C1", "P1", "t", 1, 1.0, "c", T0, T0, "bronze")],
        SILVER,
    )
    changes = [
        ("K1", "c"), ("K2", "u"), ("K3", "d"), ("K4", "x"), ("N1", "c"), ("N2", "u"), ("N3", "d"), ("N4", "U"), (None, "c"),
    ]
    rows = [(k, "C9", "P9", "t", 7, 2.0, op, T0, f"f{i}", T0 + timedelta(seconds=i)) for i, (k, op) in enumerate(changes)]
    merged = mg.cdc_merge(target, spark.createDataFrame(rows, BRONZE)).collect()
    got = sorted(((r.sale_id or "-"), r.customer_id, r.quantity) for r in merged)
    assert got == sorted([
        ("K1", "C9", 7), ("K2", "C9", 7),  # matched c and u replace
        ("K4", "C1", 1), ("K4", "C1", 2),  # unknown op does nothing, repeated key kept
        ("N1", "C9", 7), ("N2", "C9", 7),  # unmatched c and u insert
        ("-", "C1", 1),  # null keys never match and stay
    ])


def test_late_change_cannot_revive_a_delete(spark, tmp_path):
    stored = mg.to_stored(spark.createDataFrame([], SILVER))
    delete = spark.createDataFrame([change_row(5, 0, "d", "S1", "C1", 1, 1.0)], BRONZE)
    after_delete = mg.apply_changes(stored, delete)
    late_create = spark.createDataFrame([change_row(3, 1, "c", "S1", "C1", 1, 1.0)], BRONZE)
    final = mg.visible(mg.apply_changes(after_delete, late_create))
    assert final.count() == 0
