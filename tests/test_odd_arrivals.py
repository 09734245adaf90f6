"""Landing files and changes that arrive broken, twice or in great number.
All contents here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import inspections, metrics
from tidewater.operators.changes import first_per_op_changes
from tidewater.plans import streams
from tidewater.schemas import BRONZE
from tidewater.streaming import bronze, silver
from tidewater.streaming.sources import landing_stream


def change(key, op, ingested, modified=0, file="f", quantity=1):
    at = lambda s: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)
    return {"sale_id": key, "customer_id": "C1", "product_id": "P1", "event_ts": "2026-03-01 00:00:00", "quantity": quantity, "price": 1.0,
            "cdc_op": op, "_ingested_at": at(ingested), "_source_file": file, "_source_modified": at(modified)}


def rows(spark, items):
    return spark.createDataFrame([tuple(x[f] for f in BRONZE.fieldNames()) for x in items], BRONZE)


def test_landing_stream_survives_bytes_that_are_not_text(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "good.json").write_text('{"op":"c","after":{"sale_id":"a"}}')
    (landing / "bad.json").write_bytes(b'{"op":"c","after":{"sale_id":"\xff\xfe"}}')
    (landing / "trailing.json").write_text('{"op":"c","after":{"sale_id":"b"}} tail')

    def run():
        bronze.start_bronze_ingest(landing_stream(spark, str(landing)), str(tmp_path / "bronze"), str(tmp_path / "chk"), available_now=True).awaitTermination()
        return sorted(str(r["sale_id"]) for r in spark.read.parquet(str(tmp_path / "bronze")).collect())

    assert run() == ["None", "a", "��"]
    (landing / "late.json").write_text('{"op":"c","after":{"sale_id":"c"}}')
    assert run() == ["None", "a", "c", "��"]


def test_a_file_ingested_again_leaves_the_first_copy(spark):
    log = rows(spark, [change("a", "u", ingested=100, quantity=2), change("a", "u", ingested=10, quantity=1)])
    assert [r["quantity"] for r in first_per_op_changes(log).collect()] == [1]


def test_approximate_orders_are_exact_for_small_customers(spark):
    sales = spark.range(40_000).select(F.col("id").cast("string").alias("sale_id"), F.when(F.col("id") < 30_000, "big").otherwise((F.col("id") / 5).cast("long").cast("string")).alias("customer_id"))
    assert metrics.approx_orders(sales).where("not within_tolerance").count() == 0


def test_stale_changes_of_a_key_with_very_many_changes(spark):
    n = 20_000
    numbered = spark.range(n).select(F.col("id").alias("i"))
    at = lambda c: F.timestamp_micros(F.lit(1_772_000_000_000_000) + c)
    # Ingested in source order, but for the first change, which comes last.
    log = numbered.select(
        F.lit("k").alias("sale_id"), F.lit("C1").alias("customer_id"), F.lit("P1").alias("product_id"), F.lit(None).cast("string").alias("event_ts"), F.lit(1).alias("quantity"), F.lit(1.0).alias("price"),
        F.lit("u").alias("cdc_op"), at(F.when(F.col("i") == 0, n).otherwise(F.col("i"))).alias("_ingested_at"), F.col("i").cast("string").alias("_source_file"), at(F.col("i")).alias("_source_modified"))
    assert [r["_source_file"] for r in inspections.stale_changes(log).collect()] == ["0"]


def test_gated_merge_surfaces_errors_that_are_not_the_gates(spark, small_dir, monkeypatch):
    def broken(self, spark, batch, version):
        raise OSError("disk is full")

    monkeypatch.setattr(silver.SilverMerge, "_merge", broken)
    monkeypatch.setattr(silver.SilverMerge, "_gate", lambda self, batch, version: None)
    with pytest.raises(Exception, match="disk is full"):
        streams.gated_merge(spark, small_dir)
