"""Batch flows: what they write, and what they leave alone when they stop."""

from datetime import datetime

import pytest

from test_merge_scenarios import EXPECTED, change_row, scenario_df
from tidewater.operators.quality import QualityGateError
from tidewater.plans import flows
from tidewater.schemas import BRONZE, SILVER_STORED
from tidewater.sources import tables
from tidewater.streaming import silver
from tidewater.streaming.sources import table_stream


def _sales(spark, folder):
    return {(r.sale_id, r.customer_id, r.quantity) for r in silver.read_silver(spark, folder).collect()}


def _empty_silver(spark, tmp_path) -> str:
    folder = str(tmp_path / "silver")
    silver.silver_table(folder).create(spark.createDataFrame([], SILVER_STORED))
    return folder


def test_each_batch_merge_writes_one_version(spark, tmp_path):
    folder = _empty_silver(spark, tmp_path)
    assert flows.merge_batch(scenario_df(spark, {0, 1}), folder, gate=True) == 1
    assert flows.merge_batch(scenario_df(spark, {2, 3, 4}), folder, gate=True) == 2
    assert _sales(spark, folder) == EXPECTED["latest"][0]
    flows.merge_batch(scenario_df(spark, {0, 1}), folder)  # merged before: changes nothing
    assert _sales(spark, folder) == EXPECTED["latest"][0]
    assert sorted(tables.complete_versions(spark, folder)) == [0, 1, 2, 3]


def test_a_failed_gate_writes_nothing(spark, tmp_path):
    folder, quarantine = _empty_silver(spark, tmp_path), str(tmp_path / "rejected")
    bad = spark.createDataFrame([change_row(1, 0, "c", "S1", "C1", 0, 5.0)], BRONZE)  # no units sold
    with pytest.raises(QualityGateError, match="10"):
        flows.merge_batch(bad, folder, quarantine, gate=True)
    assert sorted(tables.complete_versions(spark, folder)) == [0]
    assert not tables.has_table(spark, quarantine)


def test_rejected_changes_are_set_aside(spark, tmp_path):
    folder, quarantine = _empty_silver(spark, tmp_path), str(tmp_path / "rejected")
    changes = [("c", "S1"), ("c", None), ("U", "S2"), (None, "S3")]
    rows = [change_row(i, 0, op, sale, "C1", 1, 5.0) for i, (op, sale) in enumerate(changes)]
    flows.merge_batch(spark.createDataFrame(rows, BRONZE), folder, quarantine)
    kept = {(r["sale_id"], r["reject_reason"]) for r in tables.read_table(spark, quarantine).collect()}
    assert kept == {(None, "null_key"), ("S2", "unknown_op"), ("S3", "unknown_op")}
    assert _sales(spark, folder) == {("S1", "C1", 1)}


def test_a_rebuild_replaces_silver_and_checkpoint_together(spark, tmp_path):
    root, log = str(tmp_path / "flow"), str(tmp_path / "log")
    scenario_df(spark).coalesce(1).write.parquet(log)
    first = flows.rebuild_silver(scenario_df(spark, {0}), root)
    second = flows.rebuild_silver(spark.read.parquet(log), root)
    assert flows.current_silver(spark, root) == second and not set(first) & set(second)
    assert _sales(spark, second[0]) == EXPECTED["latest"][0]
    # A stream that goes on from here reads the log again and changes nothing.
    job = silver.SilverMerge(silver_dir=second[0])
    silver.start_silver_merge(table_stream(spark, log, BRONZE), job, second[1], available_now=True).awaitTermination()
    assert _sales(spark, second[0]) == EXPECTED["latest"][0]


def test_clean_load_names_the_failed_checks_and_keeps_silver_when_the_suite_fails(spark, tmp_path):
    # Changes made up for the test, the second and third broken on purpose.
    at = datetime(2026, 3, 1)
    rows = [("S1", "C1", "P1", "2026-03-01 00:00:00", 1, 2.0, "c"), ("S2", "c1", "P1", None, 0, 2.0, "c"), (None, "C1", "P1", "x", 1, float("nan"), "U")]
    changes = spark.createDataFrame([(*r, at, f"f{i}", at) for i, r in enumerate(rows)], BRONZE)
    silver_dir, quarantine = _empty_silver(spark, tmp_path), str(tmp_path / "quarantine")
    flows.load_clean(changes, silver_dir, quarantine)
    assert [r.sale_id for r in silver.read_silver(spark, silver_dir).collect()] == ["S1"]
    aside = {r._source_file: r.failed_checks for r in tables.read_table(spark, quarantine).collect()}
    assert aside == {"f1": ["regex customer_id", "between quantity", "not_null event_ts"], "f2": ["in_set cdc_op", "not_null sale_id"]}
    version = tables.latest_version(spark, silver_dir)
    with pytest.raises(QualityGateError):
        flows.load_clean(changes.drop("product_id"), silver_dir, quarantine)
    assert tables.latest_version(spark, silver_dir) == version
