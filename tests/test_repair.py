"""A repaired silver table holds what merging every change gives."""

from frames import rows_of_spark
from tidewater.operators import merge as mg
from tidewater.operators.changes import first_per_op_changes
from tidewater.plans import flows
from tidewater.schemas import SALE_FIELDS
from tidewater.streaming.silver import read_silver, silver_table


def test_repaired_silver_is_right_and_stays_so(spark, small_dir, tmp_path):
    log, snapshot = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("change_log", "sale_snapshot"))
    folder, repairs = str(tmp_path / "silver"), str(tmp_path / "repairs")
    silver_table(folder).create(mg.apply_changes(mg.to_stored(snapshot), first_per_op_changes(log)))
    right = rows_of_spark(mg.cdc_merge(snapshot, log), SALE_FIELDS)
    assert rows_of_spark(read_silver(spark, folder), SALE_FIELDS) != right
    assert flows.repair_silver(log, folder, repairs).count() > 0
    assert rows_of_spark(read_silver(spark, folder), SALE_FIELDS) == right
    assert flows.repair_silver(log, folder, repairs).count() == 0
