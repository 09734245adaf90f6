"""What became of each landing file. The files are made up for the test."""

from datetime import datetime, timedelta

from tidewater.operators.inspections import file_outcomes
from tidewater.plans import batch
from tidewater.schemas import LANDING_FILE

START = datetime(2026, 3, 2)


def listed(path, hour, op, sale, text=None):
    text = f'{{"op":"{op}","after":{{"sale_id":{sale}}}}}' if text is None else text
    return (path, START + timedelta(hours=hour), len(text), text)


def test_each_outcome(spark):
    files = [
        listed("a1", 1, "c", '"a"'), listed("a2", 2, "u", '"a"'), listed("a2", 2, "u", '"a"'), listed("a2", 9, "d", '"a"'),
        listed("b1", 3, "c", '"b"'), listed("b2", 3, "d", '"b"'),
        listed("n", 1, "c", "null"), listed("x", 5, "U", '"a"'), listed("e", 1, "", "", ""), listed("t", 1, "", "", '{"op":"c"}]'), listed("o", 1, "", "", "{}"),
    ]
    rows = file_outcomes(spark.createDataFrame(files, LANDING_FILE)).collect()
    got = {(r.path, (r.modified - START).seconds // 3600): (r.sale_id, r.outcome, r.decided_by) for r in rows}
    assert len(rows) == len(got) and got == {
        ("a1", 1): ("a", "superseded", "a2"), ("a2", 2): ("a", "current", None), ("a2", 9): (None, "ignored", None),
        ("b1", 3): ("b", "superseded", "b2"), ("b2", 3): ("b", "deleted", None),
        ("n", 1): (None, "rejected", None), ("x", 5): ("a", "rejected", None), ("o", 1): (None, "rejected", None),
        ("e", 1): (None, "unparsed", None), ("t", 1): (None, "unparsed", None),
    }


def test_each_sale_has_one_deciding_file(spark, small_dir):
    found = batch.landing_file_outcome(spark, small_dir)
    listing = spark.read.parquet(f"{small_dir}/cdc_files.parquet")
    assert found.count() == listing.select("path", "modified").distinct().count()
    decided = found.filter("outcome IN ('current', 'deleted')")
    changed = found.filter("outcome IN ('current', 'deleted', 'superseded')").select("sale_id").distinct()
    assert decided.count() == decided.select("sale_id").distinct().count() == changed.count()
    assert found.filter("outcome = 'unparsed'").count() == batch.unparsed_files(spark, small_dir).count()
