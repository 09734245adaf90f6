"""The quality suite, its detail reports and the gate."""

import pytest

from frames import duck
from tidewater.operators import quality as qa
from tidewater.plans import batch

COLS = "sale_id string, customer_id string, product_id string, event_ts string, quantity int, price double, cdc_op string"


def report(spark, rows):
    return {r.check_no: (r.unexpected_count, r.success) for r in qa.quality_report(spark.createDataFrame(rows, COLS)).collect()}


def test_each_bad_input_fails_its_check(spark):
    # Change rows made up for the test, each broken in one field.
    good = ("S1", "C1", "P1", "2026-03-01 10:00:00", 1, 1.0, "c")
    cases = {
        2: ("S1", "C1", "P1", "t", 1, 1.0, "x"),
        7: (None, "C1", "P1", "t", 1, 1.0, "c"),
        8: ("S1", "X12", "P1", "t", 1, 1.0, "c"),
        9: ("S1", "C1", "P 00012", "t", 1, 1.0, "c"),
        10: ("S1", "C1", "P1", "t", 0, 1.0, "c"),
        11: ("S1", "C1", "P1", "t", 1, 0.5, "c"),
        12: ("S1", "C1", "P1", None, 1, 1.0, "c"),
    }
    assert all(ok for _, ok in report(spark, [good]).values())
    for check_no, bad in cases.items():
        got = report(spark, [good, bad])
        assert got[check_no] == (1, False), check_no
        assert [n for n, (_, ok) in got.items() if not ok] == [check_no]


def test_whole_value_ascii_matching_and_skipped_nulls(spark):
    rows = [("S1", "C1\n", "P1", "", 1, float("nan"), "c"), ("S2", "C١", "P1", "", None, None, "d"),
            ("S3", None, "p1", "", 1, 1.0, "u")]
    got = report(spark, rows)
    assert got[8] == (2, False)  # trailing newline and an Arabic-Indic digit
    assert got[9] == (1, False)  # lower-case p
    assert got[10] == (0, True) and got[11] == (0, True)  # nulls skipped, NaN passes
    assert got[12] == (0, True)  # empty text is not null


def test_exists_checks_read_only_the_schema(spark):
    df = spark.createDataFrame([], "cdc_op string, sale_id string")
    rows = {r.check_no: r for r in qa.quality_report(df).collect()}
    assert rows[3].success and not rows[4].success
    assert rows[3].element_count is None and rows[3].unexpected_count is None


def test_gate(spark, small_dir):
    rep = batch.bronze_quality_suite(spark, small_dir)
    summary = qa.gate_summary(rep).first()
    failed = sorted(r.check_no for r in rep.collect() if not r.success)
    assert summary.failed_checks == ",".join(map(str, failed)) and summary.passed == (not failed)
    if failed:
        with pytest.raises(qa.QualityGateError):
            qa.enforce_gate(rep)


def test_suite_counts_match_sql(spark, small_dir):
    con = duck(small_dir)
    rows = {r.check_no: r.unexpected_count for r in batch.bronze_quality_suite(spark, small_dir).collect()}
    sql = """
        SELECT count(*) FILTER (WHERE cdc_op IS NULL),
               count(*) FILTER (WHERE cdc_op NOT IN ('c', 'u', 'd')),
               count(*) FILTER (WHERE sale_id IS NULL),
               count(*) FILTER (WHERE NOT regexp_full_match(customer_id, 'C[0-9]+')),
               count(*) FILTER (WHERE NOT regexp_full_match(product_id, 'P[0-9]+')),
               count(*) FILTER (WHERE quantity < 1),
               count(*) FILTER (WHERE price < 1),
               count(*) FILTER (WHERE event_ts IS NULL)
        FROM change_log"""
    want = con.execute(sql).fetchone()
    assert tuple(rows[n] for n in (1, 2, 7, 8, 9, 10, 11, 12)) == want


def test_detail_reports(spark, small_dir):
    between = {r.column_name: r for r in batch.check_between(spark, small_dir).collect()}
    assert between["price"].min_value == 1.0 and between["price"].max_value is None
    regex = {r.column_name: r.pattern for r in batch.check_regex(spark, small_dir).collect()}
    assert regex == {"customer_id": "^C[0-9]+$", "product_id": "^P[0-9]+$"}
    exists = [(r.column_name, r.present) for r in batch.check_column_exists(spark, small_dir).collect()]
    assert exists == [("sale_id", True), ("customer_id", True), ("product_id", True), ("event_ts", True)]
