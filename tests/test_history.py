"""Versions of sales and restated daily figures on small change logs."""

from datetime import date, datetime, timedelta

from frames import rows_of_spark
from tidewater.operators.history import daily_sales_restated, sale_history
from tidewater.operators.merge import cdc_merge
from tidewater.schemas import BRONZE, SILVER

DAY = datetime(2026, 3, 2)
VALUES = ["sale_id", "customer_id", "product_id", "event_ts", "quantity", "price", "cdc_op"]


def hours(n):
    return DAY + timedelta(hours=n)


def change(sale, op, quantity, modified, ingested, file="f"):
    return (sale, "C1", "P1", "2026-03-02 10:00:00", quantity, 2.0, op, hours(ingested), file, hours(modified))


def stored(sale, quantity):
    return (sale, "C1", "P1", "2026-03-02 10:00:00", quantity, 2.0, "c", hours(0), hours(0), "bronze")


def test_versions_end_where_the_next_change_begins(spark):
    log = spark.createDataFrame([
        change("a", "c", 1, 1, 2), change("a", "u", 2, 30, 31), change("a", "u", 2, 30, 50), change("a", "d", 9, 60, 60), change("a", "c", 3, 61, 61),
        change("b", "u", 4, 5, 5, "g"), change("b", "u", 5, 5, 5, "h"), change(None, "u", 6, 5, 5), change("b", "x", 7, 9, 9),
    ], BRONZE)
    snapshot = spark.createDataFrame([stored("a", 8), stored("b", 8), stored("b", 9), stored(None, 1), stored("z", 1)], SILVER)
    history = sale_history(snapshot, log)
    got = {(r.sale_id, r.quantity, r.valid_from, r.valid_to) for r in history.collect()}
    assert got == {
        ("a", 8, None, hours(1)), ("a", 1, hours(1), hours(30)), ("a", 2, hours(30), hours(60)), ("a", 3, hours(61), None),
        ("b", 8, None, hours(5)), ("b", 9, None, hours(5)), ("b", 4, hours(5), hours(5)), ("b", 5, hours(5), None),
        (None, 1, None, None), ("z", 1, None, None),
    }
    assert rows_of_spark(history.filter("is_current"), VALUES) == rows_of_spark(cdc_merge(snapshot, log), VALUES)


def test_figures_at_day_end_and_after_late_changes(spark):
    log = spark.createDataFrame([
        change("late", "c", 1, 10, 30),  # ingested after the day
        change("moved", "c", 1, 10, 11), change("moved", "u", 5, 12, 40),
        change("gone", "c", 2, 10, 11), change("gone", "d", 2, 40, 41),
        change("stale", "u", 7, 20, 20), change("stale", "c", 9, 10, 23),  # the older change came later
        change("edge", "c", 1, 24, 24),
    ], BRONZE)
    snapshot = spark.createDataFrame([stored("old", 3), stored("old", 3), stored("moved", 100)], SILVER)
    row = daily_sales_restated(snapshot, log).collect()
    assert [tuple(r) for r in row] == [(date(2026, 3, 2), 5, 2.0 * (1 + 2 + 7 + 1 + 6), 5, 2.0 * (1 + 5 + 7 + 1 + 6))]
    assert daily_sales_restated(snapshot.limit(0), log.limit(0)).count() == 0
