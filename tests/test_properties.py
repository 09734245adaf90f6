"""Properties of the merge and the incremental metrics on small generated
change logs: any split into batches gives the one-shot result, and metrics
maintained from signed rows equal metrics recomputed from silver."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import rows_of_spark
from tidewater.operators import merge as mg
from tidewater.operators import metrics as mt
from tidewater.schemas import BRONZE, SILVER

T0 = datetime(2026, 3, 1)
GOLD = ["customer_id", "total_orders", "total_revenue", "avg_order_value"]

change = st.tuples(
    st.sampled_from(["S1", "S2", "S3", "S4", None]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["c", "u", "d", "x"]),
    st.one_of(st.none(), st.integers(-2, 5)),
    st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.25, 19.99, float("nan")])),
    st.integers(0, 20),
)


def log_df(spark, rows):
    data = [(k, c, "P1", "2026-03-01 10:00:00", q, p, op, T0 + timedelta(seconds=i), f"f{mod:02d}-{i}", T0 + timedelta(minutes=mod))
            for i, (k, c, op, q, p, mod) in enumerate(rows)]
    return spark.createDataFrame(data, BRONZE)


SNAPSHOT = [("S1", "C1", "P1", "t", 2, 3.0, "c", T0, T0, "bronze"), ("S1", "C2", "P1", "t", 1, 1.5, "u", T0, T0, "bronze"),
            ("S3", "C2", "P1", "t", None, 4.0, "c", T0, T0, "bronze"), (None, "C1", "P1", "t", 1, 1.0, "c", T0, T0, "bronze")]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(change, min_size=1, max_size=12), st.integers(1, 4))
def test_batching_and_incremental_metrics(spark, rows, n_batches):
    snapshot = spark.createDataFrame(SNAPSHOT, SILVER)
    log = log_df(spark, rows)
    one_shot = mg.cdc_merge(snapshot, log)
    stored = mg.to_stored(snapshot)
    gold = mt.metric_components(snapshot, ["customer_id"])
    for b in range(n_batches):
        part = log_df(spark, rows).filter(f"pmod(hash(_source_file), {n_batches}) = {b}")
        winners = mg.winning_changes(stored, part)
        deltas = mg.merge_deltas_from_winners(stored, winners)
        gold = mt.combine_components(gold, mt.metric_components(deltas, ["customer_id"], sign="sign"), ["customer_id"])
        stored = mg.merge_winners(stored, winners)
        stored = spark.createDataFrame(stored.collect(), stored.schema)
        gold = spark.createDataFrame(gold.collect(), gold.schema)
    cols = ["sale_id", "customer_id", "quantity", "price", "cdc_op"]
    assert rows_of_spark(mg.visible(stored), cols) == rows_of_spark(one_shot, cols)
    recomputed = mt.customer_metrics(one_shot)
    assert rows_of_spark(mt.finalize_metrics(gold, ["customer_id"]), GOLD) == rows_of_spark(recomputed, GOLD)
