"""Stateful streaming operators for insert-only flows, kept in the
checkpoint's state store: the first-row dedup on (key, op) and running
per-customer totals over an insert-only stream, both upserted into
tables from `foreachBatch`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import is_upsert
from tidewater.functions.money import revenue_terms
from tidewater.operators import merge as mg
from tidewater.operators import metrics as mt
from tidewater.sources.segments import SegmentedTable, replace_rows
from tidewater.streaming.silver import gold_table
from tidewater.streaming.sources import start

PAIR_COMPONENTS = [c for c in mt.COMPONENTS if c != "orders"]


def first_rows_per_pair(changes: DataFrame, keys=("sale_id", "cdc_op"), order="_ingested_at") -> DataFrame:
    """Streaming aggregation keeping, per key pair (nulls equal), the row
    with the smallest ``order`` seen so far. In update mode only pairs seen
    in a batch are emitted; a pair's row changes only if an earlier row
    arrives late."""
    payload = F.struct(*[F.col(c) for c in changes.columns])
    return changes.groupBy(*keys).agg(F.min_by(payload, F.col(order)).alias("_first")).select("_first.*")


@dataclass
class UpsertSink:
    """foreachBatch sink appending each non-empty batch to a table whose rows
    are replaced by key."""

    table: SegmentedTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                self.table.append(batch, batch_id + 1)
        finally:
            batch.unpersist()


def pair_table(folder: str, schema: T.StructType) -> SegmentedTable:
    """Rows replaced by sale and op."""
    return SegmentedTable(folder, schema, replace_rows("sale_id", "cdc_op"))


def start_stream_dedup(changes: DataFrame, out_dir: str, checkpoint: str, trigger_seconds: int = 10,
                       available_now: bool = False):
    """Let only the first row of each (sale_id, cdc_op) through, for the
    life of the checkpoint, into the table at ``out_dir``."""
    spark = changes.sparkSession
    firsts = first_rows_per_pair(changes)
    table = pair_table(out_dir, changes.schema)
    table.create(spark.createDataFrame([], changes.schema))
    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(UpsertSink(table))
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, trigger_seconds, available_now)


def pair_totals(changes: DataFrame) -> DataFrame:
    """Streaming aggregation of cumulative revenue components per
    (customer, sale) over creates and updates, every row counting as an
    insert."""
    terms = revenue_terms("quantity", "price")
    ups = changes.filter(is_upsert("cdc_op"))
    aggs = [F.count(F.lit(1)).alias("row_count")] + [F.sum(t).alias(n) for n, t in terms.items()]
    return ups.groupBy("customer_id", "sale_id").agg(*aggs)


@dataclass
class RunningMetricsSink:
    """Turns emitted cumulative pair totals into deltas against the stored
    pairs and appends them to gold; nothing retracts."""

    pairs: SegmentedTable
    gold: SegmentedTable

    def __call__(self, emitted: DataFrame, batch_id: int) -> None:
        spark = emitted.sparkSession
        version = batch_id + 1
        emitted = emitted.persist()
        try:
            if emitted.isEmpty():
                return
            keys = ["customer_id", "sale_id"]
            before = mg.null_safe_filter_join(self.pairs.read(spark, below=version), emitted, keys, "left_semi")
            # A pair's change is its new total less its stored one.
            signed = emitted.withColumn("orders", F.col("sale_id").isNotNull().cast("long")).unionByName(
                before.select(*keys, *[(-F.col(c)).alias(c) for c in PAIR_COMPONENTS], (-F.col("sale_id").isNotNull().cast("long")).alias("orders")))
            delta = signed.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in mt.COMPONENTS])
            self.gold.append(delta.withColumn("_aggregated_at", F.current_timestamp()), version)
            self.pairs.append(emitted, version)
        finally:
            emitted.unpersist()


def start_running_metrics(changes: DataFrame, gold_dir: str, checkpoint: str, trigger_seconds: int = 30,
                          available_now: bool = False):
    """Running per-customer totals over an insert-only change stream, in
    update mode, upserted into gold. Correct only when nothing is updated or
    deleted."""
    totals = pair_totals(changes)
    pairs = SegmentedTable(gold_dir.rstrip("/") + "_pairs", totals.schema, replace_rows("customer_id", "sale_id"))
    sink = RunningMetricsSink(pairs, gold_table(gold_dir))
    for table in (sink.pairs, sink.gold):
        table.create(changes.sparkSession.createDataFrame([], table.schema))
    writer = totals.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return start(writer, trigger_seconds, available_now)
