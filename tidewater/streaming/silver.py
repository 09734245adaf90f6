"""Bronze to silver, with gold kept in the same micro-batch.

Silver and gold are tables of a base and appended segments. Every non-empty
micro-batch of the change stream is evaluated once (persisted), optionally
gated by the quality suite, and reduced to one change per key, which is appended
to silver as segment `batch_id + 1`. Readers and folds take each sale's latest
change in source order, so a batch needn't read silver. Only gold must know what
a batch replaces: with it, the changes that win over silver's state are found
first, and what they add to and take from each customer's and each day's metrics
is appended to gold under the same number. So a batch writes what it changed,
not the tables.

A replayed batch finds its segments complete and skips them. A crash between
the silver and the gold write is repaired by the replay, since all it writes is
computed from silver as it stood before the batch."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import is_valid_change
from tidewater.operators import merge as mg
from tidewater.operators import metrics as mt
from tidewater.operators.numbering import row_numbers
from tidewater.operators.changes import first_per_op_changes, latest_changes, latest_per_key, source_order, valid_changes
from tidewater.operators.quality import QualityGateError, first_failing_group, gate_summary, quality_report
from tidewater.schemas import BRONZE, GOLD_COLUMNS, SILVER_STORED
from tidewater.sources import tables
from tidewater.sources.segments import SEGMENT, SegmentedTable, replace_rows
from tidewater.streaming.sources import start

BATCH_LOG = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("batch_ingested_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("key_count", T.LongType()),
    ]
)


TRAFFIC = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("change_rows", T.LongType()),
        T.StructField("change_bytes", T.LongType()),
        T.StructField("segment_bytes", T.LongType()),
        T.StructField("fold_bytes", T.LongType()),
    ]
)


def _components_schema(group: str, group_type: T.DataType) -> T.StructType:
    kinds = {"revenue_exact": T.DecimalType(38, 10), "revenue_inexact": T.DoubleType()}
    fields = [T.StructField(group, group_type), T.StructField("_aggregated_at", T.TimestampType())]
    return T.StructType(fields + [T.StructField(c, kinds.get(c, T.LongType())) for c in mt.COMPONENTS])


def latest_sales(base: DataFrame, segments: DataFrame) -> DataFrame:
    """Per sale the latest change in source order, whichever batch brought it.
    Rows without an order, as those of a snapshot, rank below every change. Only
    segments can replace them: a base never holds a sale both with and without one."""
    has_order = F.col("_seq_modified").isNotNull()
    changed = base.filter(has_order).unionByName(segments.drop(SEGMENT))
    latest = latest_per_key(changed, ["sale_id"], source_order("_seq_modified", "_seq_file"))
    return base.filter(~has_order).join(segments.select("sale_id"), "sale_id", "left_anti").unionByName(latest)


def silver_table(folder: str, first_per_op: bool = False, **options) -> SegmentedTable:
    """Silver in stored form. Segments hold changes, tombstones included. Under
    the first-per-op rule a newer segment's row always replaces older ones, since
    an earlier change that comes later takes the place of a kept one."""
    return SegmentedTable(folder, SILVER_STORED, replace_rows("sale_id") if first_per_op else latest_sales, **options)


def kept_changes_folder(silver_dir: str) -> str:
    """Where a first-per-op merge stores the changes that it keeps."""
    return silver_dir.rstrip("/") + "_kept_changes"


def metrics_table(folder: str, group: str, group_type: T.DataType, **options) -> SegmentedTable:
    """Metric components per group. Segments hold what a batch adds to them, so
    reading sums; groups left without rows go."""

    def resolve(base: DataFrame, segments: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in mt.COMPONENTS]
        rows = base.unionByName(segments.drop(SEGMENT)).groupBy(group)
        return rows.agg(F.max("_aggregated_at").alias("_aggregated_at"), *sums).filter(F.col("row_count") > 0)

    return SegmentedTable(folder, _components_schema(group, group_type), resolve, cluster_by=group, **options)


def gold_table(folder: str, **options) -> SegmentedTable:
    return metrics_table(folder, "customer_id", T.StringType(), **options)


def daily_table(folder: str, **options) -> SegmentedTable:
    return metrics_table(folder, "sale_date", T.DateType(), **options)


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver rows after the last complete batch."""
    first_per_op = tables.has_table(spark, kept_changes_folder(silver_dir))
    return mg.visible(silver_table(silver_dir, first_per_op).read(spark))


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    components = gold_table(gold_dir).read(spark)
    return mt.finalize_metrics(components, ["customer_id", "_aggregated_at"]).select(*GOLD_COLUMNS)


def read_daily(spark: SparkSession, daily_dir: str) -> DataFrame:
    return mt.finalize_metrics(daily_table(daily_dir).read(spark), ["sale_date"])


def read_traffic(spark: SparkSession, traffic_dir: str) -> DataFrame:
    """For each micro-batch the size of its changes as JSON text, the bytes of the
    segment and of the folded base that it wrote to silver (0 without a fold), and
    how many bytes it wrote for each byte of changes."""
    written = F.col("segment_bytes") + F.col("fold_bytes")
    return tables.read_all_versions(spark, traffic_dir, TRAFFIC).withColumn("amplification", written / F.col("change_bytes"))


@dataclass
class SilverMerge:
    """foreachBatch handler merging change batches into silver and keeping
    gold tables current from the merge's signed rows.

    ``dedup="first_per_op"`` applies the first-per-op rule: only the
    first change (in source order) of each (key, op) pair is ever kept; the
    kept changes are stored beside silver so the rule holds across batches
    and restarts. ``fold_every`` is that of the tables.

    ``log_dir`` gets a row for each ingest batch, ``traffic_dir`` one for each
    micro-batch with what it read and wrote (see `read_traffic`)."""

    silver_dir: str
    gold_dir: str | None = None
    daily_dir: str | None = None
    log_dir: str | None = None
    traffic_dir: str | None = None
    dedup: str = "latest"
    gate: bool = False
    gate_report_dir: str | None = None
    fold_every: int = 10

    @property
    def _options(self) -> dict:
        return {"fold_every": self.fold_every}

    @cached_property
    def silver(self) -> SegmentedTable:
        return silver_table(self.silver_dir, self.dedup == "first_per_op", **self._options)

    @cached_property
    def kept(self) -> SegmentedTable:
        return SegmentedTable(kept_changes_folder(self.silver_dir), BRONZE, replace_rows("sale_id", "cdc_op"), **self._options)

    @cached_property
    def gold(self) -> SegmentedTable | None:
        return gold_table(self.gold_dir, **self._options) if self.gold_dir else None

    @cached_property
    def daily(self) -> SegmentedTable | None:
        return daily_table(self.daily_dir, **self._options) if self.daily_dir else None

    def prepare(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Create silver (from ``initial``, a plain silver table, or empty),
        and gold tables matching it, unless they exist."""
        self.silver.create(mg.to_stored(initial) if initial is not None else spark.createDataFrame([], SILVER_STORED))
        sales = mg.visible(self.silver.read(spark))
        for table, rows, group in self._metrics(sales):
            if not table.exists(spark):
                table.create(mt.metric_components(rows, [group]).withColumn("_aggregated_at", F.current_timestamp()))
        if self.dedup == "first_per_op":
            self.kept.create(spark.createDataFrame([], BRONZE))

    def _metrics(self, sales: DataFrame) -> list[tuple[SegmentedTable, DataFrame, str]]:
        found = [(self.gold, sales, "customer_id")] if self.gold else []
        return found + ([(self.daily, mt.with_sale_date(sales), "sale_date")] if self.daily else [])

    def _gate(self, batch: DataFrame, version: int):
        """The first ingest batch (by `_ingested_at`) inside this micro-batch
        that fails a check, with its report written beside silver; None when
        all pass."""
        first_bad = first_failing_group(batch, "_ingested_at")
        if first_bad is None:
            return None
        failed_rows = batch.filter(F.col("_ingested_at") == F.lit(first_bad))
        report = quality_report(failed_rows)
        if self.gate_report_dir:
            tables.write_version(report, self.gate_report_dir, version)
        return first_bad, gate_summary(report).first()["failed_checks"]

    def _first_per_op_winners(self, spark: SparkSession, batch: DataFrame, version: int) -> DataFrame:
        firsts = first_per_op_changes(batch)
        before = mg.null_safe_filter_join(self.kept.read(spark, below=version), firsts, ["sale_id", "cdc_op"], "left_semi")
        self.kept.append(first_per_op_changes(before.unionByName(firsts)), version)
        kept = self.kept.read(spark, below=version + 1).join(firsts.select("sale_id").distinct(), "sale_id", "left_semi")
        return latest_per_key(kept, ["sale_id"], source_order())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        cached = batch.persist()
        try:
            if cached.isEmpty():
                return
            failure = self._gate(cached, version) if self.gate else None
            if failure is None:
                self._merge(spark, cached, version)
                return
            passed = cached.filter(F.col("_ingested_at") < F.lit(failure[0]))
            if not passed.isEmpty():
                self._merge(spark, passed, version)
            raise QualityGateError(f"quality gate failed at ingest batch {failure[0]}: checks {failure[1]}")
        finally:
            cached.unpersist()

    def _merge(self, spark: SparkSession, batch: DataFrame, version: int) -> None:
        if self.dedup == "first_per_op" or self.gold or self.daily:
            self._merge_winners(spark, batch, version)
        else:
            self.silver.append(mg.changes_to_stored(latest_changes(batch)), version)
        if self.log_dir:
            self._log(spark, batch, version)
        if self.traffic_dir:
            self._note_traffic(spark, batch, version)

    def _merge_winners(self, spark: SparkSession, batch: DataFrame, version: int) -> None:
        # Silver is scanned once, for the rows of the batch's keys.
        keys = valid_changes(batch).select("sale_id").distinct()
        before = self.silver.read(spark, below=version).join(keys, "sale_id", "left_semi").persist()
        if self.dedup == "first_per_op":
            winners = self._first_per_op_winners(spark, batch, version).persist()
        else:
            winners = mg.winning_changes(before, batch).persist()
        try:
            self.silver.append(mg.changes_to_stored(winners), version)
            for table, deltas, group in self._metrics(mg.merge_deltas_from_winners(before, winners)):
                changed = mt.metric_components(deltas, [group], sign="sign")
                table.append(changed.withColumn("_aggregated_at", F.current_timestamp()), version)
        finally:
            winners.unpersist()
            before.unpersist()

    def _note_traffic(self, spark: SparkSession, batch: DataFrame, version: int) -> None:
        as_text = F.octet_length(F.to_json(F.struct(*batch.columns))).cast("long")
        sizes = {"segment_bytes": self.silver.segment_bytes(spark, version), "fold_bytes": self.silver.fold_bytes(spark, version)}
        read = batch.agg(F.count("*").alias("change_rows"), F.coalesce(F.sum(as_text), F.lit(0)).alias("change_bytes"))
        row = read.select(F.lit(version).alias("batch"), "*", *[F.lit(n).alias(c) for c, n in sizes.items()])
        tables.write_version(tables.conform(row, TRAFFIC), self.traffic_dir, version)

    def _log(self, spark: SparkSession, batch: DataFrame, version: int) -> None:
        logged = 0
        if tables.latest_version(spark, self.log_dir, below=version) is not None:
            logged = tables.read_table(spark, self.log_dir, BATCH_LOG, below=version).agg(F.max("batch_no")).first()[0] + 1
        per_batch = batch.groupBy(F.col("_ingested_at").alias("batch_ingested_at")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.when(is_valid_change(), F.col("sale_id"))).alias("key_count"),
        )
        numbered = row_numbers(per_batch, "batch_ingested_at", name="batch_no", start=logged)
        tables.write_version(numbered.select(*BATCH_LOG.fieldNames()), self.log_dir, version)


def start_silver_merge(changes: DataFrame, job: SilverMerge, checkpoint: str, trigger_seconds: int = 10,
                       available_now: bool = False):
    """Run ``job`` on every micro-batch of the change stream."""
    writer = changes.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return start(writer, trigger_seconds, available_now)
