"""Silver merge for streams that run for months.

The plain merge keeps a tombstone of every deleted sale and the order of every
row's change for ever, since an older change could still come. With a limit,
changes that come later than that are put aside instead of merged, so what is
older can be forgotten: state follows the sales that exist and the recent
deletes, not all deletes there ever were."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lateness import REACH, ingest_reach, mark_late
from tidewater.operators.merge import SEQ_COLUMNS
from tidewater.schemas import BRONZE
from tidewater.sources import tables
from tidewater.sources.segments import SegmentedTable
from tidewater.streaming.silver import SilverMerge, silver_table


@dataclass
class CutoffMerge(SilverMerge):
    """A `SilverMerge` that sets aside changes whose source time is more than
    ``limit`` before the newest one of all earlier ingest batches.

    Late rows go to a table beside silver, unchanged (`read_late`). Each fold of
    silver drops tombstones and change orders that only late changes could meet.
    The time reached is stored with each batch, so a restart goes on from it.
    The stream must deliver ingest batches in order; a row that comes out of
    order is judged by what has been forgotten by then."""

    limit: timedelta = timedelta(days=1)

    def __post_init__(self):
        if self.dedup != "latest":
            raise ValueError("a first-per-op merge must remember all its changes and takes no limit")

    @property
    def late_dir(self) -> str:
        return self.silver_dir.rstrip("/") + "_late_changes"

    @property
    def reach_dir(self) -> str:
        return self.silver_dir.rstrip("/") + "_reach"

    @cached_property
    def silver(self) -> SegmentedTable:
        return silver_table(self.silver_dir, on_fold=self._forget, **self._options)

    def _reached(self, spark: SparkSession, below: int | None = None) -> tuple[DataFrame, Column]:
        """The last ingest batch so far, and the newest source time before it."""
        reached = spark.createDataFrame([], REACH)
        if tables.latest_version(spark, self.reach_dir, below) is not None:
            reached = tables.read_table(spark, self.reach_dir, REACH, below)
        before = reached.agg(F.max(F.unix_micros("newest_before"))).first()[0]
        return reached, F.timestamp_micros(F.lit(before).cast("long"))

    def _forget(self, rows: DataFrame) -> DataFrame:
        _, before = self._reached(rows.sparkSession)
        old = F.coalesce(F.col("_seq_modified") < before - F.lit(self.limit), F.lit(False))
        kept = rows.filter(~(old & F.col("_deleted")))
        return kept.withColumns({c: F.when(~old, F.col(c)) for c in SEQ_COLUMNS})

    def _merge(self, spark: SparkSession, batch: DataFrame, version: int) -> None:
        reach = ingest_reach(batch, *self._reached(spark, below=version)).persist()
        marked = mark_late(batch, reach, self.limit).persist()
        try:
            tables.write_version(marked.filter("_late").drop("_late"), self.late_dir, version)
            tables.write_version(reach.orderBy(F.desc("_ingested_at")).limit(1), self.reach_dir, version)
            super()._merge(spark, marked.filter("NOT _late").drop("_late"), version)
        finally:
            marked.unpersist()
            reach.unpersist()


def read_late(spark: SparkSession, job: CutoffMerge) -> DataFrame:
    """All changes that came too late, as they came."""
    return tables.read_all_versions(spark, job.late_dir, BRONZE)
