"""Tables kept as a base and the segments appended since.

A micro-batch appends only the rows it changed, as one segment; reading joins
the newest base with its segments. Every tenth segment, the first included,
all are folded into a new base, which changes no row that readers see. So what
a batch writes follows the batch, and what a reader opens stays at one base
and a few segments however long the stream runs.

Segment and base are written as complete versions, numbered by batch. A
replayed batch finds the ones it has already written and skips them. Reading
``below`` a batch gives the table as it stood before that batch."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.changes import latest_per_key
from tidewater.operators.merge import keyed_upsert
from tidewater.sources import tables

SEGMENT = "_segment"


def replace_rows(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Segments hold whole rows: per key (nulls equal) the newest segment's row
    replaces all older ones."""

    def resolve(base: DataFrame, segments: DataFrame) -> DataFrame:
        return keyed_upsert(base, latest_per_key(segments, list(keys), [F.col(SEGMENT)]), list(keys))

    return resolve


@dataclass
class SegmentedTable:
    """``resolve`` turns base rows and segment rows (with their batch number in
    `_segment`) into the table's rows. ``cluster_by`` orders the files of a
    folded base; ``on_fold`` drops from its rows what no later batch needs."""

    folder: str
    schema: T.StructType
    resolve: Callable[[DataFrame, DataFrame], DataFrame]
    cluster_by: str | None = None
    on_fold: Callable[[DataFrame], DataFrame] | None = None
    fold_every: int = 10
    target_file_bytes: int = 256 * 1024 * 1024

    def exists(self, spark: SparkSession) -> bool:
        return tables.has_table(spark, self.folder)

    def create(self, rows: DataFrame) -> None:
        """Start the table from ``rows`` unless it exists."""
        if not self.exists(rows.sparkSession):
            tables.write_version(tables.conform(rows, self.schema), self.folder, 0)

    def segments_folder(self, base: int) -> str:
        return f"{self.folder.rstrip('/')}_segments/after={base:020d}"

    def segments(self, spark: SparkSession, base: int, below: int | None = None) -> dict[int, str]:
        found = tables.complete_versions(spark, self.segments_folder(base))
        return {v: path for v, path in found.items() if below is None or v < below}

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all segments still kept, one for each applied batch."""
        bases = tables.complete_versions(spark, self.folder)
        return sorted(v for base in bases for v in self.segments(spark, base))

    def _rows(self, spark: SparkSession, base: int, below: int | None) -> DataFrame:
        rows = tables.read_version(spark, self.folder, base, self.schema)
        segments = self.segments(spark, base, below)
        if not segments:
            return rows
        schema = T.StructType([*self.schema.fields, T.StructField(SEGMENT, T.LongType())])
        return self.resolve(rows, spark.read.schema(schema).parquet(*segments.values()))

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        base = tables.latest_version(spark, self.folder, below)
        if base is None:
            raise FileNotFoundError(f"no complete table version at {self.folder}")
        return self._rows(spark, base, below)

    def append(self, rows: DataFrame, version: int) -> None:
        """Write the rows that batch ``version`` changed, then fold if due."""
        spark = rows.sparkSession
        base = tables.latest_version(spark, self.folder, below=version)
        segment = tables.conform(rows, self.schema).withColumn(SEGMENT, F.lit(version).cast("long"))
        tables.write_version(segment, self.segments_folder(base), version)
        if base == 0 or len(self.segments(spark, base, version + 1)) >= self.fold_every:
            self._fold(spark, base, version)

    def _fold(self, spark: SparkSession, base: int, version: int) -> None:
        rows = tables.conform(self._rows(spark, base, version + 1), self.schema)
        if self.on_fold:
            rows = self.on_fold(rows)
        if self.cluster_by:
            size = tables.folder_bytes(spark, tables.version_folder(spark, self.folder, base))
            size += tables.folder_bytes(spark, self.segments_folder(base))
            files = max(1, math.ceil(size / self.target_file_bytes))
            rows = rows.repartitionByRange(files, self.cluster_by).sortWithinPartitions(self.cluster_by)
        tables.write_version(rows, self.folder, version)

    def segment_bytes(self, spark: SparkSession, version: int) -> int:
        """Bytes of the segment that batch ``version`` appended."""
        base = tables.latest_version(spark, self.folder, below=version)
        return tables.folder_bytes(spark, self.segments(spark, base)[version])

    def fold_bytes(self, spark: SparkSession, version: int) -> int:
        """Bytes of the base that batch ``version`` folded, 0 if it did not."""
        folder = tables.version_folder(spark, self.folder, version)
        return tables.folder_bytes(spark, folder) if folder else 0
