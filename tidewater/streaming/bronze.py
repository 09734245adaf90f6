"""Landing to bronze: each landing file read once, parsed with the fixed
envelope schema, flattened, typed, stamped with the ingest batch time and
appended to bronze with Spark's exactly-once file sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.envelope import first_versions, parse_envelopes, to_bronze
from tidewater.sources import tables
from tidewater.streaming.sources import start


def bronze_rows(files: DataFrame) -> DataFrame:
    """Bronze change rows from landing files (batch or stream)."""
    return to_bronze(parse_envelopes(files))


@dataclass
class ListingIngest:
    """foreachBatch handler for a listing that may repeat a path, because files
    are listed again or overwritten later. Of each path it takes the
    earliest-modified version in the first batch that holds it. Paths taken
    before are found in the table itself, whose `_source_file` column is all that
    is read of it.

    Every batch is one complete version of an append table (read them together
    with `tables.read_all_versions`), so a replayed batch is not written twice."""

    table_dir: str
    rows: Callable[[DataFrame], DataFrame] = bronze_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        if batch.isEmpty():
            return
        files = first_versions(batch)
        before = [path for v, path in tables.complete_versions(spark, self.table_dir).items() if v < version]
        if before:
            taken = spark.read.parquet(*before).select("_source_file")
            files = files.join(taken, F.col("path") == F.col("_source_file"), "left_anti")
        tables.write_version(self.rows(files), self.table_dir, version)


def start_listing_ingest(listing: DataFrame, job: ListingIngest, checkpoint: str, trigger_seconds: int = 10,
                         available_now: bool = False):
    """Run ``job`` on every micro-batch of a landing listing."""
    return start(listing.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint), trigger_seconds, available_now)


def start_bronze_append(rows: DataFrame, bronze_dir: str, checkpoint: str, trigger_seconds: int = 10,
                        available_now: bool = False):
    """Append a stream of change rows to the bronze folder. The file sink
    commits each batch in its metadata log, so readers see only committed
    batches and a replayed batch is not written twice."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_dir)
    )
    return start(writer, trigger_seconds, available_now)


def start_bronze_ingest(listing: DataFrame, bronze_dir: str, checkpoint: str, trigger_seconds: int = 10,
                        available_now: bool = False):
    """Landing files that a stream delivers once each to the bronze table."""
    return start_bronze_append(bronze_rows(listing), bronze_dir, checkpoint, trigger_seconds, available_now)
