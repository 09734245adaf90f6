"""Batch flows that write tables: rejected rows go to a quarantine table, the
quality gate stops a run before it writes anything, and silver gets each result
as one new complete version."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import merge as mg
from tidewater.operators.changes import reject_invalid
from tidewater.operators.quality import STANDARD_SUITE, enforce_gate, failed_checks, quality_report
from tidewater.operators.repair import repair_changes
from tidewater.schemas import SILVER_STORED
from tidewater.sources import tables
from tidewater.streaming.silver import silver_table


def set_aside(rejected: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write rejected rows as the next version of a quarantine table, one for
    each run, and return them as written."""
    spark = rejected.sparkSession
    newest = tables.latest_version(spark, quarantine_dir)
    version = 0 if newest is None else newest + 1
    tables.write_version(rejected, quarantine_dir, version)
    return tables.read_version(spark, quarantine_dir, version)


def merge_batch(changes: DataFrame, silver_dir: str, quarantine_dir: str | None = None, gate: bool = False) -> int:
    """Merge a batch of changes into the silver table and write the result as
    its next version, whose number is returned.

    With ``gate`` a failed quality check raises `QualityGateError` before any
    write. Changes that can't be applied go to the quarantine table if one is
    named. Merging the same batch again changes no row. A table that a stream
    keeps numbers its versions by batch and is not for this function."""
    spark = changes.sparkSession
    if gate:
        enforce_gate(quality_report(changes))
    stored = tables.read_table(spark, silver_dir, SILVER_STORED)
    accepted, rejected = reject_invalid(changes)
    if quarantine_dir:
        set_aside(rejected, quarantine_dir)
    version = tables.latest_version(spark, silver_dir) + 1
    tables.write_version(mg.apply_changes(stored, accepted), silver_dir, version)
    return version


def load_clean(changes: DataFrame, silver_dir: str, quarantine_dir: str) -> int:
    """Merge the changes that pass every quality check into silver as its next
    version, whose number is returned; the others go to the quarantine table
    with the checks that they fail (`failed_checks`). So one bad row doesn't stop
    the flow. If the suite fails even on the clean rows, as it does when a column
    is missing, `QualityGateError` is raised and silver stays as it was."""
    present = tuple(c for c in STANDARD_SUITE if c.column in changes.columns)
    checked = changes.withColumn("failed_checks", failed_checks(present))
    set_aside(checked.filter(F.size("failed_checks") > 0), quarantine_dir)
    return merge_batch(checked.filter(F.size("failed_checks") == 0).drop("failed_checks"), silver_dir, gate=True)


def repair_silver(log: DataFrame, silver_dir: str, repairs_dir: str) -> DataFrame:
    """Find the sales that silver holds otherwise than their last change in the
    log says, and write silver with them put right as its next version. The
    changes made are written to their own table and returned. A second run finds
    nothing."""
    spark = log.sparkSession
    stored = tables.read_table(spark, silver_dir, SILVER_STORED)
    repairs = set_aside(repair_changes(mg.visible(stored), log), repairs_dir)
    tables.write_version(mg.merge_winners(stored, repairs), silver_dir, tables.latest_version(spark, silver_dir) + 1)
    return repairs


def rebuild_silver(log: DataFrame, root: str) -> tuple[str, str]:
    """Build silver anew from the whole change log and give it a new stream
    checkpoint. Returns both folders.

    Both lie in a fresh folder under ``root``. One row of the table `current`
    names them, so readers and streams change from the old pair to the new one
    at once; a rebuild that fails leaves the old pair in place."""
    spark = log.sparkSession
    fresh = f"{root.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    pair = (f"{fresh}/silver", f"{fresh}/checkpoint")
    silver_table(pair[0]).create(mg.apply_changes(spark.createDataFrame([], SILVER_STORED), log))
    pointer = f"{root.rstrip('/')}/current"
    newest = tables.latest_version(spark, pointer)
    row = spark.createDataFrame([pair], "silver_dir string, checkpoint string")
    tables.write_version(row, pointer, 0 if newest is None else newest + 1)
    return pair


def current_silver(spark: SparkSession, root: str) -> tuple[str, str]:
    """Silver's folder and stream checkpoint after the last rebuild."""
    row = tables.read_table(spark, f"{root.rstrip('/')}/current").first()
    return row["silver_dir"], row["checkpoint"]
