"""Reducing a change log to one change per key.

A key's changes are ordered by the source modification time of their landing
file, then its path. Rows of one file are copies of one change: they count
once and keep their earliest ingest time. Reduction is an aggregation
(`max_by` over an ordering struct), so Spark combines map-side before the
shuffle and a key holding a large share of the log never lands whole in one
task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_valid_change, op_priority


def source_order(modified="_source_modified", file="_source_file", ingested="_ingested_at") -> list[Column]:
    """Ordering of a change log: source time, then file path; among copies
    of one file the earliest ingest ranks highest."""
    return [F.col(modified), F.col(file), -F.unix_micros(F.col(ingested))]


def sequence_order(seq="seq", op="cdc_op") -> list[Column]:
    """Ordering by an explicit sequence number; on equal sequence d beats u,
    which beats c."""
    return [F.col(seq), op_priority(op)]


def valid_changes(df: DataFrame, key="sale_id", op="cdc_op") -> DataFrame:
    """Rows a merge can apply: non-null key and an op of exactly c, u or d."""
    return df.filter(is_valid_change(key, op))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that is largest in ``order``, all columns
    kept. Ties beyond ``order`` keep any one of the tied rows.

    The keys stay grouping columns, so a join on them needs no new shuffle, and
    where only the keys are asked for the rows aren't carried along."""
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    ranked = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("_latest"))
    return ranked.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that is smallest in ``order``."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    ranked = df.groupBy(*keys).agg(F.min_by(payload, F.struct(*order)).alias("_first"))
    return ranked.select("_first.*")


def latest_changes(df: DataFrame, key="sale_id", op="cdc_op", order: list[Column] | None = None) -> DataFrame:
    """The latest valid change per key, deletes included."""
    return latest_per_key(valid_changes(df, key, op), [key], order or source_order())


def first_per_op_changes(df: DataFrame, key="sale_id", op="cdc_op", order: list[Column] | None = None) -> DataFrame:
    """The first-per-op dedup rule: only the first change of each
    (key, op) pair survives, so a second update or a re-create is lost. Of
    copies of one file the earliest ingested counts.
    Returns the surviving changes, still several per key."""
    return first_per_key(valid_changes(df, key, op), [key, op], order or [F.col("_source_modified"), F.col("_source_file"), F.col("_ingested_at")])


def reject_invalid(df: DataFrame, key="sale_id", op="cdc_op") -> tuple[DataFrame, DataFrame]:
    """Split a change log into (accepted, rejected). Rejected rows keep all
    columns and gain `reject_reason`: null_key, else unknown_op. Together the
    two outputs hold every input row exactly once."""
    valid = is_valid_change(key, op)
    accepted = df.filter(valid)
    rejected = df.filter(~valid).withColumn(
        "reject_reason", F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("unknown_op"))
    )
    return accepted, rejected
