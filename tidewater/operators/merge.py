"""The CDC merge: applying changes to a keyed current-state table.

Silver is stored with the order of the change that set each row
(`_seq_modified`, `_seq_file`) and with tombstones (`_deleted`), so a change
older than the stored state is ignored and a late change cannot revive a
deleted key. Rows loaded from an existing snapshot carry a null order, which
ranks below every change.

Per key the latest valid change decides: c or u replaces all the key's rows
by one row holding the change's values, d removes them. Keys without a change
keep their rows untouched, repeated and null keys included. The merge is an
anti-join plus a union; Spark chooses the join by the size of the changes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_upsert
from tidewater.operators.changes import latest_changes
from tidewater.schemas import SALE_FIELDS, SILVER_COLUMNS, SILVER_STORED

SEQ_COLUMNS = ["_seq_modified", "_seq_file"]
STORED_COLUMNS = [f.name for f in SILVER_STORED.fields]


def null_safe_filter_join(df: DataFrame, keys_df: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Semi or anti join of ``df`` against the key columns of ``keys_df``,
    matching null-safely (a null key equals a null key)."""
    renamed = keys_df.select(*[F.col(c).alias(f"_key_{i}") for i, c in enumerate(cols)])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(renamed[f"_key_{i}"]) for i, c in enumerate(cols)])
    return df.join(renamed, cond, how)


def to_stored(silver: DataFrame) -> DataFrame:
    """A plain silver table (the ten visible columns) in stored form: no
    change order, no tombstones."""
    return silver.select(
        *[F.col(c) for c in SILVER_COLUMNS],
        F.lit(None).cast("timestamp").alias("_seq_modified"),
        F.lit(None).cast("string").alias("_seq_file"),
        F.lit(False).alias("_deleted"),
    )


def visible(stored: DataFrame) -> DataFrame:
    """The rows readers see: tombstones hidden, order columns dropped."""
    return stored.filter(~F.col("_deleted")).select(*SILVER_COLUMNS)


def winning_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: str = "sale_id",
    target_has_order: bool = True,
) -> DataFrame:
    """Latest valid change per key that is newer than the key's stored
    state. Output columns: the change log's columns."""
    latest = latest_changes(changes, key=key)
    if not target_has_order:
        return latest
    keys = latest.select(key)
    stored_order = (
        stored.filter(F.col("_seq_modified").isNotNull())
        .join(keys, key, "left_semi")
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in SEQ_COLUMNS])).alias("_stored_order"))
    )
    change_order = F.struct(F.col("_source_modified").alias("_seq_modified"), F.col("_source_file").alias("_seq_file"))
    return (
        latest.join(stored_order, key, "left")
        .filter(F.col("_stored_order").isNull() | (change_order > F.col("_stored_order")))
        .drop("_stored_order")
    )


def changes_to_stored(winners: DataFrame, clock: Column | None = None, source: str = "bronze") -> DataFrame:
    """Rows a winning change writes: a live row for c or u, a tombstone for
    d, both carrying the change's order."""
    return winners.select(
        *[F.col(c) for c in SALE_FIELDS],
        F.col("cdc_op"),
        F.col("_ingested_at"),
        (clock if clock is not None else F.current_timestamp()).alias("_processed_at"),
        F.lit(source).alias("_source"),
        F.col("_source_modified").alias("_seq_modified"),
        F.col("_source_file").alias("_seq_file"),
        (~is_upsert("cdc_op")).alias("_deleted"),
    )


def merge_winners(stored: DataFrame, winners: DataFrame, key: str = "sale_id", clock: Column | None = None) -> DataFrame:
    """The stored table after applying winning changes."""
    win_keys = winners.select(key)
    kept = stored.join(win_keys, key, "left_anti")
    return kept.unionByName(changes_to_stored(winners, clock))


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: str = "sale_id",
    clock: Column | None = None,
    target_has_order: bool = True,
) -> DataFrame:
    """Merge a batch of changes into a stored silver table and return the new
    stored table (tombstones included)."""
    winners = winning_changes(stored, changes, key, target_has_order)
    return merge_winners(stored, winners, key, clock)


def cdc_merge(target: DataFrame, changes: DataFrame, key: str = "sale_id", clock: Column | None = None) -> DataFrame:
    """Merge a change log into a plain current-state table in one batch and
    return the visible result: the ten silver columns."""
    stored = apply_changes(to_stored(target), changes, key, clock, target_has_order=False)
    return visible(stored)


def merge_parts(target: DataFrame, changes: DataFrame, key: str = "sale_id") -> dict[str, DataFrame]:
    """The merge split into its clauses, for inspection:

    - ``update``: keys present in the target whose latest change is c or u,
      with the change's six values and op;
    - ``delete``: keys present in the target whose latest change is d, with
      the number of target rows they remove;
    - ``insert``: keys absent from the target whose latest change is c or u.
    """
    latest = latest_changes(changes, key=key)
    image = [F.col(c) for c in SALE_FIELDS] + [F.col("cdc_op")]
    present = target.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("removed_rows"))
    upserts = latest.filter(is_upsert("cdc_op"))
    return {
        "update": upserts.join(present.select(key), key, "left_semi").select(*image),
        "delete": latest.filter(F.col("cdc_op") == "d").join(present, key, "inner").select(key, "removed_rows"),
        "insert": upserts.join(present.select(key), key, "left_anti").select(*image),
    }


def merge_deltas_from_winners(stored: DataFrame, winners: DataFrame, key: str = "sale_id") -> DataFrame:
    """Signed rows of a merge: -1 for every live stored row of a winning key
    (its old image, read from the target because updates carry no before
    image) and +1 for each new live image."""
    win_keys = winners.select(key)
    old = (
        stored.filter(~F.col("_deleted"))
        .join(win_keys, key, "left_semi")
        .select(F.lit(-1).alias("sign"), *[F.col(c) for c in SALE_FIELDS])
    )
    new = winners.filter(is_upsert("cdc_op")).select(F.lit(1).alias("sign"), *[F.col(c) for c in SALE_FIELDS])
    return old.unionByName(new)


def merge_deltas(target: DataFrame, changes: DataFrame, key: str = "sale_id") -> DataFrame:
    """Signed rows of merging ``changes`` into a plain target table. The
    target rows minus the -1 rows plus the +1 rows equal the merged table on
    the six sale fields, as multisets."""
    stored = to_stored(target)
    winners = winning_changes(stored, changes, key, target_has_order=False)
    return merge_deltas_from_winners(stored, winners, key)


def keyed_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows of ``target`` whole by ``source`` rows and insert
    the rest; keys match null-safely and no target row is ever deleted."""
    kept = null_safe_filter_join(target, source, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))
