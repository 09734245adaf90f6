"""Data-quality checks over a change table, evaluated in one pass.

Five kinds of check: a column exists (schema only, no scan), is not null, is
in a set, matches a pattern, lies between bounds. Set, pattern and range
checks test only non-null values, so nulls pass them. Matching covers the
whole value, case-sensitive and untrimmed; a NaN counts as above every bound.
There is no tolerance: one failing row fails a check."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.parse import whole_match


@dataclass(frozen=True)
class Check:
    check_type: str
    column: str
    values: tuple = ()
    pattern: str | None = None
    min_value: float | None = None
    max_value: float | None = None


# The suite run on every bronze change table, in report order: op not null
# and valid, the four identifying columns present, key not null, customer
# and product codes well-formed, measures at least 1, source time present.
STANDARD_SUITE = (
    Check("not_null", "cdc_op"),
    Check("in_set", "cdc_op", values=("c", "u", "d")),
    Check("exists", "sale_id"),
    Check("exists", "customer_id"),
    Check("exists", "product_id"),
    Check("exists", "event_ts"),
    Check("not_null", "sale_id"),
    Check("regex", "customer_id", pattern="^C[0-9]+$"),
    Check("regex", "product_id", pattern="^P[0-9]+$"),
    Check("between", "quantity", min_value=1),
    Check("between", "price", min_value=1),
    Check("not_null", "event_ts"),
)


def _body(pattern: str) -> str:
    # The patterns are written with ^ and $ as usual; they are matched
    # against the whole value, so the anchors are implied.
    return pattern.removeprefix("^").removesuffix("$")


def failing(check: Check) -> Column:
    """True for a row that fails ``check`` (never null)."""
    c = F.col(check.column)
    if check.check_type == "not_null":
        bad = c.isNull()
    elif check.check_type == "in_set":
        bad = c.isNotNull() & ~c.isin(*check.values)
    elif check.check_type == "regex":
        bad = c.isNotNull() & ~whole_match(c, _body(check.pattern))
    elif check.check_type == "between":
        ok = F.lit(True)
        if check.min_value is not None:
            ok = ok & (c >= F.lit(check.min_value))
        if check.max_value is not None:
            ok = ok & (c <= F.lit(check.max_value))
        bad = c.isNotNull() & ~ok
    else:
        raise ValueError(f"no row test for check type {check.check_type}")
    return F.coalesce(bad, F.lit(False))


def failed_checks(suite=STANDARD_SUITE) -> Column:
    """The row checks of ``suite`` that a row fails, as an array of texts like
    `between quantity`; empty for a clean row."""
    names = [F.when(failing(chk), F.lit(f"{chk.check_type} {chk.column}")) for chk in suite if chk.check_type != "exists"]
    return F.array_compact(F.array(*names))


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_no", T.IntegerType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)


def check_counts(df: DataFrame, suite=STANDARD_SUITE) -> DataFrame:
    """One aggregation over ``df`` giving, per check, the failing-row and
    non-null counts, as a single row of columns `u{i}` and `n{i}` plus
    `rows`. Checks of missing columns or of type exists are not scanned."""
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, chk in enumerate(suite, start=1):
        if chk.check_type == "exists" or chk.column not in present:
            continue
        aggs.append(F.count_if(failing(chk)).alias(f"u{i}"))
        aggs.append(F.count(F.col(chk.column)).alias(f"n{i}"))
    return df.agg(*aggs)


def quality_report(df: DataFrame, suite=STANDARD_SUITE) -> DataFrame:
    """Report with one row per check: check_no, check_type, column_name,
    element_count, unexpected_count, success. Exists checks carry null
    counts and succeed when the column is present; a check on a missing
    column fails."""
    present = set(df.columns)
    counts = check_counts(df, suite)
    rows = []
    for i, chk in enumerate(suite, start=1):
        if chk.check_type == "exists":
            elem, unexp, ok = F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(chk.column in present)
        elif chk.column not in present:
            elem, unexp, ok = F.col("rows"), F.lit(None).cast("long"), F.lit(False)
        else:
            elem, unexp = F.col("rows"), F.col(f"u{i}")
            ok = unexp == 0
        rows.append(
            F.struct(
                F.lit(i).alias("check_no"),
                F.lit(chk.check_type).alias("check_type"),
                F.lit(chk.column).alias("column_name"),
                elem.cast("long").alias("element_count"),
                unexp.cast("long").alias("unexpected_count"),
                ok.alias("success"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def check_details(df: DataFrame, suite: tuple[Check, ...]) -> DataFrame:
    """Per-check detail rows for one kind of check, with non-null counts and
    the check's parameters (pattern or bounds)."""
    counts = check_counts(df, suite)
    rows = []
    for i, chk in enumerate(suite, start=1):
        fields = [F.lit(chk.column).alias("column_name")]
        if chk.check_type == "exists":
            ok = F.lit(chk.column in df.columns)
            fields += [ok.alias("present"), ok.alias("success")]
        else:
            if chk.check_type == "regex":
                fields.append(F.lit(chk.pattern).alias("pattern"))
            if chk.check_type == "between":
                fields.append(F.lit(chk.min_value).cast("double").alias("min_value"))
                fields.append(F.lit(chk.max_value).cast("double").alias("max_value"))
            fields.append(F.col("rows").cast("long").alias("element_count"))
            if chk.check_type != "not_null":
                fields.append(F.col(f"n{i}").cast("long").alias("nonnull_count"))
            fields.append(F.col(f"u{i}").cast("long").alias("unexpected_count"))
            fields.append((F.col(f"u{i}") == 0).alias("success"))
        rows.append(F.struct(*fields))
    return counts.select(F.inline(F.array(*rows)))


def column_exists_report(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """Schema-only existence check: one row per column, case-sensitive."""
    names = set(df.schema.fieldNames())
    data = [(c, c in names, c in names) for c in columns]
    return spark.createDataFrame(data, "column_name string, present boolean, success boolean")


def first_failing_group(df: DataFrame, group_col: str, suite=STANDARD_SUITE):
    """The smallest value of ``group_col`` (an ingest batch, say) whose rows
    fail any row check of ``suite``, from one aggregation; None when every
    group passes. A missing column fails the first group."""
    present = set(df.columns)
    if any(chk.column not in present for chk in suite):
        return df.agg(F.min(group_col)).first()[0]
    row_checks = [chk for chk in suite if chk.check_type != "exists"]
    bad = F.lit(False)
    for chk in row_checks:
        bad = bad | failing(chk)
    return df.filter(bad).agg(F.min(group_col)).first()[0]


class QualityGateError(RuntimeError):
    """Raised when a quality report holds a failed check."""


def gate_summary(report: DataFrame) -> DataFrame:
    """One row: passed, failed_count and failed_checks (the failed check
    numbers in increasing order, comma-separated, empty when none)."""
    failed = F.sort_array(F.collect_list(F.when(~F.col("success"), F.col("check_no"))))
    return report.agg(failed.alias("_failed")).select(
        (F.size("_failed") == 0).alias("passed"),
        F.size("_failed").cast("int").alias("failed_count"),
        F.array_join(F.transform("_failed", lambda x: x.cast("string")), ",").alias("failed_checks"),
    )


def enforce_gate(report: DataFrame) -> DataFrame:
    """Evaluate the gate and raise `QualityGateError` naming the failed
    checks when any failed; return the one-row summary otherwise."""
    summary = gate_summary(report)
    row = summary.first()
    if not row["passed"]:
        raise QualityGateError(f"quality gate failed: checks {row['failed_checks']}")
    return summary
