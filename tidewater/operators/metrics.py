"""Gold metrics: order count, revenue and average order value per group.

Metrics are kept as additive components (row count, distinct orders,
contributing rows, exact revenue, NaN and infinity counts), so a merge's
signed rows can be applied to previous metrics and give exactly what a
recomputation over the new silver table gives. Groups are compared
null-safely: a null customer is one group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import finalize_average, finalize_revenue, revenue_terms, rounded_price
from tidewater.functions.dates import sale_day

COMPONENTS = [
    "row_count",
    "orders",
    "contrib_rows",
    "revenue_exact",
    "revenue_inexact",
    "inexact_rows",
    "nan_rows",
    "pos_inf_rows",
    "neg_inf_rows",
]


def metric_components(
    df: DataFrame,
    group_cols: list[str],
    key: str = "sale_id",
    quantity: str = "quantity",
    price: str = "price",
    price_scale: int | None = None,
    sign: str | None = None,
) -> DataFrame:
    """Per-group components over a sales table, or over signed merge rows
    when ``sign`` names a +1/-1 column.

    With signed rows every changed key loses all its old rows and gains at
    most one, so the change in distinct orders is the distinct keys gained
    minus the distinct keys lost."""
    terms = revenue_terms(quantity, rounded_price(price, price_scale))
    if sign is None:
        aggs = [F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("orders")]
        aggs += [F.sum(t).alias(name) for name, t in terms.items()]
    else:
        s = F.col(sign)
        gained = F.count_distinct(F.when(s > 0, F.col(key)))
        lost = F.count_distinct(F.when(s < 0, F.col(key)))
        aggs = [F.sum(s).cast("long").alias("row_count"), (gained - lost).alias("orders")]
        aggs += [F.sum(F.when(s > 0, t).otherwise(-t)).alias(name) for name, t in terms.items()]
    return df.groupBy(*group_cols).agg(*aggs)


def combine_components(state: DataFrame, delta: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add delta components to state components: one sum per group over both.
    Groups left with no rows are removed."""
    columns = [*group_cols, *COMPONENTS]
    summed = state.select(*columns).unionByName(delta.select(*columns)).groupBy(*group_cols).agg(*[F.sum(c).alias(c) for c in COMPONENTS])
    return summed.filter(F.col("row_count") > 0)


def finalize_metrics(components: DataFrame, group_cols: list[str], clock: Column | None = None,
                     keep_components: bool = False) -> DataFrame:
    """Visible metric columns from components; ``clock`` adds
    `_aggregated_at`."""
    revenue = finalize_revenue()
    out = components.select(
        *group_cols,
        F.col("orders").cast("long").alias("total_orders"),
        revenue.alias("total_revenue"),
        *[F.col(c) for c in COMPONENTS],
    ).withColumn("avg_order_value", finalize_average("total_revenue", "total_orders"))
    visible_cols = [*group_cols, "total_orders", "total_revenue", "avg_order_value"]
    if clock is not None:
        out = out.withColumn("_aggregated_at", clock)
        visible_cols.append("_aggregated_at")
    if keep_components:
        return out.select(*visible_cols, *COMPONENTS)
    return out.select(*visible_cols)


def customer_metrics(sales: DataFrame, clock: Column | None = None, price_scale: int | None = None,
                     group_cols: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Per-customer total_orders (distinct non-null sale keys), total_revenue
    (exact sum of quantity × price over rows where both are present) and
    avg_order_value (rounded half away from zero to two decimals)."""
    comps = metric_components(sales, list(group_cols), price_scale=price_scale)
    return finalize_metrics(comps, list(group_cols), clock)


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Adds `sale_date`, the date of a well-formed `event_ts`, else null."""
    return sales.withColumn("sale_date", sale_day("event_ts"))


def daily_metrics(sales: DataFrame, price_scale: int | None = None) -> DataFrame:
    """Metrics per sale day; rows without a well-formed `event_ts` form the
    null day."""
    return customer_metrics(with_sale_date(sales), price_scale=price_scale, group_cols=("sale_date",))


def approx_orders(sales: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """An approximate distinct order count per customer (a HyperLogLog
    sketch, which counts small groups exactly) beside the exact one, with a per-row flag for an error within
    ``tolerance``."""
    out = sales.groupBy("customer_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sale_id", 9)), F.lit(0)).alias("total_orders_approx"),
        F.count_distinct("sale_id").alias("total_orders"),
    )
    err = F.abs(F.col("total_orders_approx") - F.col("total_orders"))
    within = F.when(F.col("total_orders") == 0, F.col("total_orders_approx") == 0).otherwise(
        err <= F.lit(tolerance) * F.col("total_orders")
    )
    return out.select("customer_id", "total_orders_approx", "total_orders", within.alias("within_tolerance"))


def grouped_sums(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Independent sums of several columns per group, each ignoring its own
    nulls. Integer columns sum as BIGINT; fractional ones are summed exactly
    in decimal and given as DOUBLE (NaN if any value is NaN)."""
    aggs = []
    for c in columns:
        dtype = dict(df.dtypes)[c]
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            aggs.append(F.sum(F.col(c).cast("long")).alias(f"sum_{c}"))
        else:
            terms = revenue_terms(F.lit(1), F.col(c))
            parts = [F.sum(t).alias(f"_{name}") for name, t in terms.items()]
            aggs.append(F.struct(*parts).alias(f"_parts_{c}"))
    out = df.groupBy(*group_cols).agg(*aggs)
    for c in columns:
        if f"_parts_{c}" in out.columns:
            p = f"_parts_{c}."
            out = out.withColumn(
                f"sum_{c}",
                finalize_revenue(p + "_contrib_rows", p + "_revenue_exact", p + "_revenue_inexact",
                                 p + "_nan_rows", p + "_pos_inf_rows", p + "_neg_inf_rows"),
            ).drop(f"_parts_{c}")
    return out.select(*group_cols, *[f"sum_{c}" for c in columns])
