"""Customers grouped by the month of their first purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.metrics import finalize_metrics, metric_components, with_sale_date

UNSET_CLOCK = "1970-01-01"  # tills without a set clock write this day


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """For each cohort (customers by month of first purchase) and each month in
    which some of them bought, counted from that first one: how many customers
    the cohort has, how many bought, their orders and revenue.

    Sales without a key, a customer or a proper date don't count."""
    dated = with_sale_date(sales).filter(F.col("sale_id").isNotNull() & F.col("customer_id").isNotNull() & (F.col("sale_date") != F.lit(UNSET_CLOCK).cast("date")))
    bought = dated.withColumn("_month", F.trunc("sale_date", "month"))
    members = bought.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    month_no = F.months_between("_month", "cohort_month").cast("int")
    placed = bought.join(members, "customer_id").withColumn("month_no", month_no)
    group = ["cohort_month", "month_no"]
    figures = finalize_metrics(metric_components(placed, group), group).drop("avg_order_value")
    # One row for each customer and month before customers are counted.
    active = placed.select(*group, "customer_id").distinct().groupBy(*group).agg(F.count("*").alias("active_customers"))
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    return active.join(figures, group).join(sizes, "cohort_month").select(*group, "cohort_customers", "active_customers", "total_orders", "total_revenue")
