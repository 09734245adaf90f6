"""A few exploratory SQL queries over the layered tables, run through
Spark SQL on temporary views: `bronze` (the change log), `silver` (the
merged current state) and `gold` (per-customer metrics)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import cdc_merge
from tidewater.operators.metrics import customer_metrics
from tidewater.plans.tables import load

# Each query returns (label, value) rows; the job tags them by query name.
EXPLORATORY_SQL = {
    "changes_per_ingest_day": """
        SELECT CAST(to_date(_ingested_at) AS STRING) AS label, CAST(count(*) AS DOUBLE) AS value
        FROM bronze GROUP BY to_date(_ingested_at)""",
    "change_ops": """
        SELECT coalesce(cdc_op, '(null)') AS label, CAST(count(*) AS DOUBLE) AS value
        FROM bronze GROUP BY cdc_op""",
    "top_customers_by_revenue": """
        SELECT coalesce(customer_id, '(null)') AS label, total_revenue AS value
        FROM gold WHERE total_revenue IS NOT NULL AND NOT isnan(total_revenue)
        ORDER BY total_revenue DESC, customer_id LIMIT 10""",
    "live_sales_per_product": """
        SELECT coalesce(product_id, '(null)') AS label, CAST(count(DISTINCT sale_id) AS DOUBLE) AS value
        FROM silver GROUP BY product_id""",
}


def exploratory_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = load(spark, tables_dir, "change_log")
    silver = cdc_merge(load(spark, tables_dir, "sale_snapshot"), bronze)
    bronze.createOrReplaceTempView("bronze")
    silver.createOrReplaceTempView("silver")
    customer_metrics(silver).createOrReplaceTempView("gold")
    parts = [spark.sql(sql).select(F.lit(name).alias("query"), "label", "value") for name, sql in EXPLORATORY_SQL.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
