"""Schemas of the layered tables and of the landing envelope."""

from pyspark.sql import types as T

# The six sale fields carried in every change image, in their table order.
SALE_FIELDS = ["sale_id", "customer_id", "product_id", "event_ts", "quantity", "price"]

# Change operations a merge can apply: create, update, delete.
CHANGE_OPS = ["c", "u", "d"]

ENVELOPE = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("before", T.MapType(T.StringType(), T.StringType())),
        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    ]
)

ENVELOPE_OF_FILE = T.StructType(
    [*ENVELOPE.fields, T.StructField("_source_file", T.StringType()), T.StructField("_source_modified", T.TimestampType())]
)

BRONZE = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cdc_op", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_source_modified", T.TimestampType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

SILVER = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cdc_op", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_processed_at", T.TimestampType()),
        T.StructField("_source", T.StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Silver as stored: the visible columns plus the order of the change that set
# each row and a tombstone flag, so late changes cannot overwrite newer state.
SILVER_STORED = T.StructType(
    SILVER.fields
    + [
        T.StructField("_seq_modified", T.TimestampType()),
        T.StructField("_seq_file", T.StringType()),
        T.StructField("_deleted", T.BooleanType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("_aggregated_at", T.TimestampType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

LANDING_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)
