"""Loading the layered tables from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.streaming.sources import table_stream


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read as Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of the folder as a stream, whether it is one Parquet file or a
    folder of them. Spark's file source takes a single file only by a pattern, so
    the name's last letter is written as one."""
    return table_stream(spark, f"{table_path(tables_dir, name)[:-1]}[t]", schema)
