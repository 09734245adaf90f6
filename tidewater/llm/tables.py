"""Intermediate results kept as Parquet tables in the shared folder, so that a
lost executor costs only its own tasks and a costly step runs once."""

from pyspark.sql import DataFrame

from tidewater.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh folder under `spark.checkpoint.dir` and read it
    back. Spark then knows its size in bytes and picks joins by it."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
