"""Streaming sources: landing folders and append-only Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder as (path, modified, size, content).
    Spark's file source logs every file it has read in the checkpoint, so a
    restart reads no file twice, and a path rewritten later is not read
    again. Bytes that are not UTF-8 become replacement characters."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(
        F.col("path"),
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("size"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """An append-only Parquet table as a stream with a declared schema: the
    files present first, then files added later. ``file_glob`` narrows the
    folder to matching file names; ``recursive`` also reads sub-folders."""
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start(writer, trigger_seconds: int, available_now: bool):
    """Start a stream on a processing-time timer or as a finite catch-up."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
