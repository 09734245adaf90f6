"""Snapshot tables with complete versions.

Overwriting a Parquet folder while a job reads it fails and can leave it
empty, so a snapshot table is a folder of versions, each written to its own
sub-folder `v=<version>-<attempt>` and complete once Spark's job commit has
written `_SUCCESS` there. Readers take the newest complete version; a
version still being written, or abandoned by a crash, is never read. A streaming batch writes version ``batch_id + 1`` from the
newest complete version below it and skips the write when that version is
already complete, so replays are idempotent. Version 0 is the empty table
created before any batch.

Paths go through Hadoop's FileSystem API, so any file system Spark can
write (HDFS, object stores, local disk) works."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_DIR = "v="
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _parse_version(name: str) -> int | None:
    if not name.startswith(VERSION_DIR):
        return None
    digits = name[len(VERSION_DIR):].split("-", 1)[0]
    return int(digits) if digits.isdigit() else None


def _version_folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Versions and folders in one listing, newest first, complete or not."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    folders = [st.getPath() for st in fs.listStatus(jpath) if st.isDirectory()]
    found = [(_parse_version(p.getName()), p.toString()) for p in folders]
    return sorted((x for x in found if x[0] is not None), key=lambda x: (-x[0], x[1]))


def _is_complete(spark: SparkSession, folder: str) -> bool:
    fs, marker = _fs(spark, f"{folder}/{SUCCESS}")
    return fs.exists(marker)


def complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Complete versions of the table at ``path``: version -> folder."""
    found: dict[int, str] = {}
    for version, folder in _version_folders(spark, path):
        if version not in found and _is_complete(spark, folder):
            found[version] = folder
    return found


def _newest(spark: SparkSession, path: str, below: int | None = None) -> tuple[int, str] | None:
    # Looks at the newest folders only, however many older ones there are.
    candidates = (x for x in _version_folders(spark, path) if below is None or x[0] < below)
    return next((x for x in candidates if _is_complete(spark, x[1])), None)


def version_folder(spark: SparkSession, path: str, version: int) -> str | None:
    """Folder of a complete version, None when there is none."""
    folders = (f for v, f in _version_folders(spark, path) if v == version)
    return next((f for f in folders if _is_complete(spark, f)), None)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """Newest complete version, optionally the newest strictly below
    ``below``; None when there is none."""
    newest = _newest(spark, path, below)
    return newest[0] if newest else None


def has_table(spark: SparkSession, path: str) -> bool:
    """A table exists at ``path`` when it has a complete version."""
    return latest_version(spark, path) is not None


def read_version(spark: SparkSession, path: str, version: int, schema: T.StructType | None = None) -> DataFrame:
    folder = version_folder(spark, path, version)
    if folder is None:
        raise FileNotFoundError(f"no complete version {version} at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, below: int | None = None) -> DataFrame:
    """Rows of the newest complete version (below ``below`` if given)."""
    newest = _newest(spark, path, below)
    if newest is None:
        raise FileNotFoundError(f"no complete table version at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(newest[1])


def write_version(df: DataFrame, path: str, version: int) -> bool:
    """Write ``df`` as ``version`` unless that version is already complete.
    Returns True when it wrote. Each attempt gets a fresh folder, so a
    crashed attempt is simply ignored by readers."""
    spark = df.sparkSession
    if version_folder(spark, path, version) is not None:
        return False
    folder = f"{path.rstrip('/')}/{VERSION_DIR}{version:020d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return True


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty typed table as version 0 unless a complete version
    exists; creating twice never loses data. Returns True when created."""
    if has_table(spark, path):
        return False
    return write_version(spark.createDataFrame([], schema), path, 0)


def bootstrap_table(spark: SparkSession, path: str, query: DataFrame) -> bool:
    """Create the table with exactly ``query``'s schema and no rows, without
    running the query, unless a complete version exists."""
    if has_table(spark, path):
        return False
    return write_version(spark.createDataFrame([], query.schema), path, 0)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    fs, jpath = _fs(spark, folder)
    return int(fs.getContentSummary(jpath).getLength()) if fs.exists(jpath) else 0


def compact_cluster(spark: SparkSession, path: str, key: str, version: int | None = None,
                    target_file_bytes: int = 256 * 1024 * 1024) -> int:
    """Rewrite the newest version clustered by ``key``: range-partitioned so
    each file holds a contiguous, non-overlapping key range, sorted within
    the file, with nulls together in the first range; file count follows
    the data size. Rows do not change. Returns the version written."""
    current = latest_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete table version at {path}")
    src = version_folder(spark, path, current)
    n_files = max(1, math.ceil(folder_bytes(spark, src) / target_file_bytes))
    df = spark.read.parquet(src)
    target = version if version is not None else current + 1
    write_version(df.repartitionByRange(n_files, key).sortWithinPartitions(key), path, target)
    return target


def read_all_versions(spark: SparkSession, path: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """An append table kept as versions: the union of every complete
    version (below ``below`` if given), one per written batch."""
    folders = [f for v, f in sorted(complete_versions(spark, path).items()) if below is None or v < below]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
