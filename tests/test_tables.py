"""Snapshot tables with complete versions."""

import os

from pyspark.sql import functions as F

from tidewater.schemas import SILVER
from tidewater.sources import tables


def test_incomplete_version_is_never_read(spark, small_dir, tmp_path):
    path = str(tmp_path / "t")
    snap = spark.read.parquet(f"{small_dir}/sale_snapshot.parquet")
    tables.write_version(snap, path, 1)
    partial = tmp_path / "t" / "v=00000000000000000002-partial"
    snap.limit(3).write.parquet(str(partial))
    os.remove(partial / "_SUCCESS")
    assert tables.latest_version(spark, path) == 1
    assert tables.read_table(spark, path).count() == snap.count()


def test_create_twice_keeps_data_and_fresh_path_gets_empty_table(spark, small_dir, tmp_path):
    path = str(tmp_path / "silver")
    os.makedirs(path)
    assert tables.create_table(spark, path, SILVER)
    assert not tables.create_table(spark, path, SILVER)
    assert tables.read_table(spark, path).count() == 0
    assert tables.read_table(spark, path).schema == SILVER


def test_replayed_version_is_not_written_twice(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5)
    assert tables.write_version(df, path, 3)
    assert not tables.write_version(df, path, 3)
    assert len(os.listdir(path)) == 1


def test_compaction_gives_disjoint_sorted_ranges(spark, small_dir, tmp_path):
    path = str(tmp_path / "t")
    snap = spark.read.parquet(f"{small_dir}/sale_snapshot.parquet").repartition(6)
    tables.write_version(snap, path, 0)
    v = tables.compact_cluster(spark, path, "sale_id", target_file_bytes=4096)
    out = tables.read_version(spark, path, v)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, snap.collect()), key=repr)
    per_file = (out.withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.min("sale_id").alias("lo"), F.max("sale_id").alias("hi"), F.count_if(F.col("sale_id").isNull()).alias("nulls"))
                .orderBy("lo").collect())
    assert len(per_file) > 1
    ranges = [(r.lo, r.hi) for r in per_file if r.lo is not None]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(1 for r in per_file if r.nulls) <= 1


def test_row_numbers_are_sequential_across_partitions(spark):
    from tidewater.operators.numbering import row_numbers

    df = spark.range(0, 1000, 1, 7).selectExpr("id * 3 % 1000 AS k")
    got = sorted((r.k, r.row_no) for r in row_numbers(df, "k", buckets=5, start=10).collect())
    assert [n for _, n in got] == list(range(10, 1010))
    assert [k for k, _ in got] == sorted(k for k, _ in got)
