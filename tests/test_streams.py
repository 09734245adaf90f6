"""Streaming jobs equal their batch counterparts, and restarts neither
skip nor repeat work."""

from frames import rows_of_spark
from tidewater.plans import batch, streams
from tidewater.schemas import BRONZE
from tidewater.sources import tables
from tidewater.streaming import silver
from tidewater.streaming.sources import table_stream

SILVER9 = ["sale_id", "customer_id", "product_id", "event_ts", "quantity", "price", "cdc_op", "_ingested_at", "_source"]
GOLD4 = ["customer_id", "total_orders", "total_revenue", "avg_order_value"]


def test_silver_and_gold_streams_equal_batch(spark, small_dir):
    assert rows_of_spark(streams.silver_merge_stream(spark, small_dir), SILVER9) == rows_of_spark(
        batch.cdc_merge(spark, small_dir), SILVER9)
    assert rows_of_spark(streams.gold_customer_stream(spark, small_dir), GOLD4) == rows_of_spark(
        batch.metrics_incremental(spark, small_dir), GOLD4)


def test_bronze_ingest_stream_equals_batch_flattening(spark, small_dir):
    cols = ["_source_file", "sale_id", "customer_id", "product_id", "event_ts", "cdc_op"]
    stream_rows = rows_of_spark(streams.bronze_ingest_stream(spark, small_dir), cols)
    assert stream_rows == rows_of_spark(batch.changes_flatten(spark, small_dir), cols)


def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path):
    for name in ("cdc_files", "change_log", "sale_snapshot"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows_of_spark(streams.landing_to_gold(spark, str(tmp_path)), GOLD4) == rows_of_spark(streams.landing_to_gold(spark, small_dir), GOLD4)
    assert rows_of_spark(streams.silver_merge_stream(spark, str(tmp_path)), SILVER9) == rows_of_spark(
        batch.cdc_merge(spark, small_dir), SILVER9)


def test_an_empty_landing_folder_gives_empty_gold(spark, tmp_path):
    from tidewater.schemas import LANDING_FILE

    spark.createDataFrame([], LANDING_FILE).write.parquet(str(tmp_path / "cdc_files.parquet"))
    assert streams.landing_to_gold(spark, str(tmp_path)).count() == 0


def test_restart_without_new_data_adds_no_version(spark, small_dir, tmp_path):
    job = silver.SilverMerge(silver_dir=str(tmp_path / "silver"), gold_dir=str(tmp_path / "gold"))
    job.prepare(spark, spark.read.parquet(f"{small_dir}/sale_snapshot.parquet"))
    for _ in range(2):
        stream = table_stream(spark, small_dir, BRONZE, file_glob="change_log.parquet")
        silver.start_silver_merge(stream, job, str(tmp_path / "chk"), available_now=True).awaitTermination()
    assert sorted(tables.complete_versions(spark, job.silver_dir)) == [0, 1]
    assert sorted(tables.complete_versions(spark, job.gold_dir)) == [0, 1]


def test_bronze_append_keeps_every_row(spark, small_dir):
    got = streams.bronze_append(spark, small_dir)
    want = spark.read.parquet(f"{small_dir}/change_log.parquet")
    assert rows_of_spark(got, got.columns) == rows_of_spark(want, got.columns)


def test_stream_dedup_keeps_earliest_batch_per_pair(spark, small_dir):
    got = {(r.sale_id, r.cdc_op): r._ingested_at for r in streams.stream_dedup(spark, small_dir).collect()}
    log = spark.read.parquet(f"{small_dir}/change_log.parquet")
    want = {(r.sale_id, r.cdc_op): r.first for r in log.groupBy("sale_id", "cdc_op").agg({"_ingested_at": "min"})
            .withColumnRenamed("min(_ingested_at)", "first").collect()}
    assert got == want


def test_running_metrics_on_insert_only_input(spark, small_dir):
    from tidewater.operators.metrics import customer_metrics

    got = streams.stream_metrics(spark, small_dir)
    log = spark.read.parquet(f"{small_dir}/change_log.parquet")
    want = customer_metrics(log.filter(log.cdc_op.isin("c", "u")))
    assert rows_of_spark(got, GOLD4) == rows_of_spark(want, GOLD4)


def test_batch_log_numbers_every_ingest_batch_in_order(spark, small_dir):
    rows = sorted((r.batch_no, r.batch_ingested_at, r.row_count, r.key_count)
                  for r in streams.stream_merge(spark, small_dir).collect())
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)
    summary = {r.batch_ingested_at: (r.row_count, r.key_count) for r in batch.batch_change_summary(spark, small_dir).collect()}
    assert len(rows) == len(summary) and all(summary[r[1]] == (r[2], r[3]) for r in rows)


def test_each_path_is_ingested_once_in_its_earliest_version(spark, tmp_path):
    # Landing listings made up for the test.
    from datetime import datetime, timedelta

    from tidewater.schemas import LANDING_FILE
    from tidewater.streaming import bronze

    def listed(name, hour, key):
        content = f'{{"op":"c","after":{{"sale_id":"{key}"}}}}'
        return (name, datetime(2026, 3, 1) + timedelta(hours=hour), len(content), content)

    def arrive(folder, *files):
        spark.createDataFrame(files, LANDING_FILE).write.parquet(str(tmp_path / "listings" / folder))
        run()

    def run():
        listing = table_stream(spark, str(tmp_path / "listings"), LANDING_FILE, recursive=True)
        bronze.start_listing_ingest(listing, job, str(tmp_path / "chk"), available_now=True).awaitTermination()

    job = bronze.ListingIngest(str(tmp_path / "bronze"))
    arrive("1", listed("a", 2, "a2"), listed("a", 1, "a1"), listed("a", 1, "a1"), listed("b", 1, "b1"))
    arrive("2", listed("a", 0, "a0"), listed("b", 1, "b1"), listed("c", 5, "c5"))
    run()
    rows = tables.read_all_versions(spark, job.table_dir, BRONZE).collect()
    assert sorted((r._source_file, r.sale_id) for r in rows) == [("a", "a1"), ("b", "b1"), ("c", "c5")]
    # A batch that runs again after a crash writes nothing more.
    job(spark.createDataFrame([listed("d", 1, "d1")], LANDING_FILE), 1)
    assert tables.read_all_versions(spark, job.table_dir, BRONZE).count() == 3
