import json

from pyspark.sql import functions as F

import pytest
from tidewater.plans import streams


def test_topic_start_positions(spark, sf_small):
    from tidewater.session import read_table
    from tidewater.sources.topics import from_positions
    topic = read_table(spark, sf_small, "sensor_messages")
    got = from_positions(topic, {0: 5, 1: 100}).collect()
    assert all(r.src_offset >= {0: 5, 1: 100}.get(r.src_partition, 0) for r in got)
    assert len(got) == topic.where("(src_partition = 0 AND src_offset >= 5) OR (src_partition = 1 AND src_offset >= 100)"
                                   " OR src_partition NOT IN (0, 1)").count()
    ts = topic.agg({"publish_ts": "max"}).first()[0].isoformat()
    assert from_positions(topic, start_ts=ts).count() >= 1


def test_consumer_resumes_after_saved_offsets(spark, sf_small, tmp_path):
    from tidewater.session import read_table
    from tidewater.sources.topics import consume_from_saved
    topic = read_table(spark, sf_small, "sensor_messages")
    first = topic.where("src_offset < 40")
    seen = []
    progress = str(tmp_path / "progress")
    consume_from_saved(first, progress, lambda df: seen.append(df.count()))
    assert consume_from_saved(first, progress, lambda df: seen.append(df.count())) == 0
    consume_from_saved(topic, progress, lambda df: seen.append(df.count()))
    assert seen[0] == first.count() and seen[1] == 0 and seen[0] + seen[2] == topic.count()


def test_landed_topic_shape(spark):
    from tidewater.sources.topics import landed_topic
    # Made-up connector rows with binary key and value.
    rows = spark.createDataFrame([(bytearray(b"k"), bytearray(b"sensor_1 1.0 5"), "t", 2, 7)],
                                 "key binary, value binary, topic string, partition int, offset long")
    rows = rows.withColumn("timestamp", F.current_timestamp())
    got = landed_topic(rows).first()
    assert (got.src_partition, got.src_offset, got.msg_key, got.msg_value) == (2, 7, "k", "sensor_1 1.0 5")


def test_chunk_ids_repeat_on_redelivery(spark, tmp_path):
    from tidewater.sinks.chunked import deliver_in_chunks
    sent = []
    df = spark.range(0, 2500, numPartitions=3).selectExpr("id AS line_id", "CAST(id AS STRING) AS line")
    first = sorted(tuple(r) for r in deliver_in_chunks(df, lambda cid, t: sent.append(cid), 400).collect())
    again = sorted(tuple(r) for r in deliver_in_chunks(df, lambda cid, t: sent.append(cid), 400).collect())
    assert first == again
    sizes = {}
    for chunk_id, _, _ in first:
        sizes[chunk_id] = sizes.get(chunk_id, 0) + 1
    assert all(1 <= n <= 400 for n in sizes.values()) and sum(sizes.values()) == 2500


@pytest.mark.parametrize("job", [streams.sensor_ingest_tumble_upsert_stream])
def test_windows_outside_the_calendar_are_quarantined(spark, tmp_path, job):
    top, bottom = 253_402_300_800_000, -62_135_596_800_000
    times = [2**63 - 1, -2**63, top - 10_001, top - 10_000, bottom - 10_001, bottom - 10_000, 1]
    rows = [(0, i, f"s {i} {ms}") for i, ms in enumerate(times)]
    df = spark.createDataFrame(rows, "src_partition int, src_offset bigint, msg_value string")
    df.coalesce(1).write.parquet(f"{tmp_path}/sensor_messages.parquet")
    kept = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(r.avg_temp for r in kept.select("avg_temp").collect()) == [2, 5, 6]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").select("src_offset", "reason").collect()
    assert sorted(map(tuple, quarantined)) == [(i, "window_out_of_range") for i in (0, 1, 3, 4)]


def test_targets_without_a_scheme_belong_to_the_default_file_system(spark):
    from tidewater.session import qualified
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert qualified(spark, "/chunks") == "file:/chunks"
    conf.set("fs.defaultFS", "viewfs://cluster")
    conf.set("fs.viewfs.mounttable.cluster.link./chunks", "file:///tmp")
    try:
        assert qualified(spark, "/chunks") == "viewfs://cluster/chunks"
    finally:
        conf.set("fs.defaultFS", before)
