"""The file-backed topic: transactional writes and streams that resume by offset. Messages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tidewater.streaming.runner import await_done
from tidewater.streaming.topic_log import LogWriter, append_to_log, committed_files, drain_to_log, read_log, stream_log

SCHEMA = "src_partition int, src_offset bigint, body string"


def messages(spark, *spans):
    rows = [(p, o, f"{p}-{o}") for p, a, b in spans for o in range(a, b)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_a_stopped_stream_goes_on_at_its_offsets(spark, tmp_path):
    topic, out, state = (str(tmp_path / name) for name in ("topic", "out", "state"))
    append_to_log(messages(spark, (0, 0, 5), (1, 0, 3)), topic)
    drain_to_log(stream_log(spark, topic, SCHEMA, {0: 2}), out, state)
    assert {r.body for r in read_log(spark, out, SCHEMA).collect()} == {"0-2", "0-3", "0-4", "1-0", "1-1", "1-2"}
    # A redelivered copy of an old offset, new offsets and a new partition.
    append_to_log(messages(spark, (0, 4, 8), (2, 7, 9)), topic)
    for _ in range(2):
        drain_to_log(stream_log(spark, topic, SCHEMA, {0: 2}), out, state)
    found = sorted(r.body for r in read_log(spark, out, SCHEMA).collect())
    assert found == sorted([f"0-{o}" for o in range(2, 8)] + [f"1-{o}" for o in range(3)] + ["2-7", "2-8"])


def test_rows_of_a_failed_write_never_appear(spark, tmp_path):
    topic = str(tmp_path / "topic")
    append_to_log(messages(spark, (0, 0, 4)), topic)
    broken = messages(spark, (0, 4, 40)).withColumn("body", F.when(F.col("src_offset") == 39, F.raise_error(F.lit("stop"))).otherwise(F.col("body")))
    with pytest.raises(Exception, match="stop"):
        append_to_log(broken, topic)
    assert read_log(spark, topic, SCHEMA).count() == 4
    assert read_log(spark, str(tmp_path / "nothing"), SCHEMA).count() == 0


def test_a_replayed_batch_is_committed_once(tmp_path):
    import pyarrow as pa
    writer = LogWriter(f"file:{tmp_path}/log")
    batch = pa.record_batch({"src_partition": [0, 0], "src_offset": [5, 6]})
    for _ in range(2):
        writer.commit([writer.write(iter([batch])), writer.write(iter([]))], 7)
    assert [f["spans"] for f in committed_files(f"file:{tmp_path}/log")] == [{"0": [5, 7]}]
    assert len(list((tmp_path / "log" / "data").iterdir())) == 1


def test_a_batch_that_fails_is_processed_again(spark, tmp_path):
    topic, state = str(tmp_path / "topic"), str(tmp_path / "state")
    append_to_log(messages(spark, (0, 0, 4)), topic)
    seen = []

    def fail_first(batch, batch_id):
        seen.append((batch_id, batch.count()))
        if len(seen) == 1:
            raise RuntimeError("stopped half-way")

    for attempt in range(2):
        query = stream_log(spark, topic, SCHEMA).writeStream.foreachBatch(fail_first).option("checkpointLocation", state).trigger(availableNow=True).start()
        if attempt:
            await_done(query)
        else:
            with pytest.raises(Exception, match="half-way"):
                query.awaitTermination()
    assert seen == [(0, 4), (0, 4)]
