import os
import time

import pytest
from pyspark.sql import functions as F
from tidewater.operators import folds
from tidewater.streaming import commits, runner
from tidewater.streaming.commits import committed_parts

SENSOR_SCHEMA = "sensor_id string, temperature double, reading_ms bigint"


def _land_one_file_per_batch(spark, rows, schema, folder):
    # Each row becomes its own file with a later modification time, so one file is one micro-batch.
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{i:03d}")
        for name in os.listdir(f"{folder}/f{i:03d}"):
            path = f"{folder}/f{i:03d}/{name}"
            os.utime(path, (time.time() + i, time.time() + i))


def test_windowed_fold_on_stream_equals_batch(spark, tmp_path):
    rows = [(1, "hello", "flink", 0, 0), (2, "hello", "flink", 1, 1), (3, "hello", "java", 0, 2),
            (4, "hello", "scala", 0, 7)]
    schema = "line_no bigint, f0 string, f1 string, f2 int, sec bigint"
    batch = spark.createDataFrame(rows, schema).withColumn("arrival_ts", F.timestamp_seconds("sec")).drop("sec")
    batch.coalesce(1).write.parquet(str(tmp_path / "land"))
    stream = spark.readStream.schema(batch.schema).parquet(str(tmp_path / "land"))
    order = ["arrival_ts", "line_no"]
    folded = folds.tuple_fold(stream, order, window=F.window("arrival_ts", "5 seconds"))
    latest = commits.keep_latest(folded, ["window_start", "key_f0", "key_f2"], str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in latest.collect())
    exp = sorted(tuple(r) for r in folds.tuple_fold(batch, order, window=F.window("arrival_ts", "5 seconds")).collect())
    assert got == exp
    assert ("hellohello", "flinkjava", 0) in {(r[3], r[4], r[5]) for r in got}


def test_running_word_count_stream_matches_sql(spark, sf_odd):
    from oracle_compare import assert_same
    from tidewater.plans import changelogs
    assert_same(changelogs.running_word_count_stream(spark, sf_odd), sf_odd, changelogs.RUNNING_WORD_COUNT_SQL)


SENSOR_TOPIC = "sensor_id string, temperature double, reading_ms bigint, src_partition int, src_offset bigint"


def _land_and_run(spark, tmp_path, parts, *jobs):
    """Land each part and resume all jobs after it; their results after the last."""
    base = str(tmp_path / "base")
    for part in parts:
        spark.createDataFrame(part, SENSOR_TOPIC).coalesce(1).write.mode("append").parquet(f"{base}/readings.parquet")
        found = [job(spark, base, out_dir=str(tmp_path / job.__name__)) for job in jobs]
    return [df.collect() for df in found]


def test_late_readings_are_dropped_and_counted(spark, tmp_path):
    from tidewater.plans import streams
    parts = [[("sensor_1", 30.1, 1905884465030, 0, 1), ("sensor_2", 32.1, 1905884466030, 0, 2), ("sensor_1", 33.1, 1905884468030, 0, 3)],
             [("sensor_1", 35.1, 1905884461030, 0, 5), ("sensor_4", 36.1, 1905884455030, 0, 6), ("sensor_1", 31.0, 1905884469030, 0, 7)],
             [(None, None, 1905884479030, 0, 8)]]
    stats, late, means = _land_and_run(spark, tmp_path, parts, streams.sensor_stream_tumble_late, streams.sensor_late_row_count, streams.sensor_stream_moving_mean)
    # Offset 6 lies in a window that had closed; offset 5 is behind the watermark, but its window was open.
    assert {(r.sensor_id, r.cnt) for r in stats} == {("sensor_1", 4), ("sensor_2", 1)}
    assert {(r.sensor_id, r.late_rows) for r in late} == {("sensor_1", 0), ("sensor_2", 0), ("sensor_4", 1)}
    assert {(r.src_offset, r.cnt, round(r.avg_temp, 4)) for r in means} == {
        (1, 1, 30.1), (2, 1, 32.1), (3, 2, 31.6), (7, 3, 31.4)}


def test_late_counts_over_several_batches(spark, tmp_path):
    from tidewater.plans import streams
    rows = [("sensor_1", 65), ("sensor_2", 66), ("sensor_1", 68), ("sensor_3", 69), ("sensor_1", 61), ("sensor_4", 55), ("sensor_3", 95), ("sensor_3", 64)]
    parts = [[(s, 30.0, 1905884400030 + t * 1000, 0, i)] for i, (s, t) in enumerate(rows)]
    (late,) = _land_and_run(spark, tmp_path, parts, streams.sensor_late_row_count)
    assert {r.sensor_id: r.late_rows for r in late} == {"sensor_1": 0, "sensor_2": 0, "sensor_3": 1, "sensor_4": 1}


def test_frames_wait_for_the_watermark_and_outlast_restarts(spark, tmp_path):
    from tidewater.plans import streams
    # Event seconds and temperatures per landing. The watermark is one second behind the latest of the landings before.
    landings = [[(10, 10.0), (12, 12.0), (11, 11.0)], [(12, 12.0), (13, 13.0), (13, None)], [(9, 9.0), (13, 13.0), (14, 14.0)], [(12, 12.0), (30, 30.0)]]
    parts = [[("s", v, 1000 * t, 0, 10 * k + i) for i, (t, v) in enumerate(part)] for k, part in enumerate(landings)]
    (means,) = _land_and_run(spark, tmp_path, parts, streams.sensor_stream_moving_mean)
    # Offsets 20 and 30 came too late, offset 31 still waits.
    assert {r.src_offset: (r.cnt, round(r.avg_temp, 3)) for r in means} == {
        0: (1, 10.0), 2: (2, 10.5), 1: (3, 11.0), 10: (3, 11.667), 11: (3, 12.333), 12: (3, 12.5), 21: (3, 13.0), 22: (3, 13.5)}


def test_stream_changelogs_match_sql(spark, sf_odd):
    from oracle_compare import assert_same
    from tidewater.plans import changelogs as C
    assert_same(C.word_count_changelog_stream(spark, sf_odd), sf_odd, C.WORD_COUNT_CHANGELOG_SQL)
    assert_same(C.global_mean_changelog_stream(spark, sf_odd), sf_odd, C.GLOBAL_MEAN_CHANGELOG_SQL)
    assert_same(C.sensor_mean_changelog_stream(spark, sf_odd), sf_odd, C.SENSOR_MEAN_CHANGELOG_SQL)


def test_mean_changelog_continues_across_batches(spark, tmp_path):
    from tidewater.plans import changelogs as C
    rows = [("sensor_1", 30.1, 1, 0, 1, 1), ("sensor_2", 32.1, 2, 0, 2, 2), ("sensor_1", 33.1, 3, 0, 3, 3),
            ("sensor_1", None, 4, 0, 4, 4), ("sensor_1", 35.1, 5, 0, 5, 5), ("sensor_2", 32.1, 6, 0, 6, 6)]
    base = str(tmp_path / "base")

    def land(part):
        df = spark.createDataFrame(part, "sensor_id string, temperature double, reading_ms bigint, "
                                         "src_partition int, src_offset bigint, sec bigint")
        df = df.withColumn("arrival_ts", F.timestamp_seconds("sec")).drop("sec")
        df.coalesce(1).write.mode("append").parquet(f"{base}/readings.parquet")

    out = str(tmp_path / "out")
    land(rows[:3])
    C.sensor_mean_changelog_stream(spark, base, out_dir=out)
    land(rows[3:])
    got = sorted((r.sensor_id, r.seq, r.is_add, round(r.avg_temp, 4))
                 for r in C.sensor_mean_changelog_stream(spark, base, out_dir=out).collect())
    assert got == [("sensor_1", 1, True, 30.1), ("sensor_1", 3, False, 30.1), ("sensor_1", 3, True, 31.6),
                   ("sensor_1", 5, False, 31.6), ("sensor_1", 5, True, 32.7667), ("sensor_2", 2, True, 32.1)]
    assert [(first, last) for first, last, _ in committed_parts(spark, out)] == [(0, 0), (1, 1)]


def test_view_filter_on_stream(spark, sf_small, tmp_path):
    from oracle_compare import assert_same
    from tidewater.plans import sensors
    from tidewater.session import stream_table
    picked = sensors.view_filter(stream_table(spark, sf_small, "readings"), "sensor_1", view="readings_stream")
    assert picked.isStreaming
    runner.drain(picked, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert_same(spark.read.parquet(str(tmp_path / "out")), sf_small, sensors.SENSOR_VIEW_FILTER_SQL)


def test_latest_documents_stream(spark, sf_odd):
    from oracle_compare import assert_same
    from tidewater.plans import changelogs, streams
    assert_same(streams.sensor_latest_upsert_documents_stream(spark, sf_odd), sf_odd,
                changelogs.SENSOR_LATEST_DOCUMENTS_SQL)


def test_row_separator_round_trip(spark, tmp_path):
    from tidewater.sinks.files import read_delimited, write_delimited
    df = spark.createDataFrame([("a b", 1), ("", 2), (None, 3)], "w string, n int")
    write_delimited(df, str(tmp_path / "c"), sep="#", line_sep=";")
    back = read_delimited(spark, str(tmp_path / "c"), "w string, n int", sep="#", line_sep=";")
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
