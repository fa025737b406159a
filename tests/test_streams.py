import pytest
from oracle_compare import assert_same, rows_of

from tidewater.plans import streams as P
from tidewater.plans.sensors import SENSOR_TUMBLE_STATS_SQL


@pytest.mark.parametrize("job,sql", [
    (P.tumbling_word_count_stream, P.TUMBLING_WORD_COUNT_SQL),
    (P.sliding_word_count_stream, P.SLIDING_WORD_COUNT_SQL),
    (P.exactly_once_word_count_stream, P.TUMBLING_WORD_COUNT_SQL),
    (P.resumable_sensor_window_job, SENSOR_TUMBLE_STATS_SQL),
    (P.word_pairs_to_csv_stream, P.WORD_PAIRS_SQL),
    (P.keyed_word_publish, P.KEYED_WORD_PUBLISH_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_stream_jobs_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_rerun_resumes_without_repeats(spark, sf_small, tmp_path):
    out = str(tmp_path / "eo")
    first = rows_of(P.exactly_once_word_count_stream(spark, sf_small, out_dir=out))
    again = rows_of(P.exactly_once_word_count_stream(spark, sf_small, out_dir=out))
    assert first == again
    assert len(list((tmp_path / "eo" / "committed" / "parts").iterdir())) == 1


@pytest.mark.parametrize("job,sql", [
    ("sensor_count_per_id_to_topic", "SENSOR_COUNT_PER_ID_SQL"),
    ("tuple_window_fold", "TUPLE_WINDOW_FOLD_SQL"),
    ("score_window_fold_by_english", "SCORE_WINDOW_FOLD_SQL"),
    ("score_window_join_by_gender", "SCORE_JOIN_BY_GENDER_SQL"),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_record_streams_match_sql(spark, request, which, job, sql):
    from tidewater.plans import records
    sf = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, sf), sf, getattr(records, sql))


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_edit_stream_matches_sql(spark, request, which):
    from tidewater.plans import edits
    sf = request.getfixturevalue(which)
    assert_same(P.edit_bytes_per_user_window(spark, sf), sf, edits.EDIT_BYTES_PER_USER_WINDOW_SQL)


def test_continuous_job_stops_and_resumes(spark, sf_small, tmp_path):
    out = str(tmp_path / "job")
    q = P.start_word_count_job(spark, sf_small, out, interval="1 second")
    q.processAllAvailable()
    q.stop()
    first = rows_of(P.committed_word_counts(spark, out))
    q = P.start_word_count_job(spark, sf_small, out, interval="1 second")
    q.processAllAvailable()
    q.stop()
    assert rows_of(P.committed_word_counts(spark, out)) == first
    assert_same(P.committed_word_counts(spark, out), sf_small, P.TUMBLING_WORD_COUNT_SQL)


def test_pane_sliding_equals_direct_windows(spark, sf_odd):
    from tidewater.operators.windows import sliding_token_count, windowed_token_count
    from tidewater.plans.streams import _line_tokens
    from tidewater.session import read_table
    toks = _line_tokens(read_table(spark, sf_odd, "text_lines"))
    a = rows_of(sliding_token_count(toks, "arrival_ts", "5 seconds", "1 second"))
    b = rows_of(windowed_token_count(toks, "arrival_ts", "5 seconds", "1 second"))
    assert a == b


def test_keyed_publish_gives_equal_keys_one_partition(spark, tmp_path):
    from pyspark.sql import functions as F
    # Three landed files, each with the same hot word.
    for part in range(3):
        lines = [(100 * part + i, f"hot word{i % 30}") for i in range(60)]
        df = spark.createDataFrame(lines, "line_id bigint, line string").withColumn("arrival_ts", F.timestamp_seconds("line_id"))
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/text_lines.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        assert P.keyed_word_publish(spark, str(tmp_path), out_dir=f"{tmp_path}/pub", partitions=4).count() == 360
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    keys = {r.key: r for r in spark.read.parquet(f"{tmp_path}/pub/topic").withColumn("file", F.input_file_name()).groupBy("key").agg(
        F.countDistinct("partition").alias("partitions"), F.countDistinct("file").alias("writers"), F.min("partition").alias("p")).collect()}
    assert len(keys) == 31 and {r.partitions for r in keys.values()} == {1}
    assert {r.p for r in keys.values()} == {0, 1, 2, 3}
    assert keys["hot"].writers == 3
