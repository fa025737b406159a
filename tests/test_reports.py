import pytest
from oracle_compare import assert_same
from pyspark.sql import functions as F

from tidewater.plans import reports as P


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job,sql", [
    (P.topic_health_hourly, P.TOPIC_HEALTH_SQL), (P.sensor_spike_alerts, P.SENSOR_SPIKES_SQL),
    (P.co_editor_pairs, P.CO_EDITOR_PAIRS_SQL), (P.student_grade_ranking, P.STUDENT_RANKING_SQL)])
def test_reports_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_lost_offsets_across_blocks(spark, sf_odd):
    assert_same(P.topic_health_hourly(spark, sf_odd, block=3), sf_odd, P.TOPIC_HEALTH_SQL)


def test_meetings_exactly_one_gap_apart(spark, tmp_path):
    rows = [(1, "b", "t", 0), (2, "a", "t", 3600), (3, "a", "t", 3601), (3, "a", "t", 3601), (4, "b", "u", 10), (5, "a", "u", 10), (6, "a", "u", 10), (7, None, "t", 0)]
    df = spark.createDataFrame(rows, "edit_id bigint, user_name string, title string, s bigint").withColumn("edit_ts", F.timestamp_seconds("s"))
    df.write.parquet(f"{tmp_path}/page_edits.parquet")
    got = [(r.editor_a, r.editor_b, r.pages, r.meetings, r.last_meeting.timestamp()) for r in P.co_editor_pairs(spark, str(tmp_path)).collect()]
    assert [g[:4] for g in got] == [("a", "b", 2, 3)]


def test_spikes_reach_over_parts_in_one_read(spark, tmp_path, capsys):
    rows = [(0, i, "a", 100 * i, 80.0 if i % 7 == 3 else 20.0) for i in range(60)]
    rows += [(1, 0, None, 0, 99.0), (1, 1, "b", 0, 10.0), (1, 1, "b", 0, 10.0), (1, 2, "b", 1, None), (1, 3, "b", 2, 41.0), (1, 4, "c", None, 5.0), (1, 5, "", 3, 7.0)]
    schema = "src_partition int, src_offset bigint, sensor_id string, reading_ms bigint, temperature double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/readings.parquet")
    alerts = P.sensor_spike_alerts(spark, str(tmp_path))
    alerts.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan
    # With so few rows for each part, frames begin in parts before their own.
    assert sorted((r.src_partition, r.src_offset, round(r.before_mean, 6)) for r in alerts.collect()) == [
        *((0, i, 20.0) for i in range(3, 60, 7)), (1, 3, 10.0)]
