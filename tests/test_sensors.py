import pytest
from oracle_compare import assert_same

from tidewater.plans import sensors as P

# Six sensor readings, the last two out of order (event time in ms).
SENSOR_ROWS = [
    ("sensor_1", 30.1, 1905884465030, 0, 1),
    ("sensor_2", 32.1, 1905884466030, 0, 2),
    ("sensor_1", 33.1, 1905884468030, 0, 3),
    ("sensor_3", 31.1, 1905884469030, 0, 4),
    ("sensor_1", 35.1, 1905884461030, 0, 5),
    ("sensor_4", 36.1, 1905884455030, 0, 6),
]
SCHEMA = "sensor_id string, temperature double, reading_ms bigint, src_partition int, src_offset bigint"


@pytest.fixture
def sensors(spark):
    return spark.createDataFrame(SENSOR_ROWS, SCHEMA)


def test_tumble_fixture(sensors):
    got = {(r.sensor_id, r.window_end.strftime("%H:%M:%S")): (r.cnt, round(r.avg_temp, 4))
           for r in P.tumble_stats(sensors).collect()}
    assert got == {("sensor_1", "20:21:10"): (3, 32.7667), ("sensor_2", "20:21:10"): (1, 32.1),
                   ("sensor_3", "20:21:10"): (1, 31.1), ("sensor_4", "20:21:00"): (1, 36.1)}
    assert P.tumble_stats(sensors, "1 second").count() == 6


def test_moving_mean_fixture(sensors):
    rows = P.moving_mean(sensors).where("sensor_id = 'sensor_1'").orderBy("ts").collect()
    assert [(r.cnt, round(r.avg_temp, 4)) for r in rows] == [(1, 35.1), (2, 32.6), (3, 32.7667)]


@pytest.mark.parametrize("target", [1, 2, 7, 1000])
def test_moving_mean_across_chunks(spark, target):
    # One hot key cut into many small time chunks, with null temperatures inside frames.
    rows = [("hot", None if i % 7 == 0 else float(i % 13), 1_000 * i + (i % 3) * 100, 0, i) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.src_offset: (r.cnt, r.avg_temp) for r in P.moving_mean(df, target_rows=target).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[3], r[4]))
    for i, r in enumerate(ordered):
        frame = [x[1] for x in ordered[max(0, i - 2):i + 1]]
        vals = [v for v in frame if v is not None]
        exp = sum(vals) / len(vals) if vals else None
        cnt, avg = got[r[4]]
        assert cnt == len(frame)
        assert (avg is None and exp is None) or abs(avg - exp) < 1e-9


@pytest.mark.parametrize("job,sql", [
    (P.sensor_tumble_stats, P.SENSOR_TUMBLE_STATS_SQL),
    (P.sensor_sql_tumble_1s, P.SENSOR_TUMBLE_1S_SQL),
    (P.sensor_moving_mean_3, P.SENSOR_MOVING_MEAN_3_SQL),
    (P.sensor_id_filter, P.SENSOR_ID_FILTER_SQL),
    (P.sensor_sql_view_filter, P.SENSOR_VIEW_FILTER_SQL),
    (P.sensor_event_time_column, P.SENSOR_EVENT_TIME_SQL),
    (P.sensor_global_mean, P.SENSOR_GLOBAL_MEAN_SQL),
    (P.sensor_final_mean, P.SENSOR_FINAL_MEAN_SQL),
    (P.sensor_id_tokens, P.SENSOR_ID_TOKENS_SQL),
    (P.sensor_id_fingerprint, P.SENSOR_ID_FINGERPRINT_SQL),
    (P.reading_redelivery_dedup, P.READING_DEDUP_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_sensor_jobs_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_fingerprint_forms_agree(spark, sf_small):
    from tidewater.session import read_table
    a = {r.sensor_id: r.fp for r in P.sensor_id_fingerprint(spark, sf_small, factor=7).collect()}
    b = {r.sensor_id: r.fp for r in P.sensor_id_fingerprint_columns(read_table(spark, sf_small, "readings"), 7).collect()}
    assert a == b


def test_records_formatted(spark, sensors):
    from tidewater.functions.numbers import java_text
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("s 1", None, None, 0, 1), ("a", 85.0, 5, 0, 2)], SCHEMA)
    got = [r[0] for r in df.select(F.concat(F.lit("T="), java_text("temperature"), F.lit(","),
                                            java_text("reading_ms"))).collect()]
    assert got == ["T=null,null", "T=85.0,5"]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_sql_window_clause_matches(spark, request, which):
    from tidewater.session import read_table
    sf = request.getfixturevalue(which)
    assert_same(P.moving_mean_sql(spark, read_table(spark, sf, "readings")), sf, P.SENSOR_MOVING_MEAN_3_SQL)


def test_positional_keys(spark):
    from tidewater.operators.folds import positional_keys
    df = spark.createDataFrame([("a", "b", 1)], "f0 string, f1 string, f2 int")
    assert positional_keys(df, 0, 2) == ["f0", "f2"]


def test_means_hold_for_very_small_and_very_large_values(spark):
    from tidewater.functions.numbers import exact_mean
    for value in (2e-7, 1e15, 30.1):
        got = spark.createDataFrame([(value,), (value,), (None,)], "v double").agg(exact_mean("v")).first()[0]
        assert got == pytest.approx(value, rel=1e-12)


@pytest.mark.parametrize("job", [P.sensor_tumble_stats, P.sensor_sql_tumble_1s])
def test_window_groups_are_spread_by_number_of_rows(spark, sf_small, capsys, job):
    job(spark, sf_small).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_tasks_for_groups_grow_with_the_rows(spark):
    from tidewater.operators.windows import group_tasks
    assert [group_tasks(spark.range(n)) for n in (0, 10, 30_000_000)] == [1, 1, 61]
