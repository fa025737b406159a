import pytest
from oracle_compare import assert_same

from tidewater.operators import folds
from tidewater.plans import records as P
from tidewater.sources import ingest


@pytest.mark.parametrize("job,sql", [
    (P.sensor_line_ingest, P.SENSOR_LINE_INGEST_SQL),
    (P.sensor_json_publish, P.SENSOR_JSON_PUBLISH_SQL),
    (P.topic_table_sql_filter, P.TOPIC_TABLE_SQL_FILTER_SQL),
    (P.sensor_count_per_id, P.SENSOR_COUNT_PER_ID_SQL),
    (P.tuple_line_ingest, P.TUPLE_LINE_INGEST_SQL),
    (P.tuple_fold_by_key, P.TUPLE_FOLD_SQL),
    (P.tuple_window_fold, P.TUPLE_WINDOW_FOLD_SQL),
    (P.score_line_ingest, P.SCORE_LINE_INGEST_SQL),
    (P.score_fold_by_english, P.SCORE_FOLD_SQL),
    (P.score_window_fold_by_english, P.SCORE_WINDOW_FOLD_SQL),
    (P.score_lines_concat_by_english, P.SCORE_CONCAT_BY_ENGLISH_SQL),
    (P.score_window_join_by_gender, P.SCORE_JOIN_BY_GENDER_SQL),
    (P.score_records_formatted, P.SCORE_RECORDS_FORMATTED_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_record_jobs_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_sensor_message_classes(spark):
    # Made-up messages covering each dirty form.
    msgs = ["sensor_7 21.4 1905812345678", "", "   ", None, "sensor_1 n/a 1", "sensor_1 20,1 1",
            "a  1.0 2", "a 1.0 2  ", "a\t1.0\t2", "a 1.0 2 extra", "a -4.0000e+00 2", "a 1.0 2\r",
            "a 1.0 99999999999999999999", " 1.0 2"]
    df = spark.createDataFrame([(0, i, m) for i, m in enumerate(msgs)], "src_partition int, src_offset bigint, msg_value string")
    got = {r.src_offset: (r.status, r.reason) for r in ingest.parse_sensor_messages(df).collect()}
    assert [got[i][0] for i in range(len(msgs))] == [
        "valid", "skipped", "skipped", "skipped", "malformed", "malformed", "malformed", "valid",
        "malformed", "malformed", "valid", "malformed", "malformed", "malformed"]
    assert got[13][1] == "empty_id" and got[12][1] == "bad_timestamp" and got[4][1] == "bad_temperature"


def test_tuple_fold_fixture(spark):
    rows = spark.createDataFrame([(1, "hello", "flink", 0), (2, "hello", "flink", 1), (3, "hello", "java", 0)],
                                 "line_no bigint, f0 string, f1 string, f2 int")
    got = {(r.key_f0, r.key_f2): (r.f0, r.f1, r.f2) for r in folds.tuple_fold(rows, ["line_no"]).collect()}
    assert got == {("hello", 0): ("hellohello", "flinkjava", 0), ("hello", 1): ("hello", "flink", 1)}


def test_student_fold_fixture(spark):
    lines = ["xiaoming\t18\tm\t2\t1\t2\t3", "xiaohong\t19\tf\t1\t4\t5\t3", "xiaoli\t20\tm\t1\t7\t8\t9"]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    rows = ingest.valid_rows(ingest.parse_score_lines(df), ["line_no", "name", "age", "gender", "grade_and_scores"])
    got = {r.key_english: (r.name, r.age, r.gender, r.grade_and_scores.grade,
                           tuple(r.grade_and_scores.scores)) for r in folds.student_fold(rows, ["line_no"]).collect()}
    assert got[3.0] == ("xiaomingxiaohong", 37, "mf", 3, (5.0, 7.0, 6.0))
    assert got[9.0] == ("xiaoli", 20, "m", 1, (7.0, 8.0, 9.0))


def test_quarantine_counts(spark, sf_small, tmp_path):
    parsed = P.parsed_sensor_messages(spark, sf_small)
    counts = ingest.write_quarantine(parsed, str(tmp_path / "q"), ["src_partition", "src_offset", "raw_value"])
    total = spark.read.parquet(f"{sf_small}/sensor_messages.parquet").count()
    assert counts["valid"] + counts["skipped"] + counts["quarantined"] == total
    q = spark.read.parquet(str(tmp_path / "q"))
    assert q.count() == counts["quarantined"] and set(q.columns) == {"src_partition", "src_offset", "raw_value", "reason"}


@pytest.mark.parametrize(("size", "ms"), [("10 seconds", 10_000), ("7 seconds", 7_000), ("1 day", 86_400_000)])
def test_windows_must_end_in_writable_years(spark, size, ms):
    first, end = ingest.FIRST_MS, ingest.END_MS
    times = [edge + n * ms + k for edge in (first, end) for n in (-2, -1, 0, 1) for k in (-1, 0, 1)] + [0, -2**63, 2**63 - 1]
    df = spark.createDataFrame([(0, i, f"s 1.5 {t}") for i, t in enumerate(times)], "src_partition int, src_offset long, msg_value string")
    got = {r.src_offset: r.reason for r in ingest.with_valid_windows(ingest.parse_sensor_messages(df), size).collect()}
    assert got == {i: None if first <= t - t % ms + ms < end else "window_out_of_range" for i, t in enumerate(times)}


def test_status_agrees_with_the_reason_and_needs_no_fields(spark, capsys):
    # Messages made up for the test, with white space and numbers that are easily taken for valid.
    texts = {None: "blank", "": "blank", " \t\n": "blank", "s 1 2": None, "s 1 2  ": None, "s\n +1.5e3 -2": None, "s 1e999 2": None, "s  1 2": "field_count", " s 1": "empty_id",
             " s 1 2": "field_count", " 1 2": "empty_id", "s 1 2\n": "bad_timestamp", "s 1\t2": "field_count", "s 1. 2": "bad_temperature", "s 1 +2": "bad_timestamp",
             "s 1 9223372036854775807": None, "s 1 9223372036854775808": "bad_timestamp", "s 1 2 x": "field_count", "s NaN 2": "bad_temperature", "s 1 ٣": "bad_timestamp"}
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "src_partition int, src_offset long, msg_value string")
    parsed = ingest.parse_sensor_messages(df)
    status = {None: "valid", "blank": "skipped"}
    assert {r.raw_value: (r.status, r.reason) for r in parsed.collect()} == {t: (status.get(why, "malformed"), why) for t, why in texts.items()}
    ingest.valid_rows(parsed, ["sensor_id"]).explain()
    chosen = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert chosen and not any(" split(" in line for line in chosen)
