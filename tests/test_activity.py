import json

import pytest
from oracle_compare import assert_same, rows_of
from pyspark.sql import functions as F

from tidewater.operators.reduce import reduce_groups
from tidewater.plans import activity as A
from tidewater.streaming.commits import commit_batch, committed_parts


@pytest.mark.parametrize("job,sql", [
    (A.sensor_silence_report, A.SENSOR_SILENCE_SQL),
    (A.editor_sessions, A.EDITOR_SESSIONS_SQL),
    (A.profile_history, A.PROFILE_HISTORY_SQL),
    (A.url_host_traffic, A.URL_HOST_TRAFFIC_SQL),
    (A.trending_words_hourly, A.TRENDING_WORDS_SQL),
    (A.editor_hour_top_edit, A.EDITOR_HOUR_TOP_EDIT_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_reports_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_reducer_result_does_not_depend_on_the_split(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("n")).withColumn("k", F.nullif("k", F.lit(2)))

    def add(a, b):
        return a.assign(n=a["n"] + b["n"])

    expected = rows_of(rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert rows_of(reduce_groups(rows.repartition(7), ["k"], add)) == expected
    assert rows_of(reduce_groups(rows.coalesce(1), ["k"], add)) == expected
    assert reduce_groups(rows.where("false"), ["k"], add).isEmpty()


def test_committed_batch_is_visible_whole_and_stays(spark, tmp_path):
    out = str(tmp_path / "out")
    commit_batch(spark, out, 0, spark.range(5).write.parquet)
    spark.range(9).write.parquet(f"{out}/parts/stopped")  # written, but stopped before its commit
    commit_batch(spark, out, 0, spark.range(7).write.parquet)
    assert spark.read.parquet(*[folder for _, _, folder in committed_parts(spark, out)]).count() == 5


def test_few_lines_still_fill_all_files(spark, tmp_path):
    from tidewater.sinks.files import read_lines, write_lines
    out = str(tmp_path / "lines")
    write_lines(spark.createDataFrame([("a",), ("b",)], "line string"), out, files=8)
    assert len(list((tmp_path / "lines").glob("part-*"))) == 8
    assert read_lines(spark, out).count() == 2


def test_user_function_keeps_all_digits_beside_a_null(spark):
    from tidewater.operators.udfs import scalar_function
    big = scalar_function(lambda text: 2**53 + 1, "bigint")
    rows = spark.createDataFrame([("a",), (None,)], "s string").coalesce(1).select(big("s").alias("n")).collect()
    assert [r.n for r in rows] == [2**53 + 1, None]
