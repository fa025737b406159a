import pytest
from pyspark.sql import functions as F

from tidewater.plans import changelogs, custom, sensors, streams, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow",
                "MapInArrow", "FlatMapGroupsInArrow")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliding_counts_every_token_five_times(spark, sf_small):
    sliding = streams.sliding_word_count_stream(spark, sf_small).agg(F.sum("count")).first()[0]
    batch = words.batch_word_count(spark, sf_small).agg(F.sum("count")).first()[0]
    assert sliding == 5 * batch


def test_word_changelog_ends_at_word_count(spark, sf_small):
    log = changelogs.word_count_changelog(spark, sf_small)
    net = log.groupBy("word").agg(F.sum(F.when(F.col("is_add"), F.col("count")).otherwise(-F.col("count")))
                                  .alias("net"), F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("rows"))
    last = log.where("is_add").groupBy("word").agg(F.max("count").alias("count"))
    expected = {r.word: r["count"] for r in words.lowercase_word_count(spark, sf_small).collect()}
    assert {r.word: r["count"] for r in last.collect()} == expected
    assert all(r.rows == 1 for r in net.collect())


def test_mean_changelog_ends_at_final_mean(spark, sf_small):
    log = changelogs.sensor_mean_changelog(spark, sf_small)
    last = log.where("is_add").groupBy("sensor_id").agg(F.max_by("avg_temp", "seq").alias("avg_temp"))
    final = {r.sensor_id: r.avg_temp for r in custom.sensor_final_mean(spark, sf_small).collect()
             if r.avg_temp is not None}
    assert {r.sensor_id: r.avg_temp for r in last.collect()} == final


def test_running_totals_end_at_batch_counts(spark, sf_small):
    run = changelogs.running_word_count(spark, sf_small).groupBy("word").agg(F.max("total").alias("count"))
    counts = {r.word: r["count"] for r in words.batch_word_count(spark, sf_small).collect()}
    assert {r.word: r["count"] for r in run.collect()} == counts


def test_window_counts_add_up(spark, sf_small):
    stats = sensors.sensor_tumble_stats(spark, sf_small).agg(F.sum("cnt")).first()[0]
    rows = spark.read.parquet(f"{sf_small}/readings.parquet").where("reading_ms IS NOT NULL").count()
    assert stats == rows
