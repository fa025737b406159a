"""Sums and means of values of every size, against exact fractions."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidewater.functions.numbers import exact_parts, exact_sum, parts_value, same_value
from tidewater.plans import changelogs, sensors

# Temperatures made up for the test, among them a repeated mean that has no finite decimal form.
VALUES = [2e-7, 2e-7, 2e-7, None, 1e15, 1e15, 0.1, 0.1234567, 0.1234567, 0.1234567, -1e15, 30.1, 4e-12]


def mean(values):
    some = [Fraction(repr(v)) for v in values if v is not None]
    return float(sum(some) / len(some)) if some else None


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("readings"))
    rows = [(s, v, 1000 * i, 0, i) for i, v in enumerate(VALUES) for s in ("one",)]
    rows += [("tiny", 2e-7, 1000 * i, 1, i) for i in range(3)]
    df = spark.createDataFrame(rows, "sensor_id string, temperature double, reading_ms bigint, src_partition int, src_offset bigint")
    df.withColumn("arrival_ts", F.timestamp_millis("reading_ms")).coalesce(1).write.parquet(f"{base}/readings.parquet")
    return base


def test_moving_means(spark, readings):
    got = {r.src_offset: r.avg_temp for r in sensors.sensor_moving_mean_3(spark, readings).where("sensor_id = 'one'").collect()}
    assert got == pytest.approx({i: mean(VALUES[max(0, i - 2):i + 1]) for i in range(len(VALUES))}, rel=1e-15)


@pytest.mark.parametrize("job", [changelogs.sensor_mean_changelog, changelogs.sensor_mean_changelog_stream])
def test_running_means(spark, readings, job):
    log = job(spark, readings)
    adds = [r.avg_temp for r in log.where("is_add AND sensor_id = 'one'").orderBy("seq").collect()]
    means = [mean(VALUES[:i + 1]) for i in range(len(VALUES))]
    assert adds == pytest.approx([m for i, m in enumerate(means) if i == 0 or m != means[i - 1]], rel=1e-15)
    assert [(r.is_add, r.avg_temp) for r in log.where("sensor_id = 'tiny'").collect()] == [(True, 2e-7)]


def test_sums_of_any_doubles(spark):
    draw = random.Random(5)
    values = [draw.uniform(-1, 1) * 10 ** draw.randint(-9, 18) for _ in range(400)]
    df = spark.createDataFrame([(i % 20, v) for i, v in enumerate(values)], "k int, v double").repartition(7)
    for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect():
        assert r.s == pytest.approx(float(sum(Fraction(repr(v)) for v in values[r.k::20])), rel=1e-15)
    odd = spark.createDataFrame([(float("inf"),), (1.5e300,), (1e-30,)], "v double")
    assert [r[0] for r in odd.select(parts_value(exact_parts("v"))).collect()] == [float("inf"), 1.5e300, 1e-30]


@pytest.mark.parametrize(("a", "b", "c", "same"), [
    (0.5, 0.4999998, 2e-7, True), (1.0, 0.3, 0.7, True), (1.0, 0.3, 0.70000001, False), (1e15, 1e15 - 1, 1.0, True), (1e15, 1e15, 2e-7, False)])
def test_comparison_without_rounding(spark, a, b, c, same):
    row = spark.createDataFrame([(a, b, c)], "a double, b double, c double")
    a, b, c = (exact_parts(x) for x in "abc")
    assert row.select(same_value(a, {k: b[k] + c[k] for k in a})).first()[0] is same
