"""Totals committed batch by batch."""

import pytest
from pyspark.sql import functions as F

from tidewater.plans.streams import tuple_window_fold
from tidewater.streaming import commits


def test_many_batches_leave_few_parts(spark, tmp_path):
    rows = [(b, b % 3 if b % 5 else None, b) for b in range(50)]
    for b, k, v in rows:
        spark.createDataFrame([(b // 10, k, v)], "t int, k int, v int").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("t int, k int, v int").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    told = {}

    def tell(changed, batch_id):
        told.update({(r.t, r.k): r.v for r in changed.collect()})

    out = str(tmp_path / "out")
    commits.accumulate(stream, lambda batch: batch.groupBy("t", "k").agg(F.sum("v").alias("v")), ["t", "k"], out, str(tmp_path / "state"), also=tell, most=4)
    expected = {}
    for b, k, v in rows:
        expected[b // 10, k] = expected.get((b // 10, k), 0) + v
    assert {(r.t, r.k): r.v for r in commits.committed_totals(spark, out, ["t", "k"]).collect()} == expected == told
    # 50 batches in parts of 16, 16, 16, 1 and 1.
    assert [b - a + 1 for a, b, _ in commits.committed_parts(spark, out)] == [16, 16, 16, 1, 1]
    assert len(list((tmp_path / "out" / "parts").iterdir())) == 5


def test_folds_over_many_batches_follow_the_order_of_their_window(spark, tmp_path):
    # Lines arrive in another order than their times, so every window is changed by several batches.
    lines = [(i, f"a{i % 2} b{i} 7", i * 7 % 20) for i in range(20)]
    for k in range(3):
        spark.createDataFrame(lines[k::3], "line_no bigint, line string, second int").select(
            "line_no", "line", F.timestamp_seconds("second").alias("arrival_ts")).coalesce(1).write.mode("append").parquet(str(tmp_path / "tuple_lines.parquet"))
        folded = tuple_window_fold(spark, str(tmp_path), str(tmp_path / "out")).collect()
    got = {(r.window_start.second, r.key_f0): (r.f1, r.f2) for r in folded}
    assert len(got) == 8
    for (start, key), (names, total) in got.items():
        own = sorted((s, i) for i, _, s in lines if s // 5 * 5 == start and f"a{i % 2}" == key)
        assert (names, total) == ("".join(f"b{i}" for _, i in own), 7 * len(own))


def test_last_rows_survive_merging_of_parts(spark, tmp_path):
    for b in range(10):
        spark.createDataFrame([(b % 3, b)], "k int, v int").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("k int, v int").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    last = commits.keep_latest(stream.groupBy("k").agg(F.sum("v").alias("v")), ["k"], out, str(tmp_path / "state"), most=4)
    assert {(r.k, r.v) for r in last.collect()} == {(k, sum(range(k, 10, 3))) for k in range(3)}
    assert len(commits.committed_parts(spark, out)) < 10


def test_a_batch_counts_once_and_only_when_committed(spark, tmp_path):
    out = str(tmp_path / "out")
    first = commits.commit_batch(spark, out, 0, spark.range(5).write.parquet)
    assert commits.commit_batch(spark, out, 0, spark.range(7).write.parquet) == first

    def stopped(folder):
        spark.range(3).write.parquet(f"{folder}/rows")
        raise RuntimeError("stopped between rows and totals")

    with pytest.raises(RuntimeError):
        commits.commit_batch(spark, out, 1, stopped)
    assert commits.committed_parts(spark, out) == [(0, 0, first)]
    assert spark.read.parquet(first).count() == 5


def test_last_rows_are_found_without_sorting(spark, capsys):
    parts = spark.createDataFrame([("a", 1, None, 0), ("a", 2, 1.5, 1), ("a", 3, None, 2), ("b", 4, 2.5, 0)], "k string, n long, v double, batch long")
    last = commits.last_rows(parts, ["k"])
    assert sorted(tuple(r) for r in last.collect()) == [("a", 3, None, 2), ("b", 4, 2.5, 0)]
    last.explain()
    assert "SortAggregate" not in capsys.readouterr().out
