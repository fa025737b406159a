from collections import Counter

import pytest
from oracle_compare import assert_same, duck

from tidewater.functions.fingerprint import fingerprint
from tidewater.operators import udfs
from tidewater.plans import custom as P
from tidewater.plans import edits as E
from tidewater.plans import sensors as S


def test_python_fingerprint_matches_fixture():
    fp = P.java_hash_fingerprint(3)
    assert [fp(s) for s in ["sensor_1", "sensor_2", "", "a", "purchase", "a😀é"]] == \
        [-508564497, -508564497, 0, 291, 935018427, 173551615]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_user_scalar_function(spark, request, which):
    sf = request.getfixturevalue(which)
    assert_same(P.user_scalar_function(spark, sf), sf, P.USER_SCALAR_FUNCTION_SQL)


def test_user_function_equals_native(spark):
    df = spark.createDataFrame([("k" * i + "é😀",) for i in range(50)] + [(None,)], "s string")
    fn = udfs.scalar_function(P.java_hash_fingerprint(11), "bigint")
    got = df.select(fn("s").alias("a"), fingerprint("s", 11).alias("b")).collect()
    assert all(r.a == r.b for r in got)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_final_mean_user_aggregate(spark, request, which):
    sf = request.getfixturevalue(which)
    assert_same(P.sensor_final_mean(spark, sf), sf, S.SENSOR_FINAL_MEAN_SQL)


def test_map_with_setup_brute_force(spark, sf_odd):
    got = {r.line_id: (r.clean, r.n_words) for r in P.map_with_setup(spark, sf_odd).collect()}
    clean = P._normaliser()
    _, rows = duck(sf_odd, "SELECT line_id, line FROM text_lines")
    for line_id, line in rows:
        exp = None if line is None else clean(line)
        assert got[line_id][0] == exp
        if exp is not None:
            assert got[line_id][1] == (len(exp.split(" ")) if exp else 0)


def test_setup_runs_once_per_task(spark):
    calls = spark.sparkContext.accumulator(0)

    def setup():
        calls.add(1)
        return None

    df = spark.range(0, 10_000, numPartitions=4).selectExpr("id AS line_id", "CAST(id AS STRING) AS line")
    out = udfs.map_with_setup(df, setup, lambda _, b: b[["line_id"]], "line_id bigint")
    assert out.count() == 10_000
    assert calls.value == 4


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_group_function_brute_force(spark, request, which):
    from tidewater.plans.records import TUPLE_LINE_INGEST_SQL
    sf = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in P.group_function_apply(spark, sf).collect())
    _, rows = duck(sf, TUPLE_LINE_INGEST_SQL)
    groups = {}
    for _, f0, f1, f2 in rows:
        groups.setdefault(f0, []).append((f1, f2))
    exp = []
    for f0, items in groups.items():
        counts = Counter(f1 for f1, _ in items)
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for rank, (f1, n) in enumerate(best, 1):
            exp.append((f0, rank, f1, n, len(items), sum(f2 for _, f2 in items)))
    assert got == sorted(exp)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_edit_bytes_window(spark, request, which):
    sf = request.getfixturevalue(which)
    assert_same(E.edit_bytes_per_user_window(spark, sf), sf, E.EDIT_BYTES_PER_USER_WINDOW_SQL)


def test_split_udtf_matches_native(spark):
    from pyspark.sql import functions as F
    from tidewater.functions.text import java_split
    split = udfs.split_table_function("_")
    udfs.register_table_function(spark, "split_parts", split)
    df = spark.createDataFrame([("sensor_1",), ("a__b_",), ("",), ("__",), ("x😀_é",)], "s string")
    df.createOrReplaceTempView("ids_for_udtf")
    got = sorted(tuple(r) for r in spark.sql(
        "SELECT s, word, wlen FROM ids_for_udtf, LATERAL split_parts(s)").collect())
    native = sorted(tuple(r) for r in df.select("s", F.explode(java_split("s", "_")).alias("word"))
                    .select("s", "word", F.length("word").alias("wlen")).collect())
    assert got == native


def test_hot_group_is_summarised_per_task(spark):
    import pandas as pd
    # One dominant group spread over eight partitions, plus a cold one.
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'cold' ELSE 'hot' END AS k", "id % 7 AS v")

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf.groupby("k").agg(n=("v", "size"), s=("v", "sum")).reset_index()
        g["parts"] = 1
        return g

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [int(pdf["n"].sum())], "s": [int(pdf["s"].sum())],
                             "parts": [int(pdf["parts"].sum())]})

    got = {r.k: r for r in udfs.combine_groups(df, ["k"], partial, "k string, n long, s long, parts long",
                                               final, "k string, n long, s long, parts long").collect()}
    assert got["hot"].n == 7920 and got["cold"].n == 80
    assert got["hot"].s == sum(i % 7 for i in range(8000) if i % 100)
    assert got["hot"].parts >= 8


def test_smoothing_walks_through_groups_longer_than_a_batch(spark, tmp_path):
    rows = [("a", None if i % 7 == 3 else float(i * i % 50), 1000 - i // 2, 0, i) for i in range(500)] + [("b", None, 5, 1, 0), ("b", 2.0, None, 1, 1)]
    df = spark.createDataFrame([*rows, rows[5]], "sensor_id string, temperature double, reading_ms bigint, src_partition int, src_offset bigint")
    df.repartition(3).write.parquet(f"{tmp_path}/readings.parquet")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        got = {(r.sensor_id, r.src_offset): r.level for r in P.sensor_smoothed_temperature(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    level, expected = None, {("b", 0): None}
    for sensor, value, _, _, offset in sorted(rows[:500], key=lambda r: r[2:]):
        if value is not None:
            level = value if level is None else level + 0.2 * (value - level)
        expected[sensor, offset] = level
    assert {k: v if v == v else None for k, v in got.items()} == pytest.approx(expected)
