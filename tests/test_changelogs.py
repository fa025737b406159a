import pytest
from pyspark.sql import functions as F
from oracle_compare import assert_same, duck

from tidewater.plans import changelogs as P
from tidewater.plans import words as Wp


@pytest.mark.parametrize("job,sql", [
    (P.running_word_count, P.RUNNING_WORD_COUNT_SQL),
    (P.word_count_changelog, P.WORD_COUNT_CHANGELOG_SQL),
    (P.global_mean_changelog, P.GLOBAL_MEAN_CHANGELOG_SQL),
    (P.sensor_mean_changelog, P.SENSOR_MEAN_CHANGELOG_SQL),
    (P.sensor_latest_documents, P.SENSOR_LATEST_DOCUMENTS_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_changelog_jobs_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_small_chunks_same_result(spark, sf_odd):
    a = P.global_mean_changelog(spark, sf_odd, target_rows=20_000)
    assert_same(a, sf_odd, P.GLOBAL_MEAN_CHANGELOG_SQL)


def test_mean_changelog_fixture(spark):
    rows = [("sensor_1", 30.1, 1, 0, 1), ("sensor_2", 32.1, 2, 0, 2), ("sensor_1", 33.1, 3, 0, 3),
            ("sensor_1", None, 4, 0, 4), ("sensor_1", 35.1, 5, 0, 5)]
    df = spark.createDataFrame(rows, "sensor_id string, temperature double, ms long, src_partition int, src_offset long")
    df = df.selectExpr("*", "timestamp_millis(ms * 1000) AS arrival_ts")
    got = [(r.seq, r.is_add, round(r.avg_temp, 4)) for r in
           P.mean_changelog_rows(df, by_sensor=True).where("sensor_id = 'sensor_1'").orderBy("seq", "is_add").collect()]
    assert got == [(1, True, 30.1), (3, False, 30.1), (3, True, 31.6), (5, False, 31.6), (5, True, 32.7667)]


def test_running_count_fixture(spark):
    letters = ["a", "a", "b", "b", "c", "c", "c", "c", "c"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(letters)], "line_id long, line string")
    df = df.selectExpr("line_id", "'x' AS source", "line", "timestamp_seconds(line_id) AS arrival_ts")
    got = [(r.word, r.total) for r in P.running_word_count_batch(df, target_rows=2).orderBy("line_id").collect()]
    assert got == [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1), ("c", 2), ("c", 3), ("c", 4), ("c", 5)]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_distinct_words_within_bounds(spark, request, which):
    sf = request.getfixturevalue(which)
    got = {r.hour_start.replace(tzinfo=None): r.words for r in Wp.approx_distinct_words_per_hour(spark, sf).collect()}
    _, exact = duck(sf, """
        SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS h, count(DISTINCT w)
        FROM (SELECT arrival_ts, unnest(list_filter(string_split(lower(line), ' '), lambda x: x <> '')) AS w
              FROM text_lines WHERE line IS NOT NULL) GROUP BY h""")
    assert len(got) == len(exact)
    for h, n in exact:
        est = got[h]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_heavy_hitters_within_bounds(spark, request, which):
    sf = request.getfixturevalue(which)
    got = {r.word: r.est_count for r in Wp.approx_heavy_hitter_words(spark, sf).collect()}
    _, exact = duck(sf, Wp.LOWERCASE_WORD_COUNT_SQL)
    counts = dict(exact)
    total = sum(counts.values())
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.009 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * total


@pytest.mark.parametrize("target", [5000])
def test_chunked_paths_match_sql(spark, sf_odd, target):
    # A small target splits a hot key and the global order into more parts.
    assert_same(P.sensor_mean_changelog(spark, sf_odd, target_rows=target), sf_odd, P.SENSOR_MEAN_CHANGELOG_SQL)
    assert_same(P.word_count_changelog(spark, sf_odd, target_rows=target), sf_odd, P.WORD_COUNT_CHANGELOG_SQL)
    assert_same(P.running_word_count(spark, sf_odd, target_rows=target), sf_odd, P.RUNNING_WORD_COUNT_SQL)


def test_chunked_stream_changelogs_match_sql(spark, sf_odd):
    assert_same(P.word_count_changelog_stream(spark, sf_odd, target_rows=20_000), sf_odd, P.WORD_COUNT_CHANGELOG_SQL)
    assert_same(P.mean_changelog_stream(spark, sf_odd, True, target_rows=20_000), sf_odd, P.SENSOR_MEAN_CHANGELOG_SQL)
    assert_same(P.mean_changelog_stream(spark, sf_odd, False, target_rows=20_000), sf_odd, P.GLOBAL_MEAN_CHANGELOG_SQL)
    assert_same(P.running_word_count_stream(spark, sf_odd, target_rows=20_000), sf_odd, P.RUNNING_WORD_COUNT_SQL)


@pytest.mark.parametrize("times", [[0] + [10**6 + i for i in range(999)], [5] * 900 + list(range(6, 106))],
                         ids=["one row far off", "many equal times"])
def test_parts_stay_even_and_ordered(spark, times):
    from tidewater.operators import running as R
    df = spark.createDataFrame([("hot", t, i) for i, t in enumerate(times)], "k string, t long, i long")
    split, part = R.ordered_parts(df, ["k"], ["t", "i"], target_rows=100)
    sizes = split.groupBy(part.alias("p")).agg(F.count("*").alias("n"), F.min("i").alias("lo"), F.max("i").alias("hi")).orderBy("p").collect()
    assert max(r.n for r in sizes) < 300
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:], strict=False))
    totals = R.running_totals(split, ["k"], ["t", "i"], part).orderBy("i").collect()
    assert [r.position for r in totals] == list(range(1, len(times) + 1))


@pytest.mark.parametrize("job", [P.global_mean_changelog_stream, P.sensor_mean_changelog_stream])
def test_mean_changelogs_sort_their_rows_into_parts_once(spark, sf_small, monkeypatch, job):
    splits, split = [], P.R.ordered_parts
    monkeypatch.setattr(P.R, "ordered_parts", lambda *args: splits.append(args) or split(*args))
    job(spark, sf_small)
    assert len(splits) == 1


def test_numbering_ordered_rows_needs_no_second_sort(spark, capsys):
    from tidewater.operators import running as R
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("t"))
    parts, _ = R.ordered_parts(df, [], ["t"], 100, lambda split: R.placed(split, ["t"]))
    rows = R.numbered(parts, before=5)
    assert rows.select("part").distinct().count() > 5
    assert [r.seq - r.t for r in rows.collect()] == [6] * 1000
    rows.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan


def test_changelogs_read_their_ordered_rows_once(spark, capsys):
    rows = [("s1", 20.0, 0), (None, 99.0, 1), ("s1", None, 2), ("s1", 30.0, 3), ("s1", 30.0, 3)]
    df = spark.createDataFrame(rows, "sensor_id string, temperature double, src_offset long")
    df = df.selectExpr("*", "0 AS src_partition", "timestamp_seconds(src_offset) AS arrival_ts")
    log = P.mean_changelog_rows(df, by_sensor=True)
    # Readings without a sensor count for the position only; a redelivered one is one more arrival.
    assert [(r.seq, r.is_add, round(r.avg_temp, 3)) for r in log.orderBy("seq", "is_add").collect()] == [
        (1, True, 20.0), (4, False, 20.0), (4, True, 25.0), (5, False, 25.0), (5, True, 26.667)]
    log.explain("extended")
    physical = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert physical.count("/ordered_parts/") == 1
