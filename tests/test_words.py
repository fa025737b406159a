import pytest
from oracle_compare import assert_same, rows_of
from pyspark.sql import functions as F

from tidewater.functions.text import java_split
from tidewater.operators import words as W
from tidewater.plans import words as P
from tidewater.sinks.files import read_delimited


def test_java_split_rules(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), (None,), ("x\ty \r",)], "s string")
    got = [r.t for r in df.select(java_split("s").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], None, ["x\ty", "\r"]]


def test_word_count_fixture(spark):
    df = spark.createDataFrame([("hello flink",), ("hello world",), ("hello java",), ("hello scala",),
                                ("hello flink",)], "line string")
    got = dict(W.word_count(df).collect())
    assert got == {"hello": 5, "flink": 2, "world": 1, "java": 1, "scala": 1}


def test_word_count_keeps_empty_and_case(spark):
    df = spark.createDataFrame([("Kavo kavo",), ("a  b",), ("",), ("   ",), (None,)], "line string")
    got = dict(W.word_count(df).collect())
    assert got == {"Kavo": 1, "kavo": 1, "a": 1, "": 2, "b": 1}
    low = dict(W.word_count(df, lower=True).collect())
    assert low == {"kavo": 2, "a": 1, "b": 1}


@pytest.mark.parametrize("job,sql", [
    (P.lowercase_word_count, P.LOWERCASE_WORD_COUNT_SQL),
    (P.top_words, P.TOP_WORDS_SQL),
    (P.line_tokens, P.LINE_TOKENS_SQL),
    (P.token_lengths, P.TOKEN_LENGTHS_SQL),
    (P.marked_line_exclusion, P.UNMARKED_WORD_COUNT_SQL),
    (P.per_source_word_count, P.PER_SOURCE_WORD_COUNT_SQL),
    (P.line_frequency, P.LINE_FREQUENCY_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_word_jobs_match_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    assert_same(job(spark, sf), sf, sql)


def test_batch_word_count_writes_text_and_csv(spark, sf_small, tmp_path):
    out = str(tmp_path / "wc")
    counts = P.batch_word_count(spark, sf_small, out_dir=out, sep="\t")
    assert_same(counts, sf_small, P.WORD_COUNT_SQL)
    text = spark.read.option("lineSep", "\n").text(f"{out}/text")
    assert text.count() == counts.count()
    back = read_delimited(spark, f"{out}/csv", "word string, count bigint", sep="\t")
    assert rows_of(back) == rows_of(counts)
    with pytest.raises(Exception):
        P.batch_word_count(spark, sf_small, out_dir=out)


def test_partitioned_text_output_files(spark, sf_small, tmp_path):
    out = str(tmp_path / "parts")
    got = P.partitioned_text_output(spark, sf_small, n=5, out_dir=out)
    files = [p for p in (tmp_path / "parts").iterdir() if p.name.startswith("part-")]
    assert len(files) == 5
    assert_same(got, sf_small, P.LOWERCASE_WORD_COUNT_SQL)
    words = got.count()
    again = P.partitioned_text_output(spark, sf_small, n=3, out_dir=out)
    assert len([p for p in (tmp_path / "parts").iterdir() if p.name.startswith("part-")]) == 3
    assert again.count() == words


def test_top_k_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("é",)], "line string")
    got = [(r.rank, r.word, r["count"]) for r in W.top_k(W.word_count(df), 3).collect()]
    assert got == [(1, "B", 1), (2, "a", 1), (3, "b", 1)]
    assert W.top_k(W.word_count(df), 10).count() == 4


def test_long_runs_of_spaces_split_in_linear_time(spark):
    from tidewater.functions.text import java_split, strip_white
    text = "a" + " " * 100_000 + "b  "
    row = spark.createDataFrame([(text,)], "t string").select(F.size(java_split("t")).alias("n"), F.length(strip_white("t")).alias("m")).first()
    assert (row.n, row.m) == (100_001, 100_002)
