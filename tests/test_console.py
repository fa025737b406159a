"""Previews on the console."""

from tidewater.sinks.console import console_stream, show_rows


def test_preview_prints_no_more_than_asked(spark, capsys):
    show_rows(spark.range(50), 3)
    printed = capsys.readouterr().out
    assert "only showing top 3 rows" in printed and "|49 " not in printed


def test_stream_batches_go_to_the_console(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    query = console_stream(spark.readStream.schema("id bigint").parquet(str(tmp_path / "in")), rows=2)
    try:
        query.processAllAvailable()
        assert query.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming.ConsoleTable")
        assert sum(p["numInputRows"] for p in query.recentProgress) == 3
    finally:
        query.stop()
