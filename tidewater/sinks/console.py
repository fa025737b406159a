"""Console output for inspection: a bounded preview of a table, or a stream's micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def show_rows(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Print at most ``n`` rows on the driver (a preview, never the whole table)."""
    df.show(n, truncate=truncate)


def console_stream(stream: DataFrame, mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print every micro-batch of a stream (up to ``rows`` rows each) to the driver's console."""
    return stream.writeStream.format("console").outputMode(mode).option("numRows", rows).option(
        "truncate", "false").start()
