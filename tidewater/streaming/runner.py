"""Running streaming queries to completion, with files as their output.

``drain`` runs a streaming DataFrame over everything currently available
(``availableNow``), resumable from its checkpoint: a restarted run continues
after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a drained query to end; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def drain(stream: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
          options: dict[str, str] | None = None, available_now: bool = True,
          interval: str | None = None) -> StreamingQuery:
    """Append a stream to files at ``out_dir`` (the file sink's own log makes it exactly once)."""
    w = stream.writeStream.format(fmt).outputMode(mode).options(**(options or {})).option("path", out_dir)
    q = _start(w, checkpoint, available_now, interval)
    return await_done(q) if available_now else q
