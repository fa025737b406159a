"""Chunked delivery to an external target.

Rows are handed to a caller-supplied ``send(chunk_id, table)`` in chunks of at
most ``n`` rows, inside the tasks, from Arrow batches. A partial chunk is flushed
when the partition (or micro-batch) ends. Chunk ids are the task's partition
number in the high bits and a per-partition counter in the low bits, so a
retried task re-sends the same chunks under the same ids; a target that stores
by chunk id is therefore idempotent. The returned DataFrame lists every
delivered row with its ``chunk_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

Sender = Callable[[int, pa.Table], None]


def arrow_files(path: str):
    """The file system of a ``qualified`` path for use inside tasks, and the path in it."""
    import pyarrow.fs as pafs

    if path.startswith("file:/"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def deliver_in_chunks(df: DataFrame, send: Sender, n: int = 1000) -> DataFrame:
    """Send ``df`` in chunks of at most ``n`` rows; return delivered rows with ``chunk_id``."""
    if n < 1:
        raise ValueError("chunk size must be positive")
    schema = StructType([StructField("chunk_id", LongType(), False), *df.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        counter = 0
        held: list[pa.RecordBatch] = []
        held_rows = 0

        def flush(table: pa.Table) -> pa.RecordBatch:
            nonlocal counter
            chunk_id = (part << 32) | counter
            counter += 1
            send(chunk_id, table)
            ids = pa.array([chunk_id] * table.num_rows, pa.int64())
            combined = table.combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([ids, *combined.columns], names=["chunk_id", *table.column_names])

        for batch in batches:
            start = 0
            while start < batch.num_rows:
                take = min(n - held_rows, batch.num_rows - start)
                held.append(batch.slice(start, take))
                held_rows += take
                start += take
                if held_rows == n:
                    yield flush(pa.Table.from_batches(held))
                    held, held_rows = [], 0
        if held_rows:
            yield flush(pa.Table.from_batches(held))

    return df.mapInArrow(run, schema)
