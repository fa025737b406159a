"""A message topic kept as Parquet files: transactional writes, streams that resume by offset.

Tasks stage their rows as files that no reader looks at. When all tasks have ended, the commit
names these files in one small list, and only listed files are ever read. Rows thus
appear all at once or not at all, on any file system, as nothing is renamed. A micro-batch that is replayed
after it was committed finds its list and discards its new files.

Each list also holds the offsets that its files cover, per partition of the topic. A stream
keeps the next offset of every partition in its checkpoint, reads on from there after a stop, and opens
only the files it needs. Within a partition, later commits hold higher offsets.

Any rows can be written; only those with ``src_partition`` and ``src_offset`` can be streamed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, DataSourceStreamReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.session import qualified
from tidewater.sinks.chunked import arrow_files
from tidewater.streaming.runner import await_done

PARTITION, OFFSET = "src_partition", "src_offset"


@dataclass
class Staged(WriterCommitMessage):
    """A file that a task has written, and the offsets in it: first and next for each partition."""

    name: str
    rows: int
    spans: dict[str, list[int]]


def _cover(spans: dict[str, list[int]], batch: pa.RecordBatch) -> None:
    found = pa.table({"p": batch[PARTITION], "o": batch[OFFSET]}).group_by("p").aggregate([("o", "min"), ("o", "max")])
    for r in found.to_pylist():
        low, high = spans.get(str(r["p"]), (r["o_min"], 0))
        spans[str(r["p"])] = [min(low, r["o_min"]), max(high, r["o_max"] + 1)]


class LogWriter(DataSourceArrowWriter, DataSourceStreamArrowWriter):
    """Stages one file per task and lists all of them in one commit."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Staged:
        fs, root = arrow_files(self.path)
        staged, out = Staged(f"{uuid.uuid4().hex}.parquet", 0, {}), None
        for batch in iterator:
            if out is None:
                fs.create_dir(f"{root}/data", recursive=True)
                out = pq.ParquetWriter(f"{root}/data/{staged.name}", batch.schema, filesystem=fs)
            out.write_batch(batch)
            staged.rows += len(batch)
            if PARTITION in batch.schema.names and OFFSET in batch.schema.names:
                _cover(staged.spans, batch)
        if out:
            out.close()
        return staged

    def commit(self, messages: list[Staged | None], batchId: int | None = None) -> None:
        fs, root = arrow_files(self.path)
        name = f"{root}/commits/{uuid.uuid4().hex if batchId is None else f'batch-{batchId:012d}'}.json"
        if fs.get_file_info(name).type.name != "NotFound":
            self.abort(messages)
            return
        fs.create_dir(f"{root}/commits", recursive=True)
        with fs.open_output_stream(name) as out:
            out.write(json.dumps([{"name": m.name, "spans": m.spans} for m in messages if m and m.rows]).encode())

    def abort(self, messages: list[Staged | None], batchId: int | None = None) -> None:
        """Remove the files that this write has staged."""
        fs, root = arrow_files(self.path)
        for m in messages:
            if m and m.rows:
                fs.delete_file(f"{root}/data/{m.name}")


@lru_cache(100_000)
def _listed(path: str, name: str) -> list[dict]:
    fs, root = arrow_files(path)
    with fs.open_input_stream(f"{root}/commits/{name}") as lines:
        return json.loads(lines.read())


def committed_files(path: str) -> list[dict]:
    """``name`` and ``spans`` of every committed file; a list still being written doesn't count yet."""
    import pyarrow.fs as pafs

    fs, root = arrow_files(path)
    found = []
    for info in fs.get_file_info(pafs.FileSelector(f"{root}/commits", allow_not_found=True)):
        try:
            found += _listed(path, info.base_name)
        except json.JSONDecodeError:
            continue
    return found


class LogReader(DataSourceStreamReader):
    """Offsets are the next one to read of each partition; a task reads one file."""

    def __init__(self, path: str, start: dict[str, int]):
        self.path, self.start = path, start

    def initialOffset(self) -> dict:
        return self.start

    def latestOffset(self) -> dict:
        ends = dict(self.start)
        for file in committed_files(self.path):
            for part, (_, end) in file["spans"].items():
                ends[part] = max(end, ends.get(part, 0))
        return ends

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        tasks = []
        for file in committed_files(self.path):
            wanted = {int(p): (start.get(p, 0), end.get(p, 0)) for p, (a, b) in file["spans"].items() if max(a, start.get(p, 0)) < min(b, end.get(p, 0))}
            if wanted:
                tasks.append(InputPartition((file["name"], wanted)))
        return tasks

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        name, wanted = partition.value
        fs, root = arrow_files(self.path)
        with fs.open_input_file(f"{root}/data/{name}") as file:
            for batch in pq.ParquetFile(file).iter_batches(10_000):
                part, offset = batch[PARTITION], batch[OFFSET]
                keep = pa.array([False] * len(batch))
                for p, (low, high) in wanted.items():
                    inside = pc.and_(pc.greater_equal(offset, low), pc.less(offset, high))
                    keep = pc.or_(keep, pc.and_(pc.equal(part, p), inside))
                yield batch.filter(keep)


class TopicLog(DataSource):
    """The ``topic_log`` format; ``path`` is its folder, ``start`` the first offsets as JSON."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def writer(self, schema: StructType, overwrite: bool) -> LogWriter:
        if overwrite:
            raise ValueError("a topic log is only appended to")
        return LogWriter(self.options["path"])

    def streamWriter(self, schema: StructType, overwrite: bool) -> LogWriter:
        return LogWriter(self.options["path"])

    def streamReader(self, schema: StructType) -> LogReader:
        return LogReader(self.options["path"], json.loads(self.options.get("start", "{}")))


def append_to_log(df: DataFrame, path: str) -> None:
    """Commit the rows of ``df`` to the log at ``path``, all or none."""
    df.sparkSession.dataSource.register(TopicLog)
    df.write.format("topic_log").option("path", qualified(df.sparkSession, path)).mode("append").save()


def stream_log(spark: SparkSession, path: str, schema: StructType | str, start: dict[int, int] | None = None) -> DataFrame:
    """The log as a stream from ``start``, the first offset by partition (others from their beginning).

    A query that has a checkpoint reads on after the last offsets it processed.
    """
    spark.dataSource.register(TopicLog)
    first = json.dumps({str(p): o for p, o in (start or {}).items()})
    return spark.readStream.format("topic_log").schema(schema).option("path", qualified(spark, path)).option("start", first).load()


def drain_to_log(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run ``stream`` over all that is available and commit each micro-batch to the log at ``path`` exactly once."""
    spark = stream.sparkSession
    spark.dataSource.register(TopicLog)
    writer = stream.writeStream.format("topic_log").option("path", qualified(spark, path)).option("checkpointLocation", checkpoint)
    return await_done(writer.trigger(availableNow=True).start())


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All committed rows of the log at ``path``."""
    path = qualified(spark, path)
    files = [f"{path}/data/{f['name']}" for f in committed_files(path)]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
