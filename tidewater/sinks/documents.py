"""Document-index delivery as bulk request bodies.

A search index ingests newline-delimited bulk bodies: an action line followed by
the document source. ``bulk_bodies`` builds those lines natively (``to_json``);
``write_bulk`` lands them as files, one folder per batch, so a replayed batch
overwrites its own folder instead of adding to the index twice. Documents
without an id are plain ``index`` actions; documents with an id replace the
previous document of that id.

``index_content`` replays landed bulk folders in batch order and returns what
the index holds afterwards: every id-less document, and the last document per id.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_JSON = {"ignoreNullFields": "false"}


def document(*cols: Column | str) -> Column:
    """A JSON object of the given columns; null values are written as JSON null."""
    return F.to_json(F.struct(*cols), _JSON)


def bulk_bodies(docs: DataFrame, doc: str = "doc", doc_id: str | None = None, order: str | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of (``action``, ``doc``, ``doc_id``, ``ord``, *keep) for a bulk request."""
    action = (F.to_json(F.struct(F.struct(F.col(doc_id).alias("_id")).alias("index")))
              if doc_id else F.lit('{"index":{}}'))
    return docs.select(*keep, action.alias("action"), F.col(doc).alias("doc"),
                       (F.col(doc_id) if doc_id else F.lit(None).cast("string")).alias("doc_id"),
                       (F.col(order).cast("bigint") if order else F.lit(0).cast("bigint")).alias("ord"))


def write_bulk(bodies: DataFrame, folder: str, batch_id: int = 0) -> str:
    """Land one batch of bulk bodies below ``folder``; replaying ``batch_id`` replaces it."""
    path = f"{folder}/batch={batch_id}"
    bodies.write.mode("overwrite").parquet(path)
    return path


def index_content(spark: SparkSession, folder: str) -> DataFrame:
    """What the index holds after all landed batches: id-less documents, and the last per id
    (by batch, then ``ord``). Passthrough columns come along with their document."""
    landed = spark.read.parquet(folder)
    cols = [c for c in landed.columns if c not in ("batch", "action")]
    anon = landed.where(F.col("doc_id").isNull()).select(*cols)
    last = F.max_by(F.struct(*cols), F.struct("batch", "ord")).alias("_d")
    keyed = landed.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(last).select("_d.*")
    return anon.unionByName(keyed)


BodySender = Callable[[int, str], None]


def send_bulk(docs: DataFrame, index: str, kind: str, send: BodySender | None = None, n: int = 1000) -> DataFrame:
    """Bulk requests (``request_id, docs, body``) of at most ``n`` JSON documents from the only column of ``docs``.

    Each body is handed to ``send(request_id, body)`` inside the tasks. A retried
    task sends its requests again under the same ids.
    """
    action = json.dumps({"index": {"_index": index, "_type": kind}})

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        texts = (text for batch in batches for text in batch.column(0).to_pylist())
        for number, some in enumerate(batched(texts, n), first):
            body = "".join(f"{action}\n{text}\n" for text in some)
            if send:
                send(number, body)
            yield pa.RecordBatch.from_pydict({"request_id": [number], "docs": pa.array([len(some)], pa.int32()), "body": [body]})

    return docs.mapInArrow(requests, "request_id bigint, docs int, body string")
