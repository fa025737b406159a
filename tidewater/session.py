"""Session helpers: UTC time, the shared work folder and table loading.

Jobs never pick a machine-local scratch folder on their own. Everything a job
writes (sink output, stream checkpoints, cut lineage) goes below the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a session on one
machine may leave that out, as tests do: a fresh temporary folder is then taken
and registered as its checkpoint folder. A cluster without one gets an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC so windows, formats and casts do not depend on the host zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job output and checkpoints (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, the cluster's default one if it names none."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def unique_name(prefix: str) -> str:
    """A session-unique name for a temporary view or table of one call."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` (one Parquet file or folder) below ``base_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed table ``name`` as a file stream.

    A table stored as a folder is streamed from that folder, and part files
    landing in it later become new micro-batches. A table stored as one file is
    streamed alone, whatever lies next to it. The schema is taken from the table
    once, never inferred per file.
    """
    use_utc(spark)
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) for queries started
    from now on; a query keeps the provider its checkpoint was created with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_STATE:
        spark.conf.set(key, ROCKSDB_STATE)
    # Counting the rows of the state takes one more look-up for each row that is written.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def cut_lineage(df: DataFrame, name: str = "materialised") -> DataFrame:
    """Write ``df`` once as a table in a new folder of the shared checkpoint folder and read it
    back, so later use (and a lost executor) re-reads it instead of recomputing its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame) -> DataFrame:
    """``df`` written once with a number of its own for every row, ``row_id``, that later reads share."""
    return cut_lineage(df.withColumn("row_id", F.monotonically_increasing_id()), "numbered_rows")
