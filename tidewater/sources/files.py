"""File sources: text lines, delimited sensor files and JSON lines, batch or stream.

Schemas are always declared, never inferred. Text is split at ``\\n`` only so a
carriage return inside a record stays part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sinks.files import EXACT_CSV_READ

SENSOR_FILE_SCHEMA = "id STRING, temperature DOUBLE, timestamp BIGINT"


def read_text(spark: SparkSession, path: str, streaming: bool = False, recursive: bool = True) -> DataFrame:
    """One row (``value``) per line of every text file below ``path``."""
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower()).text(path)


def read_sensor_files(spark: SparkSession, path: str, sep: str = ",", streaming: bool = False,
                      schema: str = SENSOR_FILE_SCHEMA) -> DataFrame:
    """Delimited sensor readings ``id<sep>temperature<sep>timestamp`` as a typed table.

    Empty fields read as null; ids keep their spaces and case.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).options(**EXACT_CSV_READ).option("sep", sep)
            .option("mode", "PERMISSIVE").csv(path))
