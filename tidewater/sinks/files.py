"""File sinks: text lines, delimited text and declared CSV tables.

Values are written exactly: white space is never trimmed, lines are separated
by ``\\n`` only (a carriage return inside a value stays inside it), nulls are
written as empty fields and empty strings as quoted empties, so a round trip
gives back null and ``""`` apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EXACT_CSV_WRITE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "header": "false",
}
# On read, only an unquoted empty field is null; a quoted empty field stays "".
EXACT_CSV_READ = {**EXACT_CSV_WRITE, "nullValue": "\u0000"}


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    """Write a one-string-column DataFrame as text lines.

    ``mode`` is ``"overwrite"`` or ``"errorifexists"``. ``files`` spreads the
    rows evenly over exactly that many files (``1`` for a single file) with a
    final exchange, so everything before it keeps its own parallelism; by
    default every partition writes its own file.
    """
    if len(df.columns) != 1:
        raise ValueError("write_lines needs exactly one string column")
    out = df.select(F.col(df.columns[0]).cast("string").alias("value"))
    if files is not None:
        out = out.repartition(files)
    out.write.mode(mode).option("lineSep", "\n").text(path)
    if files is not None:
        _add_empty_files(df.sparkSession, path, files)
    return path


def _add_empty_files(spark: SparkSession, path: str, files: int) -> None:
    """Bring the part files at ``path`` up to ``files``: Spark leaves out those without a row."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for number in range(len(fs.globStatus(hadoop.Path(f"{path}/part-*"))), files):
        fs.create(hadoop.Path(f"{path}/part-{number:05d}-empty.txt")).close()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines back, split at ``\\n`` only."""
    return spark.read.option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
                    files: int | None = None, line_sep: str = "\n") -> str:
    """Write rows as delimited text with chosen field and row separators."""
    out = df
    if files is not None:
        out = out.repartition(files)
    out.write.mode(mode).options(**EXACT_CSV_WRITE).option("sep", sep).option("lineSep", line_sep).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   line_sep: str = "\n") -> DataFrame:
    """Read delimited text with a declared schema (never inferred); empty fields read as null."""
    return (spark.read.schema(schema).options(**EXACT_CSV_READ).option("sep", sep).option("lineSep", line_sep)
            .option("mode", "PERMISSIVE").csv(path))


def declare_csv_table(spark: SparkSession, name: str, schema_ddl: str, path: str, sep: str = ",") -> str:
    """Declare a CSV-backed table at ``path`` before anything is written to it.

    Fails if a table of that name already exists; nothing existing is replaced.
    """
    opts = ", ".join(f"'{k}' '{v}'" for k, v in {**EXACT_CSV_READ, "sep": sep}.items())
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING csv OPTIONS ({opts}) LOCATION '{path}'")
    return name


def insert_into(df: DataFrame, table: str) -> None:
    """Append rows into a declared table by column position."""
    df.write.insertInto(table)
