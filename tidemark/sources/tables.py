"""Declared schemas of the raw inputs and their readers.

Inputs are read with an explicit schema so that a stream and a batch job see
the same columns, and so that the Parquet reader can prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LINES_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

LOGIN_EVENTS_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("ip", StringType()),
    StructField("event_type", StringType()),
    StructField("event_time", LongType()),
])

ORDER_EVENTS_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("order_id", LongType()),
    StructField("event_type", StringType()),
    StructField("event_time", LongType()),
])

ORDER_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("quantity", LongType()),
    StructField("unit_price", LongType()),
    StructField("currency", StringType()),
])

SCHEMAS = {
    "behavior_lines": LINES_SCHEMA,
    "access_log_lines": LINES_SCHEMA,
    "login_events": LOGIN_EVENTS_SCHEMA,
    "order_events": ORDER_EVENTS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of one input table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table of a source folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw text lines as ``(line_no, line)``.

    Parquet inputs already carry the arrival number. Lines of plain text files
    are numbered in ascending order within each file; numbers are unique, have
    gaps, and say nothing about the order of lines in different files.
    """
    if fmt == "text":
        from pyspark.sql import functions as F
        text = spark.read.text(path)
        return text.select(F.monotonically_increasing_id().alias("line_no"),
                           F.col("value").alias("line"))
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path on the cluster's file system is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream_table(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table of a source folder as a file stream.

    A table stored as a folder of files is streamed from that folder; a
    table stored as one file is picked out of the source folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))
