"""Result sinks: typed tables, text outputs and routing by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a typed Parquet results table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """The frame, written below the shared folder and read back.

    For rows that take long to make, such as parsed lines, and have several uses. Every
    use sees the same rows, and a lost executor costs a re-read of the table only.
    """
    path = run_dir(frame.sparkSession, job)
    write_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one text record per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_routed(df: DataFrame, route_col: str, routes: dict[str, str], mode: str = "overwrite") -> None:
    """Write each route value's rows to its own output, e.g. a main and a side output.

    The input is cached once so routing reads it a single time, then each
    output receives only the rows of its value.
    """
    persisted = df.persist()
    try:
        for value, path in routes.items():
            write_table(persisted.where(F.col(route_col) == value), path, mode)
    finally:
        persisted.unpersist()


def read_routed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read routed outputs back as one table."""
    frames = [spark.read.parquet(p) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
