"""Folders of plain text exports as numbered lines.

Spark reads large text files in blocks, in parallel and in no order. Lines are
numbered through all files all the same: each block's lines get their place within the
block, and a small table with the number of lines of each block says how many
lines come before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import stored, write_table
from tidemark.sources.tables import table_path


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, line`` of all text files of a folder, numbered from 1 without gaps.

    Files follow each other in ascending order of their paths. Only a line feed ends a
    line, and one carriage return at its end is dropped; all else stays as it is,
    empty lines included. A line feed at the end of a file begins no further line.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    # Where files are cut depends on the number of cores, which can change between two
    # reads. The lines are written once, so that counting and numbering see the same blocks.
    lines = stored(text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                               F.monotonically_increasing_id().alias("id"),
                               F.regexp_replace("value", r"\r\z", "").alias("line")), "text-lines")
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))  # Spark gives paths with %20 for a space
    before = F.sum("n").over(Window.orderBy(name, "block").rowsBetween(Window.unboundedPreceding, -1))
    start = blocks.select("file", "block", (F.coalesce(before, F.lit(0)) - F.col("first_id") + 1).alias("shift"))
    # One row per block goes to the lines. Sent to the blocks, all lines of a block would end up in one task.
    return lines.join(F.broadcast(start), ["file", "block"]).select((F.col("id") + F.col("shift")).alias("line_no"), "line")


def land_text(spark: SparkSession, folder: str, target_dir: str, table: str) -> None:
    """Write a folder's numbered lines as one of the input tables of ``target_dir``.

    ``table`` is ``behavior_lines`` or ``access_log_lines``; all jobs can then run on
    ``target_dir``. What that table held before is replaced.
    """
    write_table(numbered_lines(spark, folder), table_path(target_dir, table))
