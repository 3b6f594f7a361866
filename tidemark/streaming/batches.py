"""Idempotent per-micro-batch tables for ``foreachBatch`` jobs.

A micro-batch that fails is run again with the same id, so everything a batch
writes goes to a folder named by its id and is overwritten on a repeat. A
batch reads what the previous batch left (its carried state) from that
batch's folder, so repeating a batch never sees its own output. State older than
that has no reader any more; a stream that runs for long deletes it as it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one batch's rows below ``root``."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows one batch wrote, or no rows when there is no such batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    from tidemark.sources.tables import is_directory
    path = batch_path(root, batch_id)
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class State:
    """Tables that each batch leaves for the next one, below one folder.

    A batch may be repeated until the next one begins, so the tables of the last two batches
    stay. :meth:`expire` deletes older ones if this object wrote them. Those of an
    earlier run stay too; a restart leaves at most two batches' tables behind.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.made: list[tuple[int, str]] = []

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write (or rewrite) what a batch leaves under ``name``."""
        from tidemark.sources.tables import is_directory
        path = batch_path(f"{self.root}/{name}", batch_id)
        if not is_directory(df.sparkSession, path):
            self.made.append((batch_id, path))
        write_batch(df, f"{self.root}/{name}", batch_id)

    def read(self, spark: SparkSession, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """What a batch left under ``name``."""
        return read_batch(spark, f"{self.root}/{name}", batch_id, schema)

    def expire(self, spark: SparkSession, batch_id: int) -> None:
        """Delete what no batch after ``batch_id``, nor a repeat of it, reads."""
        jvm = spark.sparkContext._jvm
        old = [(made, path) for made, path in self.made if made < batch_id - 1]
        for made, path in old:
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
            self.made.remove((made, path))


def read_all(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every batch's rows below ``root``."""
    from tidemark.sources.tables import is_directory
    if not is_directory(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(
        *schema.fieldNames())


def last_batch_id(spark: SparkSession, root: str) -> int | None:
    """Largest numeric batch id written below ``root``, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and name[len("batch_id="):].isdigit():
            ids.append(int(name[len("batch_id="):]))
    return max(ids) if ids else None
