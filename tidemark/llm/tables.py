"""Corpus tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path


#: Row numbers that differ only in so many last bits are joined with verdicts as one pack.
PACK_BITS = 10
#: Bits of a row number that count the rows of one file.
FILE_BITS = 33
#: Rows of the table that :func:`perhaps_in` broadcasts, at most. Each has 64 marks.
MARK_ROWS = 1 << 20


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ...) of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


#: Whether Spark deletes an execution's shuffle files once it has ended.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Executions within leave no shuffle files behind; the session's own setting comes back at the end."""
    before = spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def written(frame: DataFrame, job: str, group_bytes: int | None = None) -> DataFrame:
    """The frame, written to the shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not the
    work that made the rows, and every use sees the same rows. The shuffles behind
    the table are deleted with the last of its rows written, so a job of many steps
    needs the disk of its largest step and not of all together.

    A reader holds a row group's next 4,096 rows at once. Where single rows take megabytes,
    that is all of it, so such tables set ``group_bytes`` to cut their files into smaller groups.
    """
    spark = frame.sparkSession
    path = run_dir(spark, job)
    writer = frame.write.option("compression", "zstd")
    if group_bytes:
        writer = writer.option("parquet.block.size", group_bytes).option("parquet.page.size.row.check.min", 1)
    with shuffles_deleted(spark):
        writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, job: str, stored: bool = False) -> DataFrame:
    """(row, doc): the documents with a number of their own, written so that it stays theirs.

    Ids can be null or repeat; steps that judge rows and join the verdicts back
    go by this number. The columns are within ``doc`` and so clash with nothing.

    ``stored`` says that ``docs`` are Parquet files just as Spark reads them. A row is then known by
    its file and its place there, so only the files' names are written and no second copy of the texts.
    """
    if not stored:
        return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), job)
    source = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct("*").alias("doc"), source.file_path.alias("path"), source.row_index.alias("place"))
    number = F.row_number().over(Window.orderBy("path")).cast("long")
    files = written(rows.select("path").distinct().select("path", number.alias("file")), job)
    return (rows.join(F.broadcast(files), "path")
            .select((F.shiftleft("file", FILE_BITS) + F.col("place")).alias("row"), "doc"))


def perhaps_in(rows: DataFrame, some: DataFrame) -> DataFrame:
    """``rows`` (row, ...) with a column ``perhaps``, which is false only where ``some`` (row) lacks the row's number.

    Each number of ``some`` sets one of 64 million marks, so what is broadcast has a fixed
    largest size. Long texts that surely have no partner needn't be shuffled for a
    join. The exact join is left to the caller; with very many numbers most
    marks are set, and it gets most rows.
    """
    place = F.xxhash64("row").bitwiseAND(MARK_ROWS - 1).alias("place")
    mark = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(row), {MARK_ROWS.bit_length() - 1}) & 63 as int))")
    marks = some.groupBy(place).agg(F.bit_or(mark).alias("marks"))
    perhaps = F.coalesce(F.col("marks").bitwiseAND(mark) != 0, F.lit(False))
    return (rows.withColumn("place", place).join(F.broadcast(marks), "place", "left")
            .withColumn("perhaps", perhaps).drop("place", "marks"))


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` (row, ...) but for those that ``gone`` (row) names; ``rows`` are stored.

    A few rows are only perhaps named. Their numbers are found first, without the other
    columns, so the join needs no more than these rows and the few that share a mark with them.
    """
    marked = perhaps_in(rows, gone)
    named = marked.where("perhaps").drop("perhaps")
    wrongly = perhaps_in(rows.select("row"), gone).where("perhaps").select("row").join(gone, "row", "left_anti")
    unsure = perhaps_in(named, wrongly).where("perhaps")
    return (marked.where("not perhaps").select(*rows.columns)
            .union(unsure.join(gone, "row", "left_anti").select(*rows.columns)))


def picked(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Each row as often as ``times`` (row, times) says, in its place; rows without an entry go.

    ``rows`` are stored and have numbers as :func:`numbered` gives them. Neighbouring rows are
    one compressed pack, and so are their verdicts. A pack's verdicts take a few hundred bytes and its
    texts a megabyte, so Spark can broadcast the verdicts of a large corpus and leave the texts in
    their place. Only where these are too many, the packs are shuffled.
    """
    place = (1 << PACK_BITS) - 1

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, picks in zip(batch.column("pack"), batch.column("picks")):
                named, n = (picks.values.field(k).to_numpy() for k in ("row", "times"))
                all_times = np.zeros(place + 1, np.int32)
                all_times[named & place] = n
                yield pa.record_batch({"pack": pa.array([pack.as_py()], pa.int64()),
                                       "times": pa.array([pa.compress(all_times.tobytes(), "zstd", asbytes=True)], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            of = batch.column("row").to_numpy() >> PACK_BITS
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]):
                if b > a:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                        stream.write_batch(batch.slice(a, b - a))
                    yield pa.record_batch({"pack": of[a:a + 1], "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, times in zip(batch.column("data"), batch.column("times")):
                part = pa.ipc.open_stream(data.as_buffer()).read_next_batch()
                n = np.frombuffer(pa.decompress(times.as_buffer(), 4 * (place + 1), "zstd"), np.int32)
                taken = np.repeat(np.arange(part.num_rows), n[part.column("row").to_numpy() & place])
                if len(taken):
                    yield part.take(pa.array(taken))

    verdicts = times.groupBy(F.shiftright("row", PACK_BITS).alias("pack")).agg(
        F.collect_list(F.struct("row", F.col("times").cast("int").alias("times"))).alias("picks"))
    verdicts = written(verdicts.mapInArrow(settle, "pack long, times binary"), "verdicts")
    return (rows.mapInArrow(pack, "pack long, data binary").join(verdicts, "pack")
            .select("data", "times").mapInArrow(unpack, rows.schema))
