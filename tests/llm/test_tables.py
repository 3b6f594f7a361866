"""Verdicts applied to rows in compressed packs."""

from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.llm import tables


def test_rows_are_taken_as_often_as_asked(spark):
    docs = spark.range(5000).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("doc_id"),
                                    F.when(F.col("id") % 5 > 0, F.repeat(F.lit("text "), (F.col("id") % 40).cast("int"))).alias("text"),
                                    F.lit(3).alias("row"), F.array(F.struct(F.col("id").alias("times"))).alias("pack")).repartition(3)
    kept = tables.numbered(docs, "test")
    times = kept.where("pmod(row, 3) > 0").select("row", F.expr("pmod(row, 4)").alias("times"))
    got = tables.picked(kept, times)
    assert got.schema == kept.schema
    expected = Counter()
    for r in kept.collect():
        if r.row % 3 and r.row % 4:
            expected[repr(r)] = r.row % 4
    assert Counter(repr(r) for r in got.collect()) == expected
    assert tables.picked(kept, times.limit(0)).count() == tables.picked(tables.written(kept.limit(0), "test"), times).count() == 0


def test_stored_rows_are_numbered_where_they_are(spark, tmp_path):
    docs = spark.range(9000).select(F.lit(None).cast("long").alias("row"), "id", F.lit("a").alias("_metadata"), F.lit("b").alias("path"))
    docs.repartition(3).write.option("parquet.block.size", 20_000).option("parquet.page.size.row.check.min", 1).parquet(f"{tmp_path}/made up")
    docs = spark.read.parquet(f"{tmp_path}/made up")
    kept = tables.numbered(docs, "test", stored=True)
    assert set(docs.inputFiles()) < set(kept.inputFiles())  # besides them, only a table of their names is read
    found = {r.row: r.id for r in kept.select("row", "doc.id").collect()}
    assert sorted(found.values()) == list(range(9000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")  # files in other splits
    try:
        assert {r.row: r.id for r in kept.select("row", "doc.id").collect()} == found
        picked = tables.picked(kept, kept.where("doc.id % 3 = 0").selectExpr("row", "2 as times"))
        assert sorted(r.id for r in picked.select("doc.id").collect()) == sorted([*range(0, 9000, 3)] * 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tables.numbered(spark.read.schema(docs.schema).parquet(str(tmp_path / "made up")).limit(0), "test").count() == 0


def test_texts_stay_in_place_while_their_verdicts_are_small(spark):
    kept = tables.numbered(spark.range(50000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")), "test")
    times = kept.select("row", F.expr("cast(pmod(xxhash64(row), 3) as int)").alias("times"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        got = tables.picked(kept, times)
        assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.count() == times.agg(F.sum("times")).first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hashes_that_a_table_has_are_never_ruled_out(spark):
    rows = spark.range(-3000, 3000).select(F.xxhash64("id").alias("row"), "id").union(spark.sql("select cast(null as long), 1L"))
    some = rows.where("id % 10 = 0").select("row")
    got = tables.perhaps_in(rows, some)
    assert got.columns == ["row", "id", "perhaps"] and got.count() == 6001
    assert got.where("id % 10 = 0 and not perhaps").count() == 0
    assert got.where("perhaps").count() < 620
    assert tables.perhaps_in(rows, some.limit(0)).where("not perhaps").count() == 6001


def test_rows_that_are_not_named_stay(spark, monkeypatch):
    monkeypatch.setattr(tables, "MARK_ROWS", 16)  # so few marks that many rows are only perhaps named
    rows = tables.numbered(spark.range(6000).repartition(3), "test")
    gone = rows.where("doc.id % 7 = 0").select("row")
    got = tables.without(rows, gone)
    assert got.schema.names == rows.schema.names
    assert sorted(r.id for r in got.select("doc.id").collect()) == [i for i in range(6000) if i % 7]
    assert tables.without(rows, gone.limit(0)).count() == 6000


def test_written_tables_leave_no_setting_behind(spark):
    before = spark.conf.get(tables.DELETE_SHUFFLES)
    assert sorted(r.id for r in tables.written(spark.range(9).repartition(3), "test").collect()) == list(range(9))
    assert spark.conf.get(tables.DELETE_SHUFFLES) == before


def test_large_rows_are_read_a_few_at_a_time(spark):
    rows = spark.range(12).coalesce(1).select("id", F.expr("transform(sequence(1, 50000), i -> xxhash64(id, i))").alias("made_up"))
    (whole,), (cut,) = (tables.written(rows, "test", size).inputFiles() for size in (None, 1 << 20))
    groups = [pq.ParquetFile(unquote(urlparse(path).path)).num_row_groups for path in (whole, cut)]
    assert groups[0] == 1 and groups[1] > 3
