"""Text files become numbered lines, whatever the files hold and wherever Spark cuts them."""

from tidemark.plans.ingest import behavior_ingest
from tidemark.sources.tables import read_table
from tidemark.sources.text_files import land_text, numbered_lines


def write(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_lines_keep_their_order_and_text(spark, tmp_path):
    folder = write(tmp_path / "text", {
        "b 1.txt": "x\r\n\r\r\n\n", "b!0.txt": "y\rz\n \t\"q\", é\x0b\x0c\n", "a.txt": "last\r\nno feed", "c.txt": "", "d.txt": "\n"})
    got = [tuple(r) for r in numbered_lines(spark, folder).orderBy("line_no").collect()]
    assert got == list(enumerate(["last", "no feed", "x", "\r", "", "y\rz", " \t\"q\", é\x0b\x0c", ""], 1))


def test_numbers_have_no_gaps_when_files_are_cut(spark, tmp_path):
    lines = [str(k) * (k % 7) for k in range(5000)]
    folder = write(tmp_path / "text", {f"{i:02}.txt": "".join(f"{x}\n" for x in lines[i * 500:i * 500 + 500]) for i in range(10)})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "999b")
    try:
        assert [tuple(r) for r in numbered_lines(spark, folder).orderBy("line_no").collect()] == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_numbering_shuffles_no_lines(spark, tmp_path, capsys):
    folder = write(tmp_path / "text", {"a.txt": "x\ny\n"})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered_lines(spark, folder).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_jobs_run_on_landed_lines(spark, tmp_path):
    folder = write(tmp_path / "text", {"1": "1,2,3,pv,10\r\nbad\n", "2": "4,5,6,buy,20\n"})
    land_text(spark, folder, str(tmp_path / "tables"), "behavior_lines")
    assert {(r.line_no, r.user_id) for r in behavior_ingest(spark, str(tmp_path / "tables")).collect()} == {(1, 1), (3, 4)}
    assert read_table(spark, str(tmp_path / "tables"), "behavior_lines").count() == 3
