import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

TABLES = ["behavior_lines", "access_log_lines", "login_events", "order_events", "order_lines"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (int, Decimal)):
        return int(value)
    if isinstance(value, float):
        return int(value) if value.is_integer() else round(value, 9)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, columns):
    return Counter(tuple(normalise(r[c]) for c in columns) for r in df.collect())


def rows_of_duckdb(source_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, Counter(tuple(normalise(v) for v in row) for row in result.fetchall())


def assert_matches_sql(df, source_dir, sql):
    columns, expected = rows_of_duckdb(source_dir, sql)
    assert set(df.columns) == set(columns), (df.columns, columns)
    got = rows_of_spark(df, columns)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")


LINES = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
LOGINS = pa.schema([("event_id", pa.int64()), ("user_id", pa.int64()), ("ip", pa.string()),
                    ("event_type", pa.string()), ("event_time", pa.int64())])
ORDERS = pa.schema([("event_id", pa.int64()), ("order_id", pa.int64()),
                    ("event_type", pa.string()), ("event_time", pa.int64())])
ORDER_LINES = pa.schema([(name, pa.int64()) for name in ("line_id", "order_id", "user_id", "item_id", "quantity", "unit_price")]
                        + [("currency", pa.string())])


def write_source(folder, behavior_lines=(), access_log_lines=(), login_events=(),
                 order_events=(), order_lines=()):
    """Write small input tables; text lines get line numbers in the given order."""
    folder.mkdir(parents=True, exist_ok=True)
    def lines(rows):
        return pa.table({"line_no": list(range(1, len(rows) + 1)), "line": list(rows)}, LINES)
    pq.write_table(lines(behavior_lines), folder / "behavior_lines.parquet")
    pq.write_table(lines(access_log_lines), folder / "access_log_lines.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(LOGINS.names, r)) for r in login_events],
                                        LOGINS), folder / "login_events.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(ORDERS.names, r)) for r in order_events],
                                        ORDERS), folder / "order_events.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(ORDER_LINES.names, r)) for r in order_lines],
                                        ORDER_LINES), folder / "order_lines.parquet")
    return str(folder)
