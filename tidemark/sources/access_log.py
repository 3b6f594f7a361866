"""Web access log ingest.

Fields are separated by single spaces, so two adjacent spaces make an empty
field: ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url status bytes "referer"
"agent"``. Only ip, user, time, method and url are kept; the offset field is
ignored and times are read as UTC. A line is accepted with at least seven
fields and a real date-time in field 4 written exactly in that pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_log_time, split_fields
from tidemark.operators.rows import keep_rows

ACCESS_COLUMNS = ["line_no", "ip", "user_id", "ts", "method", "url"]

# Rejection classes, in the order they are tested.
REJECT_REASONS = ["empty", "too_few_fields", "bad_time"]


# Shape of an acceptable line: three fields, a time written exactly as
# dd/MM/yyyy:HH:mm:ss, two more fields, and something other than spaces after
# the sixth separator (so at least seven fields remain once trailing empty
# fields are dropped).
ACCEPT_SHAPE = (r"\A[^ ]* [^ ]* [^ ]* [0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
                r" [^ ]* [^ ]* (?s:.*)[^ ]")


def parse_access_log_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds typed columns and ``reason`` (null when accepted).

    As for behaviour lines, the accept test is one anchored pattern and one
    strict time parse; the rejection class is only worked out for rejects.
    """
    line = F.col("line")
    head = F.split(line, " ", 8)
    shaped = F.coalesce(line.rlike(ACCEPT_SHAPE), F.lit(False))
    ts = F.when(shaped, parse_log_time(F.get(head, 3)))
    ok = ts.isNotNull()
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(line == "", F.lit("empty"))
              .when(F.size(split_fields(line, " ")) < 7, F.lit("too_few_fields"))
              .otherwise(F.lit("bad_time")))
    return lines.select(
        "line_no", "line",
        F.when(ok, F.get(head, 0)).alias("ip"),
        F.when(ok, F.get(head, 1)).alias("user_id"),
        ts.alias("ts"),
        F.when(ok, F.get(head, 5)).alias("method"),
        F.when(ok, F.get(head, 6)).alias("url"),
        reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Typed request events of the accepted lines."""
    return keep_rows(parsed, F.col("reason").isNull(), ACCESS_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``line_no, line, reason`` of the rejected lines."""
    return keep_rows(parsed, F.col("reason").isNotNull(), ["line_no", "line", "reason"])


def access_log_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed request events from raw lines; ``on_error`` as in behaviour ingest."""
    parsed = parse_access_log_lines(lines)
    if on_error == "keep":
        return parsed.select(*ACCESS_COLUMNS, "reason")
    if on_error == "drop":
        return accepted(parsed)
    if on_error == "fail":
        checked = parsed.withColumn("ts", F.when(
            F.col("reason").isNull(), F.col("ts")).otherwise(F.raise_error(F.concat(
                F.lit("bad access log line "), F.col("line_no").cast("string"),
                F.lit(": "), F.col("reason")))))
        return checked.select(*ACCESS_COLUMNS)
    raise ValueError(f"on_error must be fail, drop or keep, not {on_error!r}")


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected lines per class: ``reason, lines, first_line_no``."""
    return (rejected(parsed).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))


# Reference SQL (DuckDB) for the parsed access-log lines, as a common table
# expression named ``access_parsed``.
ACCESS_PARSED_SQL = r"""
access_split AS (
  SELECT line_no, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM access_log_lines
),
access_typed AS (
  SELECT line_no, line, len(f) AS n, f[1] AS ip, f[2] AS user_id, f[4] AS f4,
         f[6] AS method, f[7] AS url,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND TRY_CAST(substr(f[4], 18, 2) AS INTEGER) < 60
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM access_split
),
access_parsed AS (
  SELECT line_no, line, ip, user_id, ts, method, url,
         CASE WHEN line = '' THEN 'empty'
              WHEN n < 7 THEN 'too_few_fields'
              WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM access_typed
),
access_events AS (
  SELECT line_no, ip, user_id, ts, method, url FROM access_parsed WHERE reason IS NULL
)
"""

# Reference SQL (DuckDB): accepted access-log lines as typed request events.
ACCESS_LOG_INGEST_SQL = "WITH " + ACCESS_PARSED_SQL + """
SELECT line_no, ip, user_id, ts, method, url FROM access_events
"""

# Reference SQL (DuckDB): rejected access-log lines per class.
ACCESS_LOG_REJECTS_SUMMARY_SQL = "WITH " + ACCESS_PARSED_SQL + """
SELECT reason, count(*) AS lines, min(line_no) AS first_line_no
FROM access_parsed WHERE reason IS NOT NULL GROUP BY reason
"""
