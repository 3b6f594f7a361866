"""Behaviour export ingest: ``user_id,item_id,category_id,behavior,epoch_seconds``.

Lines are headerless CSV without quoting. A line is accepted when it has at
least five fields (extra trailing fields are ignored), fields 1, 2 and 5 are
bigint integers, field 3 an int and field 5 an epoch second Spark can hold.
The behaviour text is kept verbatim, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_in_range, field, is_integer_text, split_fields
from tidemark.operators.rows import keep_rows

BEHAVIOR_COLUMNS = ["line_no", "user_id", "item_id", "category_id", "behavior", "ts"]

# Rejection classes, in the order they are tested.
REJECT_REASONS = ["empty", "too_few_fields", "not_integer", "out_of_range"]


# Shape of an acceptable line: integer fields 1 to 3, any field 4 and an integer
# field 5 that ends the line or is followed by more fields. Matching starts at
# the beginning and stops after field 5, so long trailing fields cost nothing.
ACCEPT_SHAPE = r"\A[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(?:,|\z)"


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds typed columns and ``reason`` (null when accepted).

    The accept test is one anchored pattern plus casts of the first five
    fields, which stays cheap even where the optimizer repeats it inside a
    pushed-down filter. The rejection class is only worked out for rejected
    lines.
    """
    line = F.col("line")
    head = F.split(line, ",", 6)
    shaped = F.coalesce(line.rlike(ACCEPT_SHAPE), F.lit(False))
    user_id = F.when(shaped, F.get(head, 0).try_cast("bigint"))
    item_id = F.when(shaped, F.get(head, 1).try_cast("bigint"))
    category_id = F.when(shaped, F.get(head, 2).try_cast("int"))
    epoch = F.when(shaped, F.get(head, 4).try_cast("bigint"))
    ok = (shaped & user_id.isNotNull() & item_id.isNotNull() & category_id.isNotNull()
          & F.coalesce(epoch_in_range(epoch), F.lit(False)))
    fields = split_fields(line, ",")
    all_int = (is_integer_text(field(fields, 1)) & is_integer_text(field(fields, 2))
               & is_integer_text(field(fields, 3)) & is_integer_text(field(fields, 5)))
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(line == "", F.lit("empty"))
              .when(F.size(fields) < 5, F.lit("too_few_fields"))
              .when(~all_int, F.lit("not_integer"))
              .otherwise(F.lit("out_of_range")))
    return lines.select(
        "line_no", "line",
        F.when(ok, user_id).alias("user_id"),
        F.when(ok, item_id).alias("item_id"),
        F.when(ok, category_id).alias("category_id"),
        F.when(ok, F.get(head, 3)).alias("behavior"),
        F.when(ok, F.timestamp_seconds(epoch)).alias("ts"),
        reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Typed behaviour events of the accepted lines."""
    return keep_rows(parsed, F.col("reason").isNull(), BEHAVIOR_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``line_no, line, reason`` of the rejected lines."""
    return keep_rows(parsed, F.col("reason").isNotNull(), ["line_no", "line", "reason"])


def behavior_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed behaviour events from raw lines.

    ``on_error`` decides what a bad line does: ``fail`` stops the job with the
    line's number, ``drop`` leaves it out, ``keep`` returns it with null typed
    columns and its ``reason`` column.
    """
    parsed = parse_behavior_lines(lines)
    if on_error == "keep":
        return parsed.select(*BEHAVIOR_COLUMNS, "reason")
    if on_error == "drop":
        return accepted(parsed)
    if on_error == "fail":
        checked = parsed.withColumn("ts", F.when(
            F.col("reason").isNull(), F.col("ts")).otherwise(F.raise_error(F.concat(
                F.lit("bad behaviour line "), F.col("line_no").cast("string"),
                F.lit(": "), F.col("reason")))))
        return checked.select(*BEHAVIOR_COLUMNS)
    raise ValueError(f"on_error must be fail, drop or keep, not {on_error!r}")


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected lines per class: ``reason, lines, first_line_no``."""
    return (rejected(parsed).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))


# Reference SQL (DuckDB) for the parsed behaviour lines, as a common table
# expression named ``behavior_parsed``: every line with its typed fields and
# the first rejection class that applies.
BEHAVIOR_PARSED_SQL = r"""
behavior_split AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM behavior_lines
),
behavior_typed AS (
  SELECT line_no, line, len(f) AS n,
         f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5
  FROM behavior_split
),
behavior_parsed AS (
  SELECT line_no, line,
         TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS BIGINT) AS item_id,
         TRY_CAST(f3 AS INTEGER) AS category_id, f4 AS behavior,
         CASE
           WHEN line = '' THEN 'empty'
           WHEN n < 5 THEN 'too_few_fields'
           WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND regexp_full_match(f2, '[+-]?[0-9]+')
                     AND regexp_full_match(f3, '[+-]?[0-9]+') AND regexp_full_match(f5, '[+-]?[0-9]+'))
             THEN 'not_integer'
           WHEN TRY_CAST(f1 AS BIGINT) IS NULL OR TRY_CAST(f2 AS BIGINT) IS NULL
                OR TRY_CAST(f3 AS INTEGER) IS NULL OR TRY_CAST(f5 AS BIGINT) IS NULL
                OR TRY_CAST(f5 AS BIGINT) NOT BETWEEN 0 AND 253402300799
             THEN 'out_of_range'
         END AS reason,
         TRY_CAST(f5 AS BIGINT) AS epoch
  FROM behavior_typed
),
behavior_events AS (
  SELECT line_no, user_id, item_id, category_id, behavior,
         make_timestamp(epoch * 1000000) AS ts
  FROM behavior_parsed WHERE reason IS NULL
)
"""

# Reference SQL (DuckDB): accepted behaviour lines as typed events.
BEHAVIOR_INGEST_SQL = "WITH " + BEHAVIOR_PARSED_SQL + """
SELECT line_no, user_id, item_id, category_id, behavior, ts FROM behavior_events
"""

# Reference SQL (DuckDB): rejected behaviour lines per class.
BEHAVIOR_REJECTS_SUMMARY_SQL = "WITH " + BEHAVIOR_PARSED_SQL + """
SELECT reason, count(*) AS lines, min(line_no) AS first_line_no
FROM behavior_parsed WHERE reason IS NOT NULL GROUP BY reason
"""
