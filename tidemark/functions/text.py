"""Printable texts: leaderboard blocks and record texts.

The layouts follow the leaderboard and record formats of the original jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_text

# Leaderboard labels: time, item ID, visited (URL) and views.
TIME_LABEL = "时间: "
ITEM_LABEL = "商品ID="
URL_LABEL = "访问的="
VIEWS_LABEL = "浏览量="
RULE = "=" * 36
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def leaderboard_reports(ranked: DataFrame, key: str, label: str,
                        count_col: str = "cnt", rank_col: str = "rank",
                        end_col: str = "window_end") -> DataFrame:
    """One text block per window from top-N rows: ``window_end, report``.

    Each window holds at most N rows, so collecting them per window is bounded.
    """
    entry = F.struct(F.col(rank_col).alias("r"), F.col(key).cast("string").alias("k"),
                     F.col(count_col).alias("c"))
    grouped = ranked.groupBy(end_col).agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    lines = F.transform(F.col("_rows"), lambda x: F.concat(
        F.lit("No"), x["r"].cast("string"), F.lit(":  "), F.lit(label), x["k"],
        F.lit("  "), F.lit(VIEWS_LABEL), x["c"].cast("string"), F.lit("\n")))
    report = F.concat(
        F.lit(RULE + "\n" + TIME_LABEL), utc_text(F.col(end_col), REPORT_TIME_FORMAT), F.lit("\n"),
        F.array_join(lines, ""), F.lit(RULE + "\n\n"))
    return grouped.select(end_col, report.alias("report"))


def text_or_null(col: Column) -> Column:
    """Text of a value, with null written as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def login_event_text(user_id: Column, ip: Column, event_type: Column, event_time: Column) -> Column:
    """``LoginEvent(user,ip,type,time)`` record text."""
    return F.concat(F.lit("LoginEvent("), text_or_null(user_id), F.lit(","), text_or_null(ip),
                    F.lit(","), text_or_null(event_type), F.lit(","), text_or_null(event_time),
                    F.lit(")"))


def match_tuple_text(user_id: Column, ip: Column, event_time: Column) -> Column:
    """``(user,ip,time)`` tuple text."""
    return F.concat(F.lit("("), text_or_null(user_id), F.lit(","), text_or_null(ip), F.lit(","),
                    text_or_null(event_time), F.lit(")"))


def order_result_text(order_id: Column, status: Column) -> Column:
    """``OrderResult(order,status)`` record text."""
    return F.concat(F.lit("OrderResult("), text_or_null(order_id), F.lit(","), status, F.lit(")"))
