"""Builders of reference SQL (DuckDB) for windowed counts and rankings.

The reference statements are independent formulations of what the jobs
compute; tests run them over the same tables and compare results.
"""

from __future__ import annotations


def window_counts_sql(events_cte: str, events: str, keys: list[str], where: str,
                      size_us: int, slide_us: int, count_name: str = "cnt",
                      time_expr: str = "epoch_us(ts)") -> str:
    """Counts per key and window ``[end - size, end)``, windows on multiples of the slide."""
    k = ", ".join(keys)
    n = size_us // slide_us
    return f"""WITH {events_cte},
picked AS (SELECT {k}, {time_expr} AS t FROM {events} WHERE {where}),
fanned AS (
  SELECT {k}, (CAST(floor(t / {slide_us}) AS BIGINT) + i) * {slide_us} AS end_us
  FROM picked, range(1, {n + 1}) r(i)
)
SELECT make_timestamp(end_us) AS window_end, {k}, count(*) AS {count_name}
FROM fanned GROUP BY end_us, {k}"""


def ranked_sql(counts_sql: str, group: list[str], key: list[str], n: int | None,
               count_name: str = "cnt", out_cols: list[str] | None = None) -> str:
    """Rank rows per group by count descending, then key ascending; keep ranks up to ``n``."""
    g, k = ", ".join(group), ", ".join(f"{c} ASC" for c in key)
    cols = ", ".join(out_cols or [*group, "rank", *key, count_name])
    keep = f"WHERE rank <= {n}" if n else ""
    return f"""SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {g} ORDER BY {count_name} DESC, {k}) AS INTEGER) AS rank
  FROM ({counts_sql}) c
) r {keep}"""


def report_sql(ranked: str, key: str, label: str) -> str:
    """One leaderboard text block per window from top-N rows."""
    rule = "=" * 36
    return f"""SELECT window_end,
  '{rule}' || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('No' || rank || ':  {label}' || CAST({key} AS VARCHAR) || '  浏览量=' || cnt || chr(10), '' ORDER BY rank)
  || '{rule}' || chr(10) || chr(10) AS report
FROM ({ranked}) t GROUP BY window_end"""
