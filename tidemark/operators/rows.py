"""Row selection on costly derived columns.

A ``where`` on a column computed by a projection is pushed below that
projection, with the column's expression copied into the filter for every
place it is used. For the text parsers, whose accept test is a pattern match
plus several casts, that copies the parse many times per line and runs it in
the scan stage, before any repartition can spread it. Selecting the rows with
a generator instead (one row out for a kept row, none for the others) is not
a filter, so nothing is pushed down: the parse stays in one projection where
Spark evaluates each common part once per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(frame: DataFrame, keep: Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows where ``keep`` is true (null counts as false)."""
    kept = F.when(F.coalesce(keep, F.lit(False)), F.array(F.struct(*columns)))
    return frame.select(F.inline(kept.otherwise(F.array()))).select(*columns)
