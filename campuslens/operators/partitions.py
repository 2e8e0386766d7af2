"""Dealing rows to tasks in parts whose size does not grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_PART = 500_000


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about half a million of its ``n_rows`` rows.

    Groupings, joins and windows on these keys then work within the parts.
    Left alone, Spark merges small parts until there is one per core or each
    has tens of megabytes of compressed rows, which are many times that size
    once a task sorts or groups them.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_PART))
    return df.repartition(parts, *keys)
