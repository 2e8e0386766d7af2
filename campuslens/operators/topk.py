"""The first rows of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, ranked from 1 in ``rank_col``.

    Every task cuts each group to its own first ``k`` rows before the shuffle,
    so however large a group is, one task sees no more than ``k`` of its rows
    from each of the others.  This needs ``k`` within Spark's
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).  Ranks have no
    gaps and are not shared: ``order`` should settle all ties, or equal rows
    rank in any order.  NULL is a group of its own.
    """
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, place).filter(F.col(rank_col) <= k)
