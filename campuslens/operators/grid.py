"""Zero-filled report grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observed_grid(df: DataFrame, pair_cols, axis_cols) -> DataFrame:
    """Every observed ``pair_cols`` combination times every observed value of each axis.

    The pairs come from a distributed ``distinct``.  Each axis is a small
    set (a handful of statuses, at most 24 months of term) gathered by a
    scalar subquery and exploded onto the pairs, so the grid needs no cross
    join.  NULL is kept as an axis value.
    """
    grid = df.select(*pair_cols).distinct()
    for axis in axis_cols:
        values = df.select(F.collect_set(F.struct(F.col(axis).alias("v"))).alias("vs")).scalar()
        grid = grid.withColumn(f"__{axis}", F.explode(values)).withColumn(axis, F.col(f"__{axis}.v")) \
            .drop(f"__{axis}")
    return grid
