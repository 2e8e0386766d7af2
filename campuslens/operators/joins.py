"""Size-checked broadcast of join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it holds at most this many
# rows; beyond it the join stays a shuffle join, which adaptive execution may
# still turn into a broadcast once real sizes are known.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_within(df: DataFrame, source_rows: int,
                     max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it derives from a table of ``source_rows`` rows.

    A projection, filter or distinct of a table never has more rows than the
    table, so the table's row count bounds the broadcast side.
    """
    return F.broadcast(df) if source_rows <= max_rows else df
