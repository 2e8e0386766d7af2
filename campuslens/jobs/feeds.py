"""Activity-feed validation job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from campuslens.plans import activity
from campuslens.sources.sinks import replace_table
from campuslens.sources.warehouse import Warehouse


def quarantine_feeds(wh: Warehouse, out: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Set aside activity rows that lack a value the reports match on.

    Quarantined rows of each feed are written with their table name to
    ``<out>/quarantine/<feed>``, accepted rows unchanged to
    ``<out>/accepted/<feed>``.  Returns the per-feed counts and the accepted
    rows by feed.
    """
    accepted = {}
    for table in activity.MATCH_COLUMNS:
        good, bad = activity.split_feed(wh, table)
        bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine", table))
        accepted[table] = replace_table(good, os.path.join(out, "accepted", table))
    return activity.source_quarantine(wh), accepted
