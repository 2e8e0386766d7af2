"""Spark session settings that the reports are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every report relies on: adaptive execution (runtime coalescing,
# skew-join splitting and broadcast conversion), a fixed session time zone so
# that dates and zone-less timestamps never shift, and no web UI.
REPORT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "campuslens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`REPORT_SETTINGS` applied.

    On a cluster leave ``master`` unset so that the launcher decides, and size
    ``shuffle_partitions`` to the data (about 128 MB per partition after a
    shuffle); adaptive execution coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(REPORT_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
