"""Reading landing folders as streams and keeping per-batch changelogs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuslens.operators.partitions import spread
from campuslens.sources.schemas import schema_of
from campuslens.sources.sinks import table_exists
from campuslens.sources.warehouse import blanks_to_null


def landing_pattern(folder: str, table: str) -> str:
    """Files of ``table`` in a landing folder: ``<folder>/<table>*.parquet``."""
    return os.path.join(folder, f"{table}*.parquet")


def read_feed(spark: SparkSession, folder: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` from a landing folder with its declared schema.

    Adds ``arrival`` = (file modification time, file name, row position),
    which orders rows as they arrived within and across files.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_pattern(folder, table))
    arrival = F.struct(F.col("_metadata.file_modification_time").alias("file_time"),
                       F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.row_index").alias("row_index"))
    return blanks_to_null(raw.select("*", arrival.alias("arrival")))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to partition ``batch_id`` of a changelog.

    A replayed batch replaces its earlier output, even by no rows.
    """
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a changelog; one that has no rows yet is an empty table."""
    schema = f"{schema}, batch_id bigint"
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def latest_by_key(changelog: DataFrame, keys, value_cols) -> DataFrame:
    """Per key, the values written by the newest batch that touched it."""
    latest = spread(changelog, changelog.count(), *keys).groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
