"""Parallel extraction of the enrolment feature table from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens.plans.features import ORIENTATION_COURSE

PARTITION_SETTINGS = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")


def partition_options(partition_column=None, lower_bound=None, upper_bound=None,
                      num_partitions=None) -> dict[str, str]:
    """JDBC range-partition options: all four settings or none.

    Bounds only split the work into ranges: Spark's JDBC reader sends rows
    below the lower bound to the first range and rows above the upper bound
    (and NULLs) to the last, so every row is read whatever the bounds.
    """
    given = [partition_column, lower_bound, upper_bound, num_partitions]
    if all(v is None for v in given):
        return {}
    if any(v is None for v in given):
        missing = [k for k, v in zip(PARTITION_SETTINGS, given) if v is None]
        raise ValueError(f"partitioned extract needs all four settings; missing {missing}")
    if int(num_partitions) < 1 or int(lower_bound) > int(upper_bound):
        raise ValueError("numPartitions must be positive and lowerBound <= upperBound")
    return dict(zip(PARTITION_SETTINGS, (str(v) for v in given)))


def extract_enrollment(spark: SparkSession, url: str, table: str = "course_enrollment",
                       properties: dict[str, str] | None = None, fetch_size: int | None = None,
                       **partitioning) -> DataFrame:
    """Read the enrolment table without the orientation course, in parallel ranges.

    The course filter is part of the query sent to the database, so excluded
    rows never leave it.  ``partitioning`` takes ``partition_column``,
    ``lower_bound``, ``upper_bound`` and ``num_partitions`` (all or none).
    """
    query = f"(SELECT * FROM {table} WHERE c_id <> '{ORIENTATION_COURSE}') extract"
    options = {"url": url, "dbtable": query}
    options.update(partition_options(**partitioning))
    if fetch_size:
        options["fetchsize"] = str(fetch_size)
    options.update(properties or {})
    return spark.read.format("jdbc").options(**options).load()
