"""Writing report tables: full refresh, create-only, history and documented tables.

Tables are Parquet folders.  Spark's commit protocol publishes a write only
when every task has committed, so a lost executor leads to retried tasks,
never to half-written rows; a job stopped part-way is repaired by running
it again.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from campuslens.functions.rules import moment_text
from campuslens.operators.reuse import checkpoint_dir


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of the table at ``path`` has finished; a stopped one leaves a folder without the mark."""
    return table_exists(spark, os.path.join(path, "_SUCCESS"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Full refresh: replace the table at ``path`` with ``df`` and return the new table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_tables(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Create new tables, failing before any write if one of them already exists."""
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    taken = [p for p in frames if table_exists(spark, p)]
    if taken:
        raise FileExistsError(f"tables already exist: {taken}")
    out = {}
    for path, df in frames.items():
        df.write.mode("errorifexists").parquet(path)
        out[path] = spark.read.parquet(path)
    return out


def append_history(df: DataFrame, path: str, period_col: str, replace_periods: bool = False) -> None:
    """Append a snapshot to a history table partitioned by ``period_col``.

    Rows are matched to the history by column name.  With
    ``replace_periods`` the periods present in ``df`` are replaced instead
    (dynamic partition overwrite), so rerunning a period never duplicates it
    and periods without new rows keep their earlier rows.
    """
    writer = df.write.partitionBy(period_col)
    if replace_periods:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("append").parquet(path)


def replace_period(df: DataFrame, path: str, period_col: str, period: str) -> None:
    """Make ``df`` the only rows of one period of a history table, even if it has none."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{period_col}={period}"))


def read_history(spark: SparkSession, path: str, columns, schema: str | None = None) -> DataFrame:
    """A history table with its columns in report order; with ``schema`` it may be empty."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select(*columns)


def with_comments(df: DataFrame, comments: dict[str, str | None]) -> DataFrame:
    """``df`` with each non-NULL comment attached to its column's metadata."""
    out = df
    for name, comment in comments.items():
        if comment is not None and name in df.columns:
            meta = dict(df.schema[name].metadata)
            meta["comment"] = comment
            out = out.withMetadata(name, meta)
    return out


def write_documented(df: DataFrame, path: str, comments: dict[str, str | None]) -> DataFrame:
    """Write ``df`` unchanged with column comments kept in the Parquet schema."""
    return replace_table(with_comments(df, comments), path)


def run_folder(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for the tables of one run, inside the session's shared checkpoint folder.

    Jobs write where their caller says; this is the default when a caller
    gives no output folder.
    """
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def period_key(as_of) -> str:
    """Text key of a run moment, safe as a partition value (e.g. 20171015T120000)."""
    return re.sub(r"[-:]", "", moment_text(as_of)).replace(" ", "T").replace(".", "_")
