"""Shared operators: bounded broadcast, zero-filled grid and distinct-count sketches."""

from pyspark.sql import functions as F
from campuslens.operators.grid import observed_grid
from campuslens.operators.joins import broadcast_within


def test_broadcast_only_within_the_bound(spark):
    df = spark.range(10)
    small = broadcast_within(df, 10, max_rows=10).join(spark.range(5), "id")
    large = broadcast_within(df, 11, max_rows=10).join(spark.range(5), "id")
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()


def test_grid_keeps_null_axis_values_without_a_join(spark):
    df = spark.createDataFrame([("p", "a", 1), ("q", "b", None)], "pair string, status string, month int")
    grid = observed_grid(df, ["pair"], ["status", "month"])
    assert grid.count() == 2 * 2 * 2
    assert grid.filter(F.col("month").isNull()).count() == 4
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_a_written_intermediate_leaves_no_shuffle_files(spark):
    import time

    from campuslens.operators.reuse import materialize

    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum("shuffle_" in files.apply(k).getName() for k in range(files.size()))

    before = shuffle_files()
    assert len(materialize(spark.range(1000).repartition(4, "id")).collect()) == 1000
    for _ in range(100):  # executors remove them shortly after the write
        if shuffle_files() <= before:
            return
        time.sleep(0.1)
    raise AssertionError("shuffle files remain")


def test_parts_hold_a_bounded_number_of_rows(spark, sf001, monkeypatch):
    """Study streaks and the duplicate audit group their rows in parts of a set size, not one part per core."""
    from campuslens.operators import partitions
    from campuslens.plans import activity, persistence
    from campuslens.sources.warehouse import Warehouse

    wh = Warehouse(spark, sf001)
    monkeypatch.setattr(partitions, "ROWS_PER_PART", 1000)
    parts = -(-wh.row_count("engagement") // 1000)
    assert persistence.study_streaks(wh, "2017-10-15 12:00:00").rdd.getNumPartitions() == parts
    audit = activity.duplicate_activity_audit(wh, ["engagement"])
    assert f", {parts}), REPARTITION_BY_NUM" in audit._jdf.queryExecution().executedPlan().toString()
