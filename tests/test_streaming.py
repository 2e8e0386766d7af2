"""Streams give the batch answer however the input is split and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from campuslens.plans import status, tickets
from campuslens.sources.warehouse import Warehouse
from campuslens.streaming import jobs
from tests.oracle import normalise

AS_OF = "2017-10-15 12:00:00"


def land(spark, df, folder, table, part):
    """Write ``df`` as one new landing file ``<table>-<part>.parquet``."""
    tmp = os.path.join(folder, "_staging", f"{table}-{part}")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{table}-{part}.parquet")
    os.replace(os.path.join(tmp, src), target)
    stamp = 1_700_000_000 + part
    os.utime(target, (stamp, stamp))


def split(df, parts):
    """Split rows into ``parts`` slices by a hash, so late-dated rows land early and vice versa."""
    keyed = df.withColumn("_slice", F.abs(F.hash(*df.columns)) % parts)
    return [keyed.filter(F.col("_slice") == i).drop("_slice") for i in range(parts)]


def rows(df):
    return normalise(map(tuple, df.collect()))


def test_unit_totals_survive_restart_and_resent_rows(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    eng = wh.raw("engagement").limit(3000)
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    pieces = split(eng, 3)
    land(spark, pieces[0], landing, "engagement", 0)
    land(spark, pieces[1], landing, "engagement", 1)
    jobs.engagement_stream_units(spark, landing, out, max_files_per_trigger=1)
    land(spark, pieces[2], landing, "engagement", 2)
    land(spark, pieces[0].limit(50), landing, "engagement", 3)  # re-sent rows
    got = jobs.engagement_stream_units(spark, landing, out, max_files_per_trigger=1)
    batch_input = eng.unionByName(pieces[0].limit(50))
    want = batch_input.groupBy("student_pidm", "course_number", "calendar_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n_complete").alias("units"))
    assert rows(got) == rows(want)


def test_returned_tasks_count_resent_rows_once(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    tasks = wh.raw("task_submission")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    for i, piece in enumerate(split(tasks, 2) + [tasks.limit(40)]):
        land(spark, piece, landing, "task_submission", i)
    got = jobs.task_stream_returns(spark, landing, out, max_files_per_trigger=1)
    want = (tasks.filter("task_returned_counter = 1")
            .groupBy("student_pidm", "assessment_code")
            .agg(F.countDistinct("actionlogid").alias("n_returned"),
                 F.min("task_submit_date").alias("first_returned")))
    assert rows(got) == rows(want)


def test_latest_ticket_version_wins(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    feedback, issues = wh.raw("feedback_ticket"), wh.raw("project_issue")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    land(spark, feedback, landing, "feedback_ticket", 0)
    land(spark, issues, landing, "project_issue", 1)
    jobs.ticket_stream_current(spark, landing, out)
    first = issues.orderBy("key").limit(1)
    closed = first.withColumn("status", F.lit("Closed"))
    land(spark, closed, landing, "project_issue", 2)
    got = jobs.ticket_stream_current(spark, landing, out)
    key = first.collect()[0]["key"]
    current = got.filter((F.col("tool") == "JIRA") & (F.col("ticket_name") == key)).collect()
    assert [r.status for r in current] == ["Closed"]
    want = tickets.unified_tickets(wh).distinct()
    assert got.count() == want.count()


def test_statuses_follow_late_activity(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    feeds = {name: split(wh.raw(name), 2) for name in jobs.ACTIVITY_FEEDS}
    for name, pieces in feeds.items():
        land(spark, pieces[0], landing, name, 0)
    jobs.activity_stream_status(wh, landing, AS_OF, out)
    for name, pieces in feeds.items():
        land(spark, pieces[1], landing, name, 1)
    got = jobs.activity_stream_status(wh, landing, AS_OF, out)
    assert rows(got) == rows(status.daily_status(wh, AS_OF))
    with pytest.raises(ValueError, match="2017-10-15"):
        jobs.activity_stream_status(wh, landing, "2017-09-15 12:00:00", out)


def test_a_feed_without_returned_tasks_gives_an_empty_result(spark, scratch_dir):
    # A made-up submission that was never returned.
    import datetime as dt

    from campuslens.sources.schemas import schema_of
    from campuslens.streaming import jobs as streams

    landing = os.path.join(scratch_dir, "landing")
    spark.createDataFrame([(1, 1, "A", dt.datetime(2017, 9, 1), 0)], schema_of("task_submission")).write.parquet(
        os.path.join(landing, "task_submission.parquet"))
    assert streams.task_stream_returns(spark, landing, os.path.join(scratch_dir, "out")).count() == 0


def test_restart_after_a_stop_while_the_roster_was_written(spark, sf001, scratch_dir):
    from campuslens.sources.warehouse import Warehouse
    from campuslens.streaming import jobs as streams

    os.makedirs(os.path.join(scratch_dir, "roster", "_temporary", "0"))
    rows = streams.activity_stream_status(Warehouse(spark, sf001), sf001, "2017-10-15 12:00:00", scratch_dir)
    assert rows.count() > 0


def test_unit_totals_are_read_in_parts_of_a_bounded_number_of_rows(spark, sf001, scratch_dir, monkeypatch):
    from campuslens.operators import partitions

    monkeypatch.setattr(partitions, "ROWS_PER_PART", 1000)
    got = jobs.engagement_stream_units(spark, sf001, scratch_dir)
    assert got.rdd.getNumPartitions() == -(-got.count() // 1000)


def test_statuses_need_no_python_for_each_student(spark, sf001, scratch_dir, monkeypatch):
    """The status stream's state is kept by Spark's own aggregates, whatever the number of students."""
    started = []
    start = jobs._start
    monkeypatch.setattr(jobs, "_start", lambda *args: started.append(start(*args)) or started[-1])
    jobs.activity_stream_status(Warehouse(spark, sf001), sf001, AS_OF, scratch_dir)
    operators = [op.operatorName for op in started[0].lastProgress.stateOperators]
    assert operators == ["stateStoreSave"]
