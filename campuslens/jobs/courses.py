"""Daily, weekly and monthly course jobs.

Each job takes its reporting moment as a parameter and an output folder
holding its tables:

    <out>/active_roster             weekly roster, replaced each week
    <out>/daily_status              status table, replaced each day
    <out>/daily_course_summary      summary table, replaced each day
    <out>/weekly_course_history     history, one partition per archived run
    <out>/closed_term_roster        end-of-term roster, replaced each month
    <out>/closed_term_status        end-of-term status, replaced each month
    <out>/course_history            outcomes, one partition per term end
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.rules import moment
from campuslens.operators.reuse import materialize
from campuslens.plans import courses, roster, status
from campuslens.sources.sinks import (
    append_history, create_tables, period_key, read_history, replace_period, replace_table, table_exists)
from campuslens.sources.warehouse import Warehouse

WEEKLY_HISTORY = "weekly_course_history"
COURSE_HISTORY = "course_history"


def daily_course_refresh(wh: Warehouse, as_of, out: str) -> DataFrame:
    """Classify every active enrolment and publish the zero-filled course summary.

    Replaces the status table, then builds the summary from the written
    status table and replaces the summary table.  Returns the summary.
    Rerunning with the same inputs and ``as_of`` leaves the same tables.
    """
    daily = replace_table(status.daily_status(wh, as_of), os.path.join(out, "daily_status"))
    summary = courses.daily_course_summary(wh, as_of, status=daily)
    return replace_table(summary, os.path.join(out, "daily_course_summary"))


def daily_detail_refresh(wh: Warehouse, as_of, out: str) -> DataFrame:
    """Per-activity-day statuses and student-level detail, as new tables.

    Fails without writing anything if either table already exists.
    """
    status_path = os.path.join(out, "daily_status_by_activity_day")
    detail_path = os.path.join(out, "daily_student_detail")
    spark = wh.spark
    taken = [p for p in (status_path, detail_path) if table_exists(spark, p)]
    if taken:
        raise FileExistsError(f"tables already exist: {taken}")
    by_day = create_tables({status_path: status.daily_status_by_activity_day(wh, as_of)})[status_path]
    detail = courses.daily_student_detail(wh, as_of, status=by_day)
    return create_tables({detail_path: detail})[detail_path]


def weekly_course_refresh(wh: Warehouse, as_of, prev_as_of, out: str) -> dict[str, DataFrame]:
    """Archive the current daily summary into the weekly history, then rebuild the roster.

    The summary of the daily run at ``prev_as_of`` is archived first (none on
    a first run), so history reflects the previous roster.  The archive is
    written per run moment with partition overwrite: a restarted run replaces
    its own partial archive and history keeps exactly one copy per run.
    An empty snapshot replaces it as well.  Returns the archived rows, the
    roster, and the two load checks, which are written as tables too.
    """
    spark = wh.spark
    history_path = os.path.join(out, WEEKLY_HISTORY)
    archived = None
    if prev_as_of is not None:
        summary_path = os.path.join(out, "daily_course_summary")
        current = None
        if table_exists(spark, summary_path):
            current = spark.read.parquet(summary_path)
            current = current.filter(F.col("date_run") == moment(prev_as_of))
        snapshot = courses.weekly_course_snapshot(wh, prev_as_of, summary=current) \
            if current is not None and not current.isEmpty() \
            else courses.weekly_course_snapshot(wh, prev_as_of)
        replace_period(snapshot, history_path, "run_key", period_key(prev_as_of))
        archived = weekly_history(spark, out).filter(F.col("run_key") == period_key(prev_as_of)).drop("run_key")
    new_roster = replace_table(roster.active_roster(wh, as_of), os.path.join(out, "active_roster"))
    by_month = courses.audit_students_by_term_month(wh, as_of, roster=new_roster)
    result = {"roster": new_roster,
              "students_by_term_month": replace_table(by_month, os.path.join(out, "check_students_by_term_month"))}
    if table_exists(spark, history_path):
        rows = courses.audit_history_rows(wh, as_of, history=weekly_history(spark, out))
        result["history_rows"] = replace_table(rows, os.path.join(out, "check_history_rows"))
    if archived is not None:
        result["archived"] = archived
    return result


def weekly_history(spark: SparkSession, out: str) -> DataFrame:
    """The weekly history with the key of the run that archived each row."""
    return read_history(spark, os.path.join(out, WEEKLY_HISTORY), [*courses.SNAPSHOT_COLUMNS, "run_key"],
                        courses.SNAPSHOT_SCHEMA + ", run_key string")


def status_history_backfill(wh: Warehouse, moments, out: str) -> DataFrame:
    """Append the weekly snapshot of each past moment to the weekly history; return those rows.

    A moment listed twice is archived twice.  Rerunning the same list
    replaces its own snapshots.
    """
    keys = []
    for t, snapshot in zip(moments, courses.snapshots_at(wh, moments)):
        n = keys.count(period_key(t)) + sum(k.startswith(period_key(t) + "-") for k in keys)
        keys.append(period_key(t) + (f"-{n + 1}" if n else ""))
        replace_period(snapshot, os.path.join(out, WEEKLY_HISTORY), "run_key", keys[-1])
    return weekly_history(wh.spark, out).filter(F.col("run_key").isin(keys)).drop("run_key")


def monthly_course_refresh(wh: Warehouse, since, as_of, out: str,
                           replace_periods: bool = False) -> dict[str, DataFrame]:
    """End-of-term roster, statuses and outcomes for terms that ended in the window.

    Replaces the closed-term roster and status tables, then appends the
    outcomes to the course history by column name (one partition per term
    end; ``replace_periods`` replaces those term ends instead).  Returns the
    outcomes and the two load checks, which are written as tables too.
    """
    closed = replace_table(roster.closed_term_roster(wh, since, as_of),
                           os.path.join(out, "closed_term_roster"))
    final = replace_table(status.closed_term_status(wh, since, as_of, roster=closed),
                          os.path.join(out, "closed_term_status"))
    outcomes = materialize(courses.monthly_course_outcomes(wh, since, as_of, status=final))
    history_path = os.path.join(out, COURSE_HISTORY)
    append_history(outcomes, history_path, "month_end_date", replace_periods=replace_periods)
    by_term = closed.groupBy("term_code").agg(F.count(F.lit(1)).alias("n"))
    by_status = courses.audit_status_rows(wh, since, as_of, status=final)
    return {
        "outcomes": outcomes,
        "roster_rows_by_term": replace_table(by_term, os.path.join(out, "check_roster_rows_by_term")),
        "status_rows": replace_table(by_status, os.path.join(out, "check_status_rows")),
    }
