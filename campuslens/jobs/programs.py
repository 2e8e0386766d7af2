"""Monthly program, target, ticket and dictionary jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.rules import moment
from campuslens.operators.reuse import materialize
from campuslens.plans import dictionary, students, targets, tickets
from campuslens.sources.sinks import append_history, read_history, replace_table, write_documented
from campuslens.sources.warehouse import Warehouse

PROGRAM_HISTORY = "program_history"
STUDENT_SUMMARIES = "student_summaries"


def monthly_student_refresh(wh: Warehouse, since, as_of, out: str,
                            replace_periods: bool = False) -> dict[str, DataFrame]:
    """Active-student snapshot, four measure families and ten program measures.

    Replaces the snapshot and the four staging tables, then appends the
    combined measures to the program history (one partition per month end).
    With ``replace_periods`` the month ends of the window are replaced
    instead, which makes a rerun or a restart leave one copy of each month
    end; month ends without new rows keep their earlier rows.  The month ends
    loaded are written as ``check_periods``.
    """
    replace_table(students.active_students(wh, as_of), os.path.join(out, "active_students"))
    months = materialize(students.student_flags(wh, since, as_of))
    staged = {}
    for name, plan in (("monthly_headcount", students.monthly_headcount),
                       ("monthly_drops", students.monthly_drops),
                       ("monthly_retention", students.monthly_retention),
                       ("monthly_on_time_progress", students.monthly_on_time_progress)):
        staged[name] = replace_table(plan(wh, since, as_of, months), os.path.join(out, name))
    families = [staged["monthly_headcount"], staged["monthly_drops"],
                staged["monthly_retention"], staged["monthly_on_time_progress"]]
    kpis = materialize(students.monthly_program_kpis(wh, since, as_of, families=families))
    append_history(kpis, os.path.join(out, PROGRAM_HISTORY), "prev_month_end",
                   replace_periods=replace_periods)
    periods = students.audit_periods(wh, since, as_of, drops=staged["monthly_drops"])
    return {"kpis": kpis, "periods": replace_table(periods, os.path.join(out, "check_periods"))}


def program_history_in_window(wh: Warehouse, since, as_of, out: str) -> DataFrame:
    """Program history rows whose month end lies in the window."""
    cols = students.KEYS + students.MEASURES
    history = read_history(wh.spark, os.path.join(out, PROGRAM_HISTORY), cols)
    return history.filter(F.col("prev_month_end").cast("timestamp_ntz").between(moment(since), moment(as_of)))


def monthly_targets_refresh(wh: Warehouse, as_of, out: str,
                            categories=targets.DEFAULT_CATEGORIES) -> DataFrame:
    """Replace the college target and program goal tables; return the college targets."""
    replace_table(targets.program_targets(wh), os.path.join(out, "program_targets"))
    return replace_table(targets.college_targets(wh, as_of, categories),
                         os.path.join(out, "college_targets"))


def monthly_tickets_refresh(wh: Warehouse, out: str,
                            feedback_prefix: str = tickets.DEFAULT_FEEDBACK_PREFIX,
                            issue_prefix: str = tickets.DEFAULT_ISSUE_PREFIX) -> DataFrame:
    """Replace the ticket table with both feeds merged; return it."""
    return replace_table(tickets.unified_tickets(wh, feedback_prefix, issue_prefix),
                         os.path.join(out, "tickets"))


def dictionary_comment_fill(wh: Warehouse, out: str, sources=("student_month",)) -> DataFrame:
    """Propose, review and apply column comments.

    Writes the fill candidates, the conflict list in review order (column
    name, then comment with NULL last) and each source table with its
    unambiguous comments attached as column metadata.  Conflicting comments
    are never applied.  Returns the candidates.
    """
    candidates = replace_table(dictionary.dictionary_fill_candidates(wh),
                               os.path.join(out, "comment_candidates"))
    dictionary.dictionary_conflicts(wh).write.mode("overwrite") \
        .parquet(os.path.join(out, "comment_conflicts"))
    for name in sources:
        documented_table_write(wh, name, out)
    return candidates


def documented_table_write(wh: Warehouse, name: str, out: str) -> DataFrame:
    """Write source table ``name`` unchanged with its unambiguous column comments.

    Returns (column_name, comment) per column in table order.  The comment
    list has one row per source column, so bringing it to the driver to set
    the schema metadata is bounded by the table's width.
    """
    source = wh.raw(name)
    comments = dictionary.column_comments(wh, source)
    mapping = {r["column_name"]: r["comment"] for r in comments.collect()}
    write_documented(source, os.path.join(out, name), mapping)
    return comments


def student_summary_refresh(wh: Warehouse, out: str) -> None:
    """Store the student summaries of the months that the warehouse holds; months stored before are replaced."""
    append_history(students.student_summaries(wh), os.path.join(out, STUDENT_SUMMARIES), "month_end_date", replace_periods=True)


def active_students_any_period(spark: SparkSession, out: str, first_month=None, last_month=None) -> DataFrame:
    """Distinct active students of a range of month ends, from the stored summaries alone."""
    path = os.path.join(out, STUDENT_SUMMARIES)
    summaries = read_history(spark, path, ["month_end_date", "college_code", "n_active_rows", "students"], students.SUMMARY_SCHEMA)
    return students.active_students_any_period(summaries, first_month, last_month)
