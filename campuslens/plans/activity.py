"""Activity-feed reports: timelines, weekly units, out-of-term activity and
feed quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.operators.partitions import spread
from campuslens.sources.warehouse import Warehouse

# Growing source tables checked for exact repeats.
GROWING_TABLES = ("student_month", "assessment_result", "engagement", "objective_attempt",
                  "task_submission", "course_enrollment", "feedback_ticket", "project_issue")

# Columns each activity feed is matched on by the reports; a row missing any
# of them cannot take part and is set aside.
MATCH_COLUMNS = {
    "engagement": ("student_pidm", "course_number", "calendar_date"),
    "objective_attempt": ("student_pidm", "assessment_code", "assess_date"),
    "task_submission": ("student_pidm", "assessment_code", "task_submit_date"),
}


def student_activity_timeline(wh: Warehouse) -> DataFrame:
    """Daily activity per student across the unit, attempt and task feeds.

    Each feed is aggregated to one row per student and day first; the three
    are then stacked and summed, so the final shuffle carries at most three
    rows per student and day.
    """
    zero = F.lit(0).cast("long")
    units = (wh.engagement.filter(F.col("calendar_date").isNotNull())
             .groupBy("student_pidm", F.col("calendar_date").alias("activity_date"))
             .agg(F.count(F.lit(1)).alias("n_unit_rows"),
                  F.coalesce(F.sum("n_complete"), zero).alias("units_completed"))
             .withColumn("n_objective_attempts", zero).withColumn("n_task_submissions", zero))
    attempts = (wh.objective_attempt.filter(F.col("assess_date").isNotNull())
                .groupBy("student_pidm", F.col("assess_date").alias("activity_date"))
                .agg(F.countDistinct("assess_attempt_id").alias("n_objective_attempts"))
                .withColumn("n_unit_rows", zero).withColumn("units_completed", zero)
                .withColumn("n_task_submissions", zero))
    tasks = (wh.task_submission.filter(F.col("task_submit_date").isNotNull())
             .groupBy("student_pidm", F.to_date("task_submit_date").alias("activity_date"))
             .agg(F.countDistinct("actionlogid").alias("n_task_submissions"))
             .withColumn("n_unit_rows", zero).withColumn("units_completed", zero)
             .withColumn("n_objective_attempts", zero))
    measures = ["n_unit_rows", "units_completed", "n_objective_attempts", "n_task_submissions"]
    stacked = reduce(DataFrame.unionByName,
                     [d.select("student_pidm", "activity_date", *measures) for d in (units, attempts, tasks)])
    return stacked.groupBy("student_pidm", "activity_date").agg(
        *[F.sum(m).cast("long").alias(m) for m in measures])


def engagement_weekly_units(wh: Warehouse) -> DataFrame:
    """Units completed and distinct active and productive students per course and week.

    Weeks start on Monday.  Rows are first reduced per course, week and
    student, so both distinct counts come from one further aggregation.
    """
    per_student = (wh.engagement.filter(F.col("calendar_date").isNotNull())
                   .groupBy("course_number",
                            F.to_date(F.date_trunc("week", "calendar_date")).alias("week_start"),
                            "student_pidm")
                   .agg(F.sum("n_complete").alias("units"),
                        F.max((F.col("n_complete") > 0).cast("int")).alias("productive")))
    return per_student.groupBy("course_number", "week_start").agg(
        F.sum("units").cast("long").alias("units_completed"),
        F.count("student_pidm").alias("n_students"),
        F.count(F.when(F.col("productive") == 1, F.col("student_pidm"))).alias("n_productive"))


def out_of_term_activity(wh: Warehouse) -> DataFrame:
    """Per course, engagement rows outside every term in which the student had it.

    A student's terms for a course are the distinct term date ranges of the
    student's assessment results for that course.  Engagement is reduced to
    row counts per student, course and day before the range join.
    """
    days = (wh.engagement.groupBy("student_pidm", "course_number", "calendar_date")
            .agg(F.count(F.lit(1)).alias("n")))
    terms = (wh.assessment_result
             .select("student_pidm", "course_number", "term_start_date", "term_end_date")
             .distinct())
    inside = days.join(
        terms,
        (days.student_pidm == terms.student_pidm) & (days.course_number == terms.course_number)
        & days.calendar_date.between(terms.term_start_date, terms.term_end_date),
        "left_semi",
    ).groupBy("course_number").agg(F.sum("n").alias("n_inside"))
    totals = days.groupBy("course_number").agg(F.sum("n").alias("n_rows"))
    return (totals.join(inside, ["course_number"], "left")
            .select("course_number", F.col("n_rows").cast("long").alias("n_rows"),
                    (F.col("n_rows") - F.coalesce("n_inside", F.lit(0))).cast("long")
                    .alias("n_outside")))


def quarantine_flag(table: str) -> F.Column:
    """True for rows of ``table`` that miss a value the reports match on."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MATCH_COLUMNS[table]])


def split_feed(wh: Warehouse, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with their table name)."""
    rows = wh.table(table)
    bad = quarantine_flag(table)
    accepted = rows.filter(~bad)
    quarantined = rows.filter(bad).select(F.lit(table).alias("table_name"), "*")
    return accepted, quarantined


def source_quarantine(wh: Warehouse) -> DataFrame:
    """Rows and quarantined rows per activity feed."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("n_rows"),
                             F.count(F.when(quarantine_flag(t), 1)).alias("n_quarantined"))
             .select(F.lit(t).alias("table_name"), "n_rows", "n_quarantined")
             for t in MATCH_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def duplicate_activity_audit(wh: Warehouse, tables=GROWING_TABLES) -> DataFrame:
    """Exact repeated rows per growing table (NULL equals NULL, text exact).

    Reads the stored values, with empty strings kept distinct from NULL.
    """
    parts = []
    for t in tables:
        rows = wh.raw(t)
        copies = spread(rows, wh.row_count(t), *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(copies.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
                                F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(t).alias("table_name"), "n_rows", "n_distinct",
                             (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))
    return reduce(DataFrame.unionByName, parts)
