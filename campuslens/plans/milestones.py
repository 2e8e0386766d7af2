"""First activity of each kind in closed terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import as_moment
from campuslens.operators.reuse import materialize
from campuslens.plans import roster as rosters
from campuslens.sources.warehouse import Warehouse

ENROLMENT = ["student_pidm", "program_code", "term_code", "course_number", "term_start_date", "term_end_date"]


def _first(roster: DataFrame, activity: DataFrame, match: str, day: str, name: str) -> DataFrame:
    """Earliest ``day`` of the activity that matches an enrolment's roster rows within the term.

    Activity is reduced to one row per student, match value and day first, so
    a busy course never meets the roster with all its rows.
    """
    days = activity.select("student_pidm", match, as_moment(day).alias("day")).dropna().distinct()
    inside = F.col("day").between(as_moment("term_start_date"), as_moment("term_end_date"))
    return (roster.select(*ENROLMENT, match).distinct() if match not in ENROLMENT else roster.select(ENROLMENT).distinct()) \
        .join(days, ["student_pidm", match]).filter(inside).groupBy(*ENROLMENT).agg(F.to_date(F.min("day")).alias(name))


def enrollment_milestones(wh: Warehouse, since, as_of) -> DataFrame:
    """When each enrolment of a closed term first saw a unit, pre-assessment, assessment and returned task.

    Each date is the student's earliest matching activity within the term,
    NULL if there is none; ``days_to_first_activity`` counts from the start of
    the term to the earliest of the four.
    """
    roster = materialize(rosters.closed_term_roster(wh, since, as_of))
    pre: Column = F.coalesce(F.col("assessment_sub_type").startswith("Pre"), F.lit(False))
    found = [
        _first(roster, wh.engagement.filter("n_complete > 0"), "course_number", "calendar_date", "first_unit_date"),
        _first(roster.filter(pre), wh.objective_attempt, "assessment_code", "assess_date", "first_preassessment_date"),
        _first(roster.filter(~pre), wh.objective_attempt, "assessment_code", "assess_date", "first_assessment_date"),
        _first(roster.filter("assessment_type = 'Performance'"), wh.task_submission.filter("task_returned_counter = 1"),
               "assessment_code", "task_submit_date", "first_task_date"),
    ]
    names = [f.columns[-1] for f in found]
    # absent milestones are NULL: all parts share one shape and one aggregation brings them together
    shaped = [part.select(*ENROLMENT, *[F.col(n) if n in part.columns else F.lit(None).cast("date").alias(n) for n in names])
              for part in [roster.select(ENROLMENT).distinct(), *found]]
    rows = reduce(DataFrame.unionByName, shaped).groupBy(*ENROLMENT).agg(*[F.min(n).alias(n) for n in names])
    return rows.withColumn("days_to_first_activity", F.datediff(F.least(*names), F.to_date("term_start_date")))
