"""Enrolment status: completed, attempted, engaged or dormant.

An enrolment is a roster row without its assessment columns.  It takes the
assessment signal on student, term and course, and the unit, pre-assessment
and task signals on student and course only.  Those three are sets of flag
values, so an enrolment gets one row per combination and may carry several
statuses; :func:`daily_status_one_per_enrolment` is the reading with exactly
one status per enrolment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import as_moment, classify_status, moment, moment_text, month_of_term, week_of_month
from campuslens.operators.reuse import materialize
from campuslens.plans import roster as rosters
from campuslens.plans import signals
from campuslens.sources.warehouse import Warehouse

FLAGS = ["task_atmpt", "unit_atmpt", "preasmt_atmpt", "oa_atmpt", "completed"]

DAILY_ENROLMENT = [
    "student_pidm", "program_code", "program_version", "term_code", "term_sequence",
    "course_number", "course_version", "cv_launch", "college_code", "level_code",
    "term_start_date", "term_end_date", "month_of_term",
]
CLOSED_ENROLMENT = [
    "student_pidm", "program_code", "program_version", "term_code", "term_sequence",
    "course_number", "course_version", "college_code", "level_code", "term_start_date",
    "term_end_date",
]
DAILY_STATUS_COLUMNS = (
    ["date_run", "week_of_month"]
    + [c if c != "course_number" else "course_code" for c in DAILY_ENROLMENT]
    + FLAGS + ["status"]
)
CLOSED_STATUS_COLUMNS = CLOSED_ENROLMENT + FLAGS + ["status"]
# Columns that identify one enrolment in the daily status.
ENROLMENT_KEY = [
    "student_pidm", "program_code", "program_version", "term_code", "term_sequence",
    "course_code", "course_version", "cv_launch", "college_code", "level_code",
    "term_start_date", "term_end_date",
]


def _with_signals(roster: DataFrame, enrolment_cols, wh: Warehouse, category, activity: DataFrame | None = None) -> DataFrame:
    # Enrolments are distinct and every signal holds one row per key (or per
    # key and flag value), so the joined rows are distinct without another
    # shuffle.
    enrolments = roster.select(enrolment_cols).distinct()
    span = signals.roster_span(roster)
    oa = signals.assessment_signal(wh, category, span)
    parts = [activity] if activity is not None else [
        signals.unit_signal(roster, wh, span), signals.preassessment_signal(roster, wh, span), signals.task_signal(roster, wh, span)]
    joined = enrolments.join(oa, ["student_pidm", "term_code", "course_number"], "left")
    for part in parts:
        joined = joined.join(part, signals.SC, "left")
    return joined.fillna(0, subset=["unit_atmpt", "preasmt_atmpt", "task_atmpt"]).withColumn("status", classify_status())


def status_of_roster(roster: DataFrame, wh: Warehouse, as_of, activity: DataFrame | None = None) -> DataFrame:
    """Daily status rows of an active-roster-shaped DataFrame at ``as_of``.

    ``activity`` gives the unit, pre-assessment and task flags where they are
    known already; otherwise they are worked out from the feeds.
    """
    rows = _with_signals(roster, DAILY_ENROLMENT, wh, "Assessment", activity)
    rows = rows.withColumnRenamed("course_number", "course_code")
    return rows.select(moment(as_of).alias("date_run"), week_of_month(as_of).alias("week_of_month"),
                       *[c for c in DAILY_STATUS_COLUMNS if c not in ("date_run", "week_of_month")])


def daily_status(wh: Warehouse, as_of, roster: DataFrame | None = None) -> DataFrame:
    """Status of each active enrolment at ``as_of``, with its signals.

    ``roster`` defaults to :func:`campuslens.plans.roster.active_roster`; a job
    may pass the roster table written by the weekly run instead.
    """
    if roster is None:
        roster = materialize(rosters.active_roster(wh, as_of))
    return status_of_roster(roster, wh, as_of)


def status_at_moments(wh: Warehouse, moments) -> DataFrame:
    """The rows of :func:`daily_status` for each of several reporting moments, from one pass over the tables."""
    texts = sorted({moment_text(t) for t in moments})
    times = F.array(*[moment(t) for t in texts])
    roster = materialize(rosters.active_roster_base(wh, texts[0]))
    span = signals.roster_span(roster)
    running = F.filter(times, lambda t: t < as_moment("term_end_date"))
    enrolments = (roster.select([c for c in DAILY_ENROLMENT if c != "month_of_term"]).distinct()
                  .withColumn("date_run", F.explode(running)))
    rows = (enrolments
            .join(signals.assessment_signal(wh, "Assessment", span), ["student_pidm", "term_code", "course_number"], "left")
            .join(signals.signals_at_moments(roster, wh, times, span), [*signals.SC, "date_run"], "left")
            .withColumn("status", classify_status())
            .withColumn("month_of_term", month_of_term(F.col("date_run"), "term_start_date"))
            .withColumn("week_of_month", week_of_month(F.col("date_run"))))
    return rows.withColumnRenamed("course_number", "course_code").select(DAILY_STATUS_COLUMNS)


def closed_term_status(wh: Warehouse, since, as_of, roster: DataFrame | None = None) -> DataFrame:
    """Final status of each enrolment in terms that ended between ``since`` and ``as_of``.

    Built like :func:`daily_status`, except that assessment results of every
    category count.
    """
    if roster is None:
        roster = materialize(rosters.closed_term_roster(wh, since, as_of))
    rows = _with_signals(roster, CLOSED_ENROLMENT, wh, None)
    return rows.select(CLOSED_STATUS_COLUMNS)


def daily_status_one_per_enrolment(wh: Warehouse, as_of, roster: DataFrame | None = None) -> DataFrame:
    """Daily status with exactly one row per enrolment.

    The unit, pre-assessment and task flags are each the maximum of the values
    seen for the student and course, so an enrolment cannot carry two statuses.
    """
    if roster is None:
        roster = materialize(rosters.active_roster(wh, as_of))
    enrolments = roster.select(DAILY_ENROLMENT).distinct()
    span = signals.roster_span(roster)
    oa = signals.assessment_signal(wh, "Assessment", span)
    units = signals.unit_signal(roster, wh, span).groupBy(*signals.SC).agg(F.max("unit_atmpt").alias("unit_atmpt"))
    pre = signals.preassessment_signal(roster, wh, span).groupBy(*signals.SC).agg(
        F.max("preasmt_atmpt").alias("preasmt_atmpt"))
    tasks = signals.task_signal(roster, wh, span)
    rows = (enrolments
            .join(oa, ["student_pidm", "term_code", "course_number"], "left")
            .join(units, signals.SC, "left")
            .join(pre, signals.SC, "left")
            .join(tasks, signals.SC, "left")
            .fillna(0, subset=["unit_atmpt", "preasmt_atmpt", "task_atmpt"])
            .withColumn("status", classify_status())
            .withColumnRenamed("course_number", "course_code"))
    body = [c for c in DAILY_STATUS_COLUMNS if c not in ("date_run", "week_of_month")]
    return rows.select(moment(as_of).alias("date_run"), week_of_month(as_of).alias("week_of_month"),
                       *body)


def daily_status_by_activity_day(wh: Warehouse, as_of, roster: DataFrame | None = None) -> DataFrame:
    """Rewritten daily status that judges learning units day by day.

    Flags attach per roster row: units are judged per activity day inside the
    row's term (a zero day and a productive day give two rows); the
    pre-assessment flag needs an attempt of the row's own ``Pre`` assessment
    within the term; the task flag attaches only to performance-task rows.
    Results differ from :func:`daily_status` by design.
    """
    if roster is None:
        roster = materialize(rosters.active_roster(wh, as_of))
    span = signals.roster_span(roster)
    oa = signals.assessment_signal(wh, "Assessment", span)
    unit_days = signals.unit_days_signal(roster, wh, span)
    pre = signals.preassessment_in_term(roster, wh, span)
    tasks = signals.task_signal(roster, wh, span)
    rows = (roster
            .join(oa, ["student_pidm", "term_code", "course_number"], "left")
            .join(unit_days, signals.TERM, "left")
            .join(pre, ["student_pidm", "assessment_code", "term_start_date", "term_end_date"], "left")
            .join(tasks, signals.SC, "left")
            .withColumn("task_atmpt",
                        F.when((F.col("assessment_type") == "Performance") & (F.col("task_atmpt") == 1), 1)
                        .otherwise(0))
            .withColumn("preasmt_atmpt",
                        F.when(F.col("assessment_sub_type").startswith("Pre")
                               & (F.col("preasmt_atmpt") == 1), 1).otherwise(0))
            .fillna(0, subset=["unit_atmpt"])
            .withColumn("status", classify_status())
            .withColumnRenamed("course_number", "course_code"))
    body = [c for c in DAILY_STATUS_COLUMNS if c not in ("date_run", "week_of_month")]
    return (rows.select(body).distinct()
            .select(moment(as_of).alias("date_run"), week_of_month(as_of).alias("week_of_month"),
                    *body))
