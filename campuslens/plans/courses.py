"""Course reports built on enrolment statuses.

Daily: the zero-filled course summary (the flagship report), its approximate
variant and the student-level detail.  Weekly: the summary with curriculum
position, as archived.  End of term: course outcomes, completion rates and
status counts.  Plus trends, transitions and outreach lists across reporting
moments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import moment, moment_text, recode_team, safe_ratio, week_of_month
from campuslens.operators.aggregates import approx_distinct_count
from campuslens.operators.grid import observed_grid
from campuslens.operators.reuse import materialize
from campuslens.plans import roster as rosters
from campuslens.plans import status as statuses
from campuslens.sources.warehouse import Warehouse

COHORT = ["status", "program_code", "course_code", "month_of_term"]
VERSIONS = ["program_version", "course_version", "cv_launch"]

SUMMARY_COLUMNS = [
    "date_run", "week_of_month", "status", "program_code", "course_code", "month_of_term",
    "program_version", "course_version", "cv_launch", "n", "course_title", "pdev_team",
    "dept_code", "subject_code", "area_of_study",
]
SNAPSHOT_COLUMNS = [
    "date_run", "status", "course_code", "program_code", "month_of_term", "week_of_month",
    "course_version", "program_version", "n", "course_title", "pdev_team", "dept_code",
    "subject_code", "course_level", "competency_units", "area_of_study", "path_order",
    "suggested_term", "cv_launch",
]
# Column types of the weekly history, in report order.
SNAPSHOT_SCHEMA = (
    "date_run timestamp_ntz, status string, course_code string, program_code string, "
    "month_of_term int, week_of_month int, course_version int, program_version int, n bigint, "
    "course_title string, pdev_team string, dept_code string, subject_code string, "
    "course_level int, competency_units int, area_of_study string, path_order int, "
    "suggested_term int, cv_launch date"
)
OUTCOME_COLUMNS = [
    "month_end_date", "term_code", "college_code", "level_code", "program_code",
    "program_version", "course_number", "course_version", "m7_n", "m7_n_completers",
    "m7_n_attempters", "m7_n_engagers", "m7_n_nonstarters", "pdev_team", "dept_code",
    "subject_code", "course_title", "course_level", "competency_units", "area_of_study",
    "path_order", "suggested_term",
]


def _course_labels(wh: Warehouse) -> DataFrame:
    attrs = rosters.course_attributes(wh).select(
        F.col("course_number").alias("course_code"), "course_title",
        recode_team("college_code").alias("pdev_team"), "dept_code", "subject_code",
        "course_level")
    return wh.dimension(attrs, "course_version")


def _guide_area(wh: Warehouse) -> DataFrame:
    return wh.dimension(wh.program_guide.select(
        "program_code", "program_version", F.col("course_number").alias("course_code"),
        "area_of_study"), "program_guide")


def _summary_from_counts(wh: Warehouse, status: DataFrame, counts: DataFrame, as_of) -> DataFrame:
    grid = observed_grid(status, ["program_code", "course_code"], ["status", "month_of_term"])
    cells = grid.join(counts, COHORT, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    labelled = (cells
                .join(_guide_area(wh), ["program_code", "program_version", "course_code"], "left")
                .join(_course_labels(wh).drop("course_level"), ["course_code"], "inner"))
    return labelled.select(
        moment(as_of).alias("date_run"), week_of_month(as_of).alias("week_of_month"),
        *SUMMARY_COLUMNS[2:])


def daily_course_summary(wh: Warehouse, as_of, status: DataFrame | None = None) -> DataFrame:
    """Zero-filled distinct-student counts by status, program, course and month of term.

    The grid is every observed status times every observed (program, course)
    pair times every observed month of term.  Each cell gets one row per
    (program version, course version, launch day) cohort with its distinct
    student count, or a single row with NULL versions and n = 0.  The
    curriculum area comes from the program guide and the course attributes
    from the course catalogue (one row per distinct attribute set).
    """
    if status is None:
        status = materialize(statuses.daily_status(wh, as_of))
    counts = status.groupBy(*COHORT, *VERSIONS).agg(F.countDistinct("student_pidm").alias("n"))
    return _summary_from_counts(wh, status, counts, as_of)


def daily_course_summary_approx(wh: Warehouse, as_of, status: DataFrame | None = None) -> DataFrame:
    """:func:`daily_course_summary` with estimated distinct-student counts.

    Rows and all other columns are exact; ``n`` is a double estimated by a
    sketch per cohort (see
    :func:`campuslens.operators.aggregates.approx_distinct_count`), and
    zero-filled rows stay exactly 0.
    """
    if status is None:
        status = materialize(statuses.daily_status(wh, as_of))
    counts = approx_distinct_count(status, [*COHORT, *VERSIONS], "student_pidm", "n")
    out = _summary_from_counts(wh, status, counts, as_of)
    return out.withColumn("n", F.col("n").cast("double"))


def daily_student_detail(wh: Warehouse, as_of, status: DataFrame | None = None) -> DataFrame:
    """Student-level daily rows with the size of each version cohort of their cell.

    Every per-activity-day status row meets every cohort count of its status,
    program, course and month of term, so a student row repeats once per
    version cohort.  The curriculum area is looked up with the cohort's
    program version.  No rows are removed after joining.
    """
    if status is None:
        status = materialize(statuses.daily_status_by_activity_day(wh, as_of))
    counts = (status.groupBy(*COHORT, *VERSIONS)
              .agg(F.countDistinct("student_pidm").alias("n"))
              .select(*COHORT, F.col("program_version").alias("cohort_program_version"), "n"))
    guide = _guide_area(wh).withColumnRenamed("program_version", "cohort_program_version")
    rows = (status.join(counts, COHORT, "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .join(guide, ["program_code", "cohort_program_version", "course_code"], "left")
            .join(_course_labels(wh).drop("course_level"), ["course_code"], "inner"))
    return rows.select(*statuses.DAILY_STATUS_COLUMNS, "n", "course_title", "pdev_team",
                       "dept_code", "subject_code", "area_of_study")


def weekly_course_snapshot(wh: Warehouse, as_of, summary: DataFrame | None = None) -> DataFrame:
    """The daily summary with curriculum position, as archived each week.

    Inner join to the program guide on program, program version and course:
    zero rows (NULL versions) drop out and repeated guide rows repeat.
    """
    if summary is None:
        summary = daily_course_summary(wh, as_of)
    guide = wh.dimension(wh.program_guide.select(
        "program_code", "program_version", F.col("course_number").alias("course_code"),
        "course_level", "competency_units", "path_order", "suggested_term"), "program_guide")
    return summary.join(guide, ["program_code", "program_version", "course_code"], "inner") \
        .select(SNAPSHOT_COLUMNS)


def monthly_course_outcomes(wh: Warehouse, since, as_of, status: DataFrame | None = None) -> DataFrame:
    """End-of-term outcomes per term, program version and course version.

    ``m7_n`` counts distinct students while the status measures count status
    rows, so an enrolment with two statuses counts twice.  The measures are
    aggregated per (term, program, program version, course, course version)
    and joined back null-safely to each enrolment's descriptive columns, then
    enriched with curriculum and course attributes.
    """
    if status is None:
        status = materialize(statuses.closed_term_status(wh, since, as_of))
    group = ["term_code", "program_code", "program_version", "course_number", "course_version"]

    def rows_with(value):
        return F.sum(F.when(F.col("status") == value, 1).otherwise(0)).cast("long")

    measures = status.groupBy(*group).agg(
        F.countDistinct("student_pidm").alias("m7_n"),
        rows_with("completed").alias("m7_n_completers"),
        rows_with("attempted").alias("m7_n_attempters"),
        rows_with("engaged").alias("m7_n_engagers"),
        rows_with("dormant").alias("m7_n_nonstarters"),
    )
    described = status.select(F.col("term_end_date").alias("month_end_date"), "college_code",
                              "level_code", *group).distinct()
    joined = described.join(
        measures, [described[k].eqNullSafe(measures[k]) for k in group], "inner"
    ).select(described["*"], *[measures[m] for m in measures.columns if m.startswith("m7_")])
    guide = wh.dimension(wh.program_guide.select(
        "program_code", "program_version", "course_number", "competency_units",
        "area_of_study", "path_order", "suggested_term"), "program_guide")
    labels = _course_labels(wh).withColumnRenamed("course_code", "course_number")
    out = (joined.join(guide, ["program_code", "program_version", "course_number"], "inner")
           .join(labels, ["course_number"], "inner"))
    return out.select(OUTCOME_COLUMNS).distinct()


def course_outcome_rates(wh: Warehouse, since, as_of, status: DataFrame | None = None) -> DataFrame:
    """Completion share per term and course among students of closed terms.

    Programs and versions are pooled.  A student counts as completed with at
    least one completed row, and as dormant only if all of the student's
    rows in the group are dormant.
    """
    if status is None:
        status = statuses.closed_term_status(wh, since, as_of)
    per_student = status.groupBy("term_code", "course_number", "student_pidm").agg(
        F.max((F.col("status") == "completed").cast("int")).alias("any_completed"),
        F.min((F.col("status") == "dormant").cast("int")).alias("all_dormant"),
    )
    out = per_student.groupBy("term_code", "course_number").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.sum("any_completed").cast("long").alias("n_completed"),
        F.sum("all_dormant").cast("long").alias("n_dormant"),
    )
    return out.withColumn("completion_rate", safe_ratio("n_completed", "n_students"))


def dormant_student_outreach(wh: Warehouse, as_of, status: DataFrame | None = None) -> DataFrame:
    """Enrolments in terms under way whose every status row is dormant."""
    if status is None:
        status = statuses.daily_status(wh, as_of)
    key = ["student_pidm", "program_code", "term_code", "course_code", "term_start_date",
           "term_end_date"]
    started = status.filter(F.col("term_start_date").cast("timestamp_ntz") <= moment(as_of))
    return (started.groupBy(*key)
            .agg(F.min((F.col("status") == "dormant").cast("int")).alias("all_dormant"))
            .filter(F.col("all_dormant") == 1)
            .select(key))


def _rosters(wh: Warehouse, moments) -> dict:
    """Active rosters of several moments from one roster join, written once."""
    base = materialize(rosters.active_roster_base(wh, min(moments, key=moment_text)))
    return {t: rosters.active_roster_at(base, t) for t in moments}


def status_history_backfill(wh: Warehouse, moments) -> DataFrame:
    """The weekly snapshot rebuilt for each past reporting moment, as one table.

    Each moment is computed from the tables as given; its rows carry that
    moment as ``date_run``.  All moments come from one pass over the tables.
    """
    return reduce(DataFrame.unionByName, snapshots_at(wh, moments))


def snapshots_at(wh: Warehouse, moments) -> list[DataFrame]:
    """The weekly snapshot of each moment in the list; a repeated moment has its snapshot repeated.

    A snapshot has no zero-filled rows, so the counts of all moments are
    labelled together, without a grid.
    """
    status = statuses.status_at_moments(wh, moments).dropna(subset=COHORT)
    counts = status.groupBy("date_run", "week_of_month", *COHORT, *VERSIONS).agg(F.countDistinct("student_pidm").alias("n"))
    summaries = (counts.join(_guide_area(wh), ["program_code", "program_version", "course_code"], "left")
                 .join(_course_labels(wh).drop("course_level"), ["course_code"], "inner").select(SUMMARY_COLUMNS))
    snapshots = materialize(weekly_course_snapshot(wh, None, summary=summaries))
    return [snapshots.filter(F.col("date_run") == moment(t)) for t in moments]


def course_status_trend(wh: Warehouse, moments) -> DataFrame:
    """Distinct students per course and status at each reporting moment."""
    return (statuses.status_at_moments(wh, moments).groupBy("date_run", "course_code", "status")
            .agg(F.countDistinct("student_pidm").alias("n_students")))


def course_engagement_funnel(wh: Warehouse, as_of) -> DataFrame:
    """Per course and month of term, the share of enrolments that reached each stage.

    An enrolment is a student in a term, whatever the program, with its
    furthest status.  The month of term counts across years, so terms begun
    last year don't share a month with terms still to begin.
    """
    roster = materialize(rosters.active_roster(wh, as_of, year_aware=True))
    stage = {"dormant": 0, "engaged": 1, "attempted": 2, "completed": 3}
    reached = F.create_map(*[F.lit(x) for pair in stage.items() for x in pair])[F.col("status")]
    enrolments = (statuses.daily_status_one_per_enrolment(wh, as_of, roster=roster)
                  .groupBy("course_code", "month_of_term", "student_pidm", "term_code").agg(F.max(reached).alias("stage")))

    def share(least: int) -> F.Column:
        return F.avg((F.col("stage") >= least).cast("double"))

    return enrolments.groupBy("course_code", "month_of_term").agg(
        F.count(F.lit(1)).alias("n_enrolments"), share(1).alias("engaged_share"),
        share(2).alias("attempted_share"), share(3).alias("completed_share"))


def curriculum_pace(wh: Warehouse, as_of, since="0001-01-01") -> DataFrame:
    """Per program version and course, how students' completion terms compare with the suggested one.

    A student's completion term is the first in which the course was
    completed, over all closed terms.  Guide courses that nobody completed
    stay with counts of 0.
    """
    key = ["program_code", "program_version", "course_number"]
    done = (statuses.closed_term_status(wh, since, as_of)
            .filter((F.col("status") == "completed") & F.col("term_sequence").isNotNull())
            .groupBy(*key, "student_pidm").agg(F.min("term_sequence").alias("term"))
            .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n")))
    guide = wh.program_guide.select(*key, "suggested_term").distinct()
    rows = guide.join(done, [guide[k].eqNullSafe(done[k]) for k in key], "left").select(
        *[guide[k] for k in key], "suggested_term", "n", (F.col("term") - F.col("suggested_term")).alias("delay"))

    def students(when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("bigint")

    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    return rows.groupBy(*key, "suggested_term").agg(
        students(F.lit(True)).alias("n_completed"), students(F.col("delay") < 0).alias("n_early"),
        students(F.col("delay") == 0).alias("n_on_time"), students(F.col("delay") > 0).alias("n_late"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum(known)).cast("double").alias("mean_delay"))


def audit_status_rows(wh: Warehouse, since, as_of, status: DataFrame | None = None) -> DataFrame:
    """Rows per status in the end-of-term status table (a load check)."""
    if status is None:
        status = statuses.closed_term_status(wh, since, as_of)
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def status_transitions(wh: Warehouse, earlier, later) -> DataFrame:
    """Status movements per course between two reporting moments.

    One-status-per-enrolment readings at both moments are paired on student,
    program, term, course and term start; unchanged statuses are included.
    """
    key = ["student_pidm", "program_code", "term_code", "course_code", "term_start_date"]
    roster = _rosters(wh, [earlier, later])
    a = statuses.daily_status_one_per_enrolment(wh, earlier, roster=roster[earlier]).select(
        *key, F.col("status").alias("from_status"))
    b = statuses.daily_status_one_per_enrolment(wh, later, roster=roster[later]).select(
        *key, F.col("status").alias("to_status"))
    return (a.join(b, key, "inner")
            .groupBy("course_code", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n")))


def audit_students_by_term_month(wh: Warehouse, as_of, roster: DataFrame | None = None) -> DataFrame:
    """Distinct roster students per month of term (a roster check)."""
    if roster is None:
        roster = rosters.active_roster(wh, as_of)
    return roster.groupBy("month_of_term").agg(F.countDistinct("student_pidm").alias("n"))


def audit_history_rows(wh: Warehouse, as_of, history: DataFrame | None = None) -> DataFrame:
    """Rows per run date, week and month of term in the weekly history."""
    if history is None:
        history = weekly_course_snapshot(wh, as_of)
    return history.groupBy("date_run", "week_of_month", "month_of_term").agg(
        F.count(F.lit(1)).alias("n"))
