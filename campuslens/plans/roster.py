"""Rosters: the assessments assigned to each enrolment of a reporting run.

A roster row is one student, program, term, course and assessment.  The
active roster covers terms that have not ended at the reporting moment
(future terms included); the closed-term roster covers terms that ended in a
reporting window.  Both feed the status plans in :mod:`campuslens.plans.status`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import as_moment, moment, month_of_term
from campuslens.sources.warehouse import Warehouse

ACTIVE_ROSTER_COLUMNS = [
    "student_pidm", "program_code", "program_version", "term_code", "term_sequence",
    "course_number", "course_version", "cv_launch", "assessment_code", "assessment_type",
    "assessment_sub_type", "college_code", "level_code", "term_start_date", "term_end_date",
    "month_of_term",
]

CLOSED_ROSTER_COLUMNS = [
    "student_pidm", "program_code", "program_version", "term_code", "term_sequence",
    "course_number", "course_version", "assessment_code", "assessment_type",
    "assessment_sub_type", "college_code", "level_code", "term_start_date", "term_end_date",
]


def program_catalog(wh: Warehouse) -> DataFrame:
    """Distinct (program_code, term_code_ctlg, program_version) of the curriculum."""
    return wh.program_guide.select("program_code", "term_code_ctlg", "program_version").distinct()


def course_assessments(wh: Warehouse) -> DataFrame:
    """Each course version's assessments with the version's launch day."""
    return wh.course_version.select(
        "course_number", "course_version",
        F.to_date("launch_date").alias("cv_launch"),
        "assessment_code", "assessment_type", "assessment_sub_type",
    ).distinct()


def course_attributes(wh: Warehouse) -> DataFrame:
    """Distinct course-level attributes per course.

    Titles and colleges can differ between versions of one course, so a
    course may have several attribute rows; reports list each of them.
    """
    return wh.course_version.select(
        "course_number", "course_title", "college_code", "dept_code", "subject_code",
        "course_level",
    ).distinct()


def _student_terms(wh: Warehouse, keep) -> DataFrame:
    # One row per student, program version and term (student_month has one per
    # month): de-duplicating before the join stops a six-fold fan-out.
    catalog = wh.dimension(program_catalog(wh), "program_guide")
    return (wh.student_month.filter(keep)
            .join(catalog, ["program_code", "term_code_ctlg"], "inner")
            .select("student_pidm", "program_code", "program_version", "term_code",
                    "term_sequence", "college_code", "level_code")
            .distinct())


def _assigned(wh: Warehouse, term_end_keep) -> DataFrame:
    return (wh.assessment_result
            .filter((F.col("course_assign") == 1) & term_end_keep)
            .select("student_pidm", "program_code", "term_code", "course_number",
                    "course_version", "term_start_date", "term_end_date")
            .distinct())


def _roster(wh: Warehouse, assigned: DataFrame, students: DataFrame, with_launch: bool) -> DataFrame:
    assessments = course_assessments(wh)
    if not with_launch:
        assessments = assessments.drop("cv_launch").distinct()
    # Curriculum tables are fixed-size dimensions: broadcast them once their
    # size has been checked, so the large sides are shuffled only for the
    # student join.  All three inputs are distinct and a roster keeps all of
    # their columns, so its many rows are distinct without comparing them.
    assessments = wh.dimension(assessments, "course_version")
    return (assigned
            .join(students, ["student_pidm", "program_code", "term_code"], "inner")
            .join(assessments, ["course_number", "course_version"], "inner"))


def active_roster_base(wh: Warehouse, earliest) -> DataFrame:
    """The active roster of the earliest of several moments, without month of term.

    The roster at any later moment t is this table restricted to terms ending
    after t (see :func:`active_roster_at`), so reports over several moments
    join the fact tables once.
    """
    assigned = _assigned(wh, as_moment("term_end_date") > moment(earliest))
    students = _student_terms(wh, F.col("active") == 1)
    roster = _roster(wh, assigned, students, with_launch=True)
    return roster.select([c for c in ACTIVE_ROSTER_COLUMNS if c != "month_of_term"])


def active_roster_at(base: DataFrame, as_of, year_aware: bool = False) -> DataFrame:
    """The active roster at ``as_of`` from a base built for an earlier or equal moment."""
    return (base.filter(as_moment("term_end_date") > moment(as_of))
            .withColumn("month_of_term", month_of_term(as_of, "term_start_date", year_aware=year_aware))
            .select(ACTIVE_ROSTER_COLUMNS))


def active_roster(wh: Warehouse, as_of, year_aware: bool = False) -> DataFrame:
    """Assessments assigned to active students in terms not ended at ``as_of``.

    Keeps assessment results with ``course_assign = 1`` whose term ends after
    ``as_of`` (a date counts as its midnight; a term ending today is over), for
    students with ``active = 1`` in that term.  Future terms qualify.  The
    program version comes from the curriculum catalog matched on the student's
    catalog term.  ``month_of_term`` ignores years unless ``year_aware``.
    """
    # Month of term depends only on the term start, so it adds no duplicates.
    return active_roster_at(active_roster_base(wh, as_of), as_of, year_aware)


def closed_term_roster(wh: Warehouse, since, as_of) -> DataFrame:
    """Assessments of students whose terms ended between ``since`` and ``as_of``.

    As :func:`active_roster`, but the student's term must carry an on-time
    progress value instead of the active flag, and there is no launch day or
    month of term.
    """
    ends = as_moment("term_end_date")
    assigned = _assigned(wh, ends.between(moment(since), moment(as_of)))
    students = _student_terms(wh, F.col("term_otp").isNotNull())
    roster = _roster(wh, assigned, students, with_launch=False)
    return roster.select(CLOSED_ROSTER_COLUMNS)

