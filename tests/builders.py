"""Small hand-built warehouses for edge-case tests.

Every student, course, ticket and catalog row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from campuslens.sources.schemas import schema_of
from campuslens.sources.warehouse import FrameSource

D = dt.date
TS = dt.datetime
AS_OF = "2017-10-15 12:00:00"


def frame(spark, table, rows):
    schema = schema_of(table)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def warehouse(spark, **tables):
    """A FrameSource with the given tables (lists of dicts); missing ones are empty."""
    names = ["student_month", "assessment_result", "engagement", "objective_attempt",
             "task_submission", "course_enrollment", "feedback_ticket", "project_issue",
             "column_catalog", "program_guide", "course_version", "metric_target"]
    return FrameSource(spark, {n: frame(spark, n, tables.get(n, [])) for n in names})


def term(student, term_code="T1", start=D(2017, 7, 1), end=D(2017, 12, 31), program="P1", **flags):
    """student_month rows of one term (one per month), active unless told otherwise."""
    rows = []
    for i in range(6):
        month_end = (dt.date(start.year + (start.month - 1 + i + 1) // 12,
                             (start.month - 1 + i + 1) % 12 + 1, 1) - dt.timedelta(days=1))
        row = dict(student_pidm=student, program_code=program, college_code="IT", level_code="UG",
                   term_code=term_code, term_code_ctlg="K1", term_sequence=1,
                   term_start_date=start, term_end_date=end, month_end_date=month_end,
                   active=1, term_otp=None)
        row.update(flags)
        rows.append(row)
    return rows


def assigned(student, course, term_code="T1", start=D(2017, 7, 1), end=D(2017, 12, 31),
             program="P1", **extra):
    row = dict(student_pidm=student, program_code=program, term_code=term_code,
               course_number=course, course_version=1, term_start_date=start, term_end_date=end,
               course_assign=1, assessment_category="Assessment")
    row.update(extra)
    return row


def curriculum(courses=("C1", "C2"), program="P1"):
    return [dict(program_code=program, program_version=1, term_code_ctlg="K1", course_number=c,
                 area_of_study="Core", course_level=1, competency_units=3, path_order=i,
                 suggested_term=1) for i, c in enumerate(courses)]


def assessments(course, *specs, college="IT"):
    """course_version rows: specs are (code suffix, type, sub-type)."""
    return [dict(course_number=course, course_version=1, launch_date=TS(2016, 1, 1, 8, 0),
                 course_title=f"Course {course}", college_code=college, dept_code="D",
                 subject_code="S", course_level=1, assessment_code=f"{course}-{code}",
                 assessment_type=kind, assessment_sub_type=sub)
            for code, kind, sub in specs]
