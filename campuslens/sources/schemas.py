"""Declared schemas of the warehouse source tables.

Tables are read with these schemas instead of inferring them, so a file
written with a slightly different physical type fails loudly at read time
rather than changing a report.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_SCHEMAS: dict[str, str] = {
    "student_month": (
        "student_pidm bigint, program_code string, college_code string, level_code string, "
        "term_code string, term_code_ctlg string, term_sequence int, term_start_date date, "
        "term_end_date date, month_end_date date, active int, new_start int, grad int, "
        "drops int, return_from_drop int, student_month_retention_den int, term_otp int, "
        "prog_cus_required int, prog_cus_remaining int, campus_description string, "
        "student_resi_state string, marital_status string, gender string, age int, "
        "t2t_reten_denom int, t2t_reten_numer int"
    ),
    "assessment_result": (
        "student_pidm bigint, program_code string, term_code string, course_number string, "
        "course_version int, term_start_date date, term_end_date date, course_assign int, "
        "assessment_category string, assessment_pass int, assessment_fail int, "
        "course_completion int"
    ),
    "engagement": (
        "student_pidm bigint, course_number string, calendar_date date, n_complete int"
    ),
    "objective_attempt": (
        "assess_attempt_id bigint, student_pidm bigint, assessment_code string, "
        "assess_date date"
    ),
    "task_submission": (
        "actionlogid bigint, student_pidm bigint, assessment_code string, "
        "task_submit_date timestamp_ntz, task_returned_counter int"
    ),
    "course_enrollment": (
        "month_end_date date, c_id string, c_version int, c_credits int, c_path_order int, "
        "c_divs string, c_dept string, c_subj string, c_college string, c_level string, "
        "c_coll_lev string, s_id bigint, s_program string, s_college string, s_level string, "
        "s_coll_lev string, term_code int, days_into_term int, s_term_seq int"
    ),
    "feedback_ticket": (
        "id string, name string, dateclosed__c timestamp_ntz, status__c string, "
        "queue__c string, type__c string, subtype__c string, college__c string, "
        "coursename__c string, submitterrole__c string"
    ),
    "project_issue": (
        "key string, full_release timestamp_ntz, status string, assignee string, "
        "dev_project_type string, college string, course_code string"
    ),
    "column_catalog": (
        "owner string, table_name string, column_name string, comments string, "
        "object_type string"
    ),
    "program_guide": (
        "program_code string, program_version int, term_code_ctlg string, "
        "course_number string, area_of_study string, course_level int, "
        "competency_units int, path_order int, suggested_term int"
    ),
    "course_version": (
        "course_number string, course_version int, launch_date timestamp_ntz, "
        "course_title string, college_code string, dept_code string, subject_code string, "
        "course_level int, assessment_code string, assessment_type string, "
        "assessment_sub_type string"
    ),
    "metric_target": (
        "end_date date, metric_category string, metric string, target double, "
        "time_period string"
    ),
}

# Curriculum and target tables do not grow with enrolments; joins may
# broadcast them after their size has been checked (see operators.joins).
DIMENSION_TABLES = ("program_guide", "course_version", "metric_target")


def schema_of(name: str) -> StructType:
    """The declared schema of source table ``name`` as a StructType."""
    return StructType.fromDDL(SOURCE_SCHEMAS[name])
