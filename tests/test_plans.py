"""Physical plans stay on the JVM, avoid cross products and push filters to the scan."""

import pytest

from campuslens import reports

REPORTS = ["active_roster", "daily_status", "daily_course_summary", "daily_student_detail", "monthly_course_outcomes",
           "monthly_program_kpis", "college_targets", "unified_tickets",
           "dictionary_conflicts", "student_activity_timeline", "out_of_term_activity",
           "engagement_weekly_units", "active_students"]


def plan_text(df):
    """The formatted physical plan, as printed by ``df.explain("formatted")``."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_and_no_cross_product(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, f"{name} uses {op}"


def test_roster_filters_reach_the_parquet_scan(spark, sf001):
    text = plan_text(reports.active_roster(spark, sf001))
    assert "EqualTo(course_assign,1)" in text
    assert "EqualTo(active,1)" in text
    assert "GreaterThan(term_end_date" in text or "GreaterThanOrEqual(term_end_date" in text


def test_statuses_read_only_results_of_their_terms(spark, sf001):
    scans = [part for part in plan_text(reports.daily_status(spark, sf001)).split("\n\n") if "assessment_result.parquet" in part]
    assert scans and all("In(term_code, [" in part for part in scans)


def test_several_moments_read_each_feed_once(spark, sf001):
    text = plan_text(reports.course_status_trend(spark, sf001))
    for feed in ("engagement", "objective_attempt", "task_submission", "assessment_result"):
        assert text.count(f"{feed}.parquet]") == 1, feed


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(reports.approx_course_month_students(spark, sf001))
    assert "ReadSchema: struct<month_end_date:date,c_id:string,s_id:bigint>" in text


def test_dimensions_are_broadcast_and_facts_are_not(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # the test tables are all small enough to be broadcast by size
    try:
        text = plan_text(reports.active_roster(spark, sf001))
    finally:
        spark.conf.set(threshold, usual)
    tree = text.split("\n(1) ")[0].splitlines()
    assert sum("BroadcastHashJoin" in line for line in tree) == 2  # course and program catalogue
    assert sum("SortMergeJoin" in line for line in tree) == 1  # results with students


def test_roster_rows_are_not_compared_once_assessments_are_joined(spark, sf001):
    roster = reports.active_roster(spark, sf001)
    assert roster.count() == roster.distinct().count()
    text = plan_text(roster)
    assert text.index("Join") < text.index("Aggregate")
