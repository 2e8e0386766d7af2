"""Approximate distinct counts stay within their stated relative error."""

from pyspark.sql import functions as F

from campuslens import reports


def check(exact, approx, keys, value, tolerance):
    joined = exact.alias("e").join(approx.alias("a"), [exact[k].eqNullSafe(approx[k]) for k in keys], "full")
    rows = joined.select(F.col(f"e.{value}").alias("e"), F.col(f"a.{value}").alias("a")).collect()
    assert rows and all(r.e is not None and r.a is not None for r in rows), "row sets differ"
    worst = max(abs(r.a - r.e) / r.e if r.e else abs(r.a) for r in rows)
    assert worst <= tolerance, worst


def test_course_month_students_within_two_percent(spark, sf001):
    check(reports.course_month_enrollment(spark, sf001), reports.approx_course_month_students(spark, sf001),
          ["c_id", "month_end_date"], "students_enrolled", 0.02)


def test_active_students_by_college_within_two_percent(spark, sf001):
    exact = (spark.read.parquet(f"{sf001}/student_month.parquet").filter("active = 1")
             .groupBy("month_end_date", "college_code")
             .agg(F.countDistinct("student_pidm").alias("n_active")))
    check(exact, reports.approx_active_students_by_college(spark, sf001),
          ["month_end_date", "college_code"], "n_active", 0.02)


def test_summary_estimates_within_five_percent_and_zero_rows_exact(spark, sf001):
    exact = reports.daily_course_summary(spark, sf001).groupBy().agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).collect()[0]
    approx = reports.daily_course_summary_approx(spark, sf001)
    got = approx.groupBy().agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).collect()[0]
    assert got.rows == exact.rows
    assert abs(got.n - exact.n) <= 0.05 * exact.n
    keys = ["status", "program_code", "course_code", "month_of_term", "program_version",
            "course_version", "cv_launch", "course_title", "pdev_team", "dept_code",
            "subject_code", "area_of_study"]
    e = reports.daily_course_summary(spark, sf001).groupBy(*keys).agg(F.sum("n").alias("n"))
    a = approx.groupBy(*keys).agg(F.sum("n").alias("n"))
    check(e, a, keys, "n", 0.05)
