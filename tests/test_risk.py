"""Progress at equal term age, on students made up for the tests."""

from pyspark.sql import functions as F

from campuslens.plans import risk
from tests.builders import AS_OF, D, TS, assessments, assigned, curriculum, term, warehouse


def test_progress_counts_only_what_was_done_by_that_day(spark):
    units = [dict(student_pidm=1, course_number="C1", calendar_date=day, n_complete=n)
             for day, n in ((D(2017, 7, 3), 2), (D(2017, 7, 3), 2), (D(2017, 7, 11), 1), (D(2017, 7, 12), 5), (D(2017, 6, 30), 9))]
    attempts = [dict(assess_attempt_id=k, student_pidm=1, assessment_code=f"C1-{c}", assess_date=D(2017, 7, 5)) for k, c in enumerate("PPF")]
    tasks = [dict(actionlogid=1, student_pidm=1, assessment_code="C1-T", task_submit_date=TS(2017, 7, 6, 9), task_returned_counter=1)] * 2
    wh = warehouse(spark, engagement=units, objective_attempt=attempts, task_submission=tasks, course_version=assessments(
        "C1", ("P", "Objective", "Preassessment"), ("F", "Objective", "Final"), ("T", "Performance", "Task")))
    enrolments = spark.createDataFrame([(s, "C1", D(2017, 7, 1), age) for s in (1, 2) for age in (1, 10, 11)],
                                       "student_pidm bigint, course_code string, term_start_date date, age int")
    found = risk.progress_at_age(enrolments, risk.daily_progress(wh, AS_OF))
    columns = ["student_pidm", "age", "idle_days", *risk.COUNTS]
    assert {tuple(r) for r in found.select(columns).collect()} == {
        (1, 1, 2, 0, 0, 0, 0, 0), (1, 10, 0, 3, 2, 2, 1, 1), (1, 11, 0, 8, 3, 2, 1, 1),
        (2, 1, 2, 0, 0, 0, 0, 0), (2, 10, 11, 0, 0, 0, 0, 0), (2, 11, 12, 0, 0, 0, 0, 0)}


def test_without_closed_terms_every_probability_is_a_half(spark):
    wh = warehouse(spark, student_month=term(1), assessment_result=[assigned(1, "C1")], program_guide=curriculum(),
                   course_version=assessments("C1", ("F", "Objective", "Final")))
    report = risk.course_completion_risk(wh, AS_OF)
    assert [tuple(r) for r in report.scores.collect()] == [(1, "P1", "T1", "C1", 0, 0.5)]
    nobody = risk.course_completion_risk(warehouse(spark), AS_OF)
    assert nobody.scores.count() == 0


def test_all_ages_at_once_give_the_progress_of_each_age(spark):
    progress = spark.createDataFrame([(1, "C1", D(2017, 7, day), day, 1, 0, None, 1) for day in (3, 11, 20)],
                                     "student_pidm bigint, course_code string, day date, units int, active_days int, "
                                     "preassessments int, assessments int, returned_tasks int")
    enrolments = spark.createDataFrame([(s, "C1", D(2017, 7, 1)) for s in (1, 2)],
                                       "student_pidm bigint, course_code string, term_start_date date")
    found = risk.progress_at_age(enrolments, progress, [1, 10, 15])
    each = [risk.progress_at_age(enrolments.withColumn("age", F.lit(age)), progress) for age in (1, 10, 15)]
    rows = sorted(tuple(r) for one in each for r in one.select(found.columns).collect())
    assert sorted(tuple(r) for r in found.collect()) == rows
    assert (1, "C1", D(2017, 7, 1), 10, 0, 14, 2, 0, 0, 2) in rows and len(rows) == 6
