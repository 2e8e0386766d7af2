"""Edge cases of the course reports on hand-built warehouses."""

import datetime as dt

from pyspark.sql import functions as F

from campuslens.plans import courses, dictionary, status, students, targets, tickets
from tests.builders import AS_OF, D, TS, assessments, assigned, curriculum, term, warehouse

PRE2 = assessments("C1", ("1", "Objective", "Preassessment"), ("2", "Objective", "Preassessment"),
                   ("3", "Performance", "Task"))
FINAL = assessments("C2", ("1", "Objective", "Final"))


def statuses_of(df, student=None):
    if student is not None:
        df = df.filter(F.col("student_pidm") == student)
    return sorted(r.status for r in df.select("status").collect())


def test_one_enrolment_can_have_two_statuses(spark):
    wh = warehouse(spark, student_month=term(1), assessment_result=[assigned(1, "C1")],
                   objective_attempt=[dict(assess_attempt_id=9, student_pidm=1,
                                           assessment_code="C1-1", assess_date=D(2017, 8, 1))],
                   program_guide=curriculum(), course_version=PRE2 + FINAL)
    daily = status.daily_status(wh, AS_OF)
    assert statuses_of(daily) == ["dormant", "engaged"]
    one = status.daily_status_one_per_enrolment(wh, AS_OF)
    assert statuses_of(one) == ["engaged"]


def test_end_of_term_counts_students_once_and_rows_per_status(spark):
    closed = term(1, start=D(2017, 3, 1), end=D(2017, 8, 31), term_otp=1)
    wh = warehouse(spark, student_month=closed,
                   assessment_result=[assigned(1, "C1", start=D(2017, 3, 1), end=D(2017, 8, 31))],
                   objective_attempt=[dict(assess_attempt_id=9, student_pidm=1,
                                           assessment_code="C1-1", assess_date=D(2017, 4, 1))],
                   program_guide=curriculum(), course_version=PRE2)
    out = courses.monthly_course_outcomes(wh, "2017-07-01", AS_OF).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.m7_n, row.m7_n_engagers, row.m7_n_nonstarters) == (1, 1, 1)


def test_units_in_one_term_count_for_the_other_term_of_the_course(spark):
    rows = term(1) + term(1, term_code="T2", start=D(2018, 1, 1), end=D(2018, 6, 30))
    ar = [assigned(1, "C2"), assigned(1, "C2", term_code="T2", start=D(2018, 1, 1), end=D(2018, 6, 30))]
    wh = warehouse(spark, student_month=rows, assessment_result=ar,
                   engagement=[dict(student_pidm=1, course_number="C2", calendar_date=D(2017, 9, 1),
                                    n_complete=2)],
                   program_guide=curriculum(), course_version=FINAL)
    daily = status.daily_status(wh, AS_OF)
    for t in ("T1", "T2"):
        assert statuses_of(daily.filter(F.col("term_code") == t)) == ["dormant", "engaged"]


def test_pre_assessment_after_term_end_counts_daily_but_not_per_activity_day(spark):
    wh = warehouse(spark, student_month=term(1), assessment_result=[assigned(1, "C1")],
                   objective_attempt=[dict(assess_attempt_id=9, student_pidm=1,
                                           assessment_code="C1-1", assess_date=D(2018, 2, 1))],
                   program_guide=curriculum(), course_version=PRE2[:1])
    assert statuses_of(status.daily_status(wh, AS_OF)) == ["engaged"]
    assert statuses_of(status.daily_status_by_activity_day(wh, AS_OF)) == ["dormant"]


def test_null_pass_or_fail_never_counts_as_attempted(spark):
    ar = [assigned(1, "C2", assessment_pass=0, assessment_fail=1),
          assigned(2, "C2", assessment_pass=1, assessment_fail=1),
          assigned(3, "C2", assessment_pass=1, assessment_fail=None)]
    wh = warehouse(spark, student_month=term(1) + term(2) + term(3), assessment_result=ar,
                   program_guide=curriculum(), course_version=FINAL)
    daily = status.daily_status(wh, AS_OF)
    assert [statuses_of(daily, s) for s in (1, 2, 3)] == [["attempted"], ["dormant"], ["dormant"]]


def test_zero_day_and_productive_day_split_only_per_activity_day(spark):
    eng = [dict(student_pidm=1, course_number="C2", calendar_date=D(2017, 9, 1), n_complete=0),
           dict(student_pidm=1, course_number="C2", calendar_date=D(2017, 9, 2), n_complete=2)]
    wh = warehouse(spark, student_month=term(1), assessment_result=[assigned(1, "C2")],
                   engagement=eng, program_guide=curriculum(), course_version=FINAL)
    assert statuses_of(status.daily_status(wh, AS_OF)) == ["engaged"]
    assert statuses_of(status.daily_status_by_activity_day(wh, AS_OF)) == ["dormant", "engaged"]


def test_task_at_nine_on_the_last_day_is_outside_the_term(spark):
    perf = assessments("C1", ("3", "Performance", "Task"))
    tasks = [dict(actionlogid=5, student_pidm=1, assessment_code="C1-3",
                  task_submit_date=TS(2017, 12, 31, 9, 0), task_returned_counter=1),
             dict(actionlogid=6, student_pidm=2, assessment_code="C1-3",
                  task_submit_date=TS(2017, 12, 31, 0, 0), task_returned_counter=1)]
    wh = warehouse(spark, student_month=term(1) + term(2),
                   assessment_result=[assigned(1, "C1"), assigned(2, "C1")],
                   task_submission=tasks, program_guide=curriculum(), course_version=perf)
    daily = status.daily_status(wh, AS_OF)
    assert statuses_of(daily, 1) == ["dormant"]
    assert statuses_of(daily, 2) == ["attempted"]


def test_summary_zero_fills_the_grid_and_weekly_drops_zero_rows(spark):
    ar = [assigned(1, "C1", course_completion=1), assigned(1, "C2")]
    wh = warehouse(spark, student_month=term(1), assessment_result=ar,
                   program_guide=curriculum(), course_version=PRE2[:1] + FINAL)
    summary = courses.daily_course_summary(wh, AS_OF)
    rows = summary.select("course_code", "status", "n", "program_version").collect()
    assert len(rows) == 4
    zero = [r for r in rows if r.n == 0]
    assert len(zero) == 2 and all(r.program_version is None for r in zero)
    assert courses.weekly_course_snapshot(wh, AS_OF).count() == 2


def test_repeated_course_attributes_repeat_summary_rows_but_not_outcomes(spark):
    ar = [assigned(1, "C2")]
    wh1 = warehouse(spark, student_month=term(1), assessment_result=ar,
                    program_guide=curriculum(), course_version=FINAL)
    other_title = [dict(r, course_version=2, course_title="Renamed") for r in FINAL]
    wh2 = warehouse(spark, student_month=term(1), assessment_result=ar,
                    program_guide=curriculum(), course_version=FINAL + other_title)
    assert courses.daily_course_summary(wh2, AS_OF).count() == 2 * courses.daily_course_summary(wh1, AS_OF).count()


def test_repeated_fact_rows_change_nothing(spark):
    base = dict(student_month=term(1) + term(2), program_guide=curriculum(),
                assessment_result=[assigned(1, "C1"), assigned(2, "C2", course_completion=1)],
                engagement=[dict(student_pidm=1, course_number="C1", calendar_date=D(2017, 9, 1),
                                 n_complete=1)],
                course_version=PRE2 + FINAL)
    facts = ("student_month", "assessment_result", "engagement")
    doubled = {k: (v + v if k in facts else v) for k, v in base.items()}
    a = courses.daily_course_summary(warehouse(spark, **base), AS_OF).collect()
    b = courses.daily_course_summary(warehouse(spark, **doubled), AS_OF).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_program_measures_fan_out_across_colleges_unless_full_key(spark):
    rows = []
    for college, student in (("IT", 1), ("BU", 2)):
        rows += [dict(r, college_code=college) for r in term(student, term_otp=1,
                                                                 t2t_reten_denom=1,
                                                                 t2t_reten_numer=1,
                                                                 student_month_retention_den=1,
                                                                 drops=0)]
    wh = warehouse(spark, student_month=rows, program_guide=curriculum())
    fan = students.monthly_program_kpis(wh, "2017-07-01", AS_OF)
    full = students.monthly_program_kpis_full_key(wh, "2017-07-01", AS_OF)
    months = full.select("prev_month_end").distinct().count()
    assert full.count() == 2 * months
    assert fan.count() == 2 * months * 16
    total = full.agg(F.sum("n_actives")).collect()[0][0]
    assert total == students.monthly_headcount(wh, "2017-07-01", AS_OF).agg(F.sum("n_actives")).collect()[0][0]


def test_ticket_links_and_blank_course(spark):
    # Made-up ticket rows for the test.
    fb = [dict(id=None, name="FB-1", submitterrole__c="Program Development", coursename__c="C1"),
          dict(id="500000000000001AAA", name="FB-2", submitterrole__c="Program Development",
               coursename__c=""),
          dict(id="500000000000002AAA", name="FB-3", submitterrole__c="Program Development ",
               coursename__c="C1")]
    wh = warehouse(spark, feedback_ticket=fb)
    out = tickets.unified_tickets(wh, "p/", "q/").collect()
    assert [(r.ticket_name, r.ticket_link) for r in out] == [("FB-1", "p/")]


def test_targets_take_the_maximum_and_keep_groups_of_unlisted_metrics(spark):
    rows = [dict(end_date=D(2017, 9, 30), metric_category="IT", metric="OTP", target=0.7, time_period="Month"),
            dict(end_date=D(2017, 9, 30), metric_category="IT", metric="OTP", target=0.8, time_period="Month"),
            dict(end_date=D(2017, 9, 30), metric_category="BU", metric="Stretch", target=1.0, time_period="Month")]
    out = {r.college_code: r for r in targets.college_targets(warehouse(spark, metric_target=rows), AS_OF).collect()}
    assert out["IT"].otp_rate == 0.8
    assert all(out["BU"][c] is None for c in out["BU"].__fields__[2:])


def test_dictionary_fill_and_conflicts(spark):
    cat = [dict(owner="O", table_name=t, column_name=c, comments=m, object_type="TABLE")
           for t, c, m in [("T1", "X", "a"), ("T2", "X", "a"), ("T3", "X", None),
                           ("T1", "Y", "a"), ("T2", "Y", "b"), ("T3", "Y", None), ("T1", "Z", None)]]
    wh = warehouse(spark, column_catalog=cat)
    fill = dictionary.dictionary_fill_candidates(wh).collect()
    assert [(r.table_name, r.column_name, r.comments_stored) for r in fill] == [("T3", "X", "a")]
    conflicts = dictionary.dictionary_conflicts(wh).collect()
    assert [(r.column_name, r.comments) for r in conflicts] == [("Y", "a"), ("Y", "b"), ("Y", None)]
