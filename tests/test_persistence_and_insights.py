"""Streaks, survival, rankings, fixes and course paths, on students and courses made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from campuslens.operators.topk import top_k
from campuslens.plans import course_insights, persistence
from tests.builders import AS_OF, D, TS, assessments, assigned, curriculum, term, warehouse


def test_top_k_settles_ties_and_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("team"), (F.col("id") % 7).alias("n"), "id").withColumn(
        "team", F.nullif("team", F.lit(2)))
    top = top_k(df, ["team"], [F.desc("n"), F.asc("id")], 4)
    expected = [(t if t < 2 else None, r, i) for t in range(3)
                for r, i in enumerate(sorted((i for i in range(1000) if i % 3 == t), key=lambda i: (-(i % 7), i))[:4], 1)]
    assert sorted(((r.team, r["rank"], r.id) for r in top.collect()), key=str) == sorted(expected, key=str)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_survival_equals_a_hand_calculation(spark):
    def student(pidm, *months, **last):
        rows = [dict(student_pidm=pidm, program_code="P1", term_code="T1", month_end_date=D(2017, m, 28), new_start=int(m == months[0]))
                for m in months]
        rows[-1].update(last)
        return rows

    rows = [*student(1, 1, 2, 3, 4), *student(2, 1, 2, drops=1), *student(3, 1, 2, drops=1, grad=1), *student(4, 1, 3, grad=1),
            *student(5, 1, drops=None), *student(1, 1)]  # the last is a repeated row
    rows += [dict(student_pidm=2, program_code="P1", term_code="T1", month_end_date=D(2017, 6, 28), active=1)]  # a later return
    rows += [dict(student_pidm=9, program_code="P1", term_code="T1", month_end_date=D(2017, 1, 28), new_start=0)]
    found = persistence.drop_survival_by_cohort(warehouse(spark, student_month=rows)).orderBy("month_number").collect()
    assert [tuple(r)[:4] for r in found] == [("T1", 1, 5, 0), ("T1", 2, 4, 2), ("T1", 3, 2, 0), ("T1", 4, 1, 0)]
    assert [r.survival for r in found] == pytest.approx([1, 0.5, 0.5, 0.5])


def test_streaks_and_pauses(spark):
    days = [D(2017, 7, 3), D(2017, 7, 9), D(2017, 7, 10), D(2017, 7, 24), D(2017, 8, 1), D(2017, 6, 30)]  # July 3 is a Monday
    rows = [dict(student_pidm=1, course_number="C1", calendar_date=d, n_complete=1) for d in days + days]
    rows += [dict(student_pidm=1, course_number="C1", calendar_date=D(2017, 8, 5), n_complete=0)]
    wh = warehouse(spark, engagement=rows, assessment_result=[
        assigned(1, "C1"), assigned(1, "C1"), assigned(2, "C1"), assigned(3, "C1", start=D(2018, 1, 1), end=D(2018, 6, 30)),
        assigned(4, "C1", end=None)])
    found = {r.student_pidm: tuple(r)[6:] for r in persistence.study_streaks(wh, "2017-08-10 08:00:00").collect()}
    assert found == {1: (5, 2, 13, 9), 2: (0, 0, 41, 41)}


def test_fixes_split_the_outcomes_of_a_course(spark):
    starts = {1: D(2016, 1, 1), 2: D(2016, 7, 1), 3: D(2017, 1, 1), 4: D(2017, 1, 1)}
    ends = {D(2016, 1, 1): D(2016, 6, 30), D(2016, 7, 1): D(2016, 12, 31), D(2017, 1, 1): D(2017, 6, 30)}
    terms = [row for s, d in starts.items() for row in term(s, f"T{d}", d, ends[d], term_otp=1)]
    results = [assigned(s, "C1", f"T{d}", d, ends[d], course_completion=int(s in (2, 3))) for s, d in starts.items()]
    ticket = dict(name="made up", submitterrole__c="Program Development", coursename__c="C1")
    closed = [dict(ticket, id=f"{k:018}", dateclosed__c=day) for k, day in enumerate([TS(2016, 7, 1, 9), TS(2016, 9, 1), TS(2016, 10, 1), None])]
    wh = warehouse(spark, student_month=terms, assessment_result=results, feedback_ticket=closed + closed,
                   program_guide=curriculum(), course_version=assessments("C1", ("A", "Objective", "Final")))
    found = course_insights.course_outcomes_by_fix(wh, AS_OF).orderBy(F.asc_nulls_first("last_fix_date")).collect()
    assert [tuple(r) for r in found] == [
        ("C1", None, 1, 0, 0.0, None), ("C1", D(2016, 7, 1), 1, 1, 1.0, 1.0), ("C1", D(2016, 10, 1), 2, 1, 0.5, -0.5)]


def test_paths_equal_brute_force(spark):
    draw = random.Random(1)
    rows = [(s, draw.choice(["P1", "P2"]), f"C{draw.choice([1, 1, 2, 3, 4, 5])}", dt.date(2016, draw.choice([1, 3, 5, 7, 9]), 1), draw.choice([0, 1, 1]))
            for s in range(60) for _ in range(16)]
    enrolments = {r[:4]: r for r in rows}.values()
    found = course_insights.frequent_paths(spark.createDataFrame(
        list(enrolments), "student_pidm int, program_code string, course_number string, term_start_date date, completed int"), 10, 5)
    taken = defaultdict(lambda: defaultdict(list))
    for s, p, c, day, done in enrolments:
        taken[s, p][c].append((day, done))

    def follows(courses, path):
        reached = dt.date.min
        for c in path:
            reached = min((day for day, _ in courses.get(c, []) if day > reached), default=None)
            if reached is None:
                return False
        return True

    expected = {}
    for p in ("P1", "P2"):
        students = [courses for (s, q), courses in taken.items() if q == p]
        for n in range(2, 6):
            for path in permutations([f"C{k}" for k in range(1, 6)], n):
                on_it = [c for c in students if follows(c, path)]
                if len(on_it) >= max(5, 0.1 * len(students)):
                    expected[p, path] = (len(on_it), sum(all(any(done for _, done in c[x]) for x in path) for c in on_it))
    assert any(len(path) > 2 for _, path in expected)
    assert {(r.program_code, tuple(r.path)): (r.n_students, r.n_completed) for r in found.collect()} == expected
