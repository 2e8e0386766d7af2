"""Jobs write their tables, and reruns or restarts leave one copy per period."""

import os

import pytest
from pyspark.sql import functions as F

from campuslens.jobs import courses as course_jobs
from campuslens.jobs import outreach
from campuslens.jobs import programs as program_jobs
from campuslens.plans import courses, status, students
from campuslens.sources.warehouse import Warehouse
from tests.oracle import normalise

AS_OF = "2017-10-15 12:00:00"
PREV = "2017-09-15 12:00:00"
SINCE = "2017-07-01"


def same_rows(a, b):
    return normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


def test_daily_refresh_is_repeatable(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    first = course_jobs.daily_course_refresh(wh, AS_OF, scratch_dir).collect()
    second = course_jobs.daily_course_refresh(wh, AS_OF, scratch_dir)
    assert normalise(map(tuple, first)) == normalise(map(tuple, second.collect()))
    assert same_rows(second, courses.daily_course_summary(wh, AS_OF))


def test_detail_refresh_refuses_to_overwrite(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    written = course_jobs.daily_detail_refresh(wh, AS_OF, scratch_dir)
    assert same_rows(written, courses.daily_student_detail(wh, AS_OF))
    detail = os.path.join(scratch_dir, "daily_student_detail")
    before = sorted(os.listdir(detail))
    with pytest.raises(FileExistsError):
        course_jobs.daily_detail_refresh(wh, AS_OF, scratch_dir)
    assert sorted(os.listdir(detail)) == before


def test_weekly_archive_survives_a_partial_earlier_run(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    course_jobs.daily_course_refresh(wh, PREV, scratch_dir)
    # A run that stopped while archiving left a partial copy of its partition.
    partial = courses.weekly_course_snapshot(wh, PREV).limit(5)
    run_key = "20170915T120000"
    partial.write.mode("overwrite").parquet(
        os.path.join(scratch_dir, course_jobs.WEEKLY_HISTORY, f"run_key={run_key}"))
    result = course_jobs.weekly_course_refresh(wh, AS_OF, PREV, scratch_dir)
    expected = courses.weekly_course_snapshot(wh, PREV)
    assert same_rows(result["archived"], expected)
    again = course_jobs.weekly_course_refresh(wh, AS_OF, PREV, scratch_dir)
    assert again["archived"].count() == expected.count()
    roster = spark.read.parquet(os.path.join(scratch_dir, "active_roster"))
    from campuslens.plans.roster import active_roster
    assert same_rows(roster, active_roster(wh, AS_OF))


def test_both_runs_of_a_week_archive_one_daily_summary(spark, sf001, monkeypatch):
    from campuslens import reports

    moments, daily_status = [], status.daily_status
    monkeypatch.setattr(status, "daily_status", lambda wh, as_of, *a, **k: moments.append(as_of) or daily_status(wh, as_of, *a, **k))
    archived = reports.weekly_archive_rerun(spark, sf001, AS_OF, PREV)
    assert moments == [PREV]
    assert same_rows(archived, courses.weekly_course_snapshot(Warehouse(spark, sf001), PREV))


def test_monthly_rerun_replaces_its_month_ends_only(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    program_jobs.monthly_student_refresh(wh, "2017-04-01", "2017-06-15", scratch_dir)
    older = program_jobs.program_history_in_window(wh, "2017-04-01", "2017-06-15", scratch_dir).count()
    program_jobs.monthly_student_refresh(wh, SINCE, AS_OF, scratch_dir)
    program_jobs.monthly_student_refresh(wh, SINCE, AS_OF, scratch_dir, replace_periods=True)
    window = program_jobs.program_history_in_window(wh, SINCE, AS_OF, scratch_dir)
    assert same_rows(window, students.monthly_program_kpis(wh, SINCE, AS_OF))
    assert program_jobs.program_history_in_window(wh, "2017-04-01", "2017-06-15", scratch_dir).count() == older


def test_plain_append_duplicates_a_rerun_period(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    program_jobs.monthly_student_refresh(wh, SINCE, AS_OF, scratch_dir)
    program_jobs.monthly_student_refresh(wh, SINCE, AS_OF, scratch_dir)
    window = program_jobs.program_history_in_window(wh, SINCE, AS_OF, scratch_dir)
    assert window.count() == 2 * students.monthly_program_kpis(wh, SINCE, AS_OF).count()


def test_documented_table_keeps_rows_and_carries_comments(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    comments = program_jobs.documented_table_write(wh, "student_month", scratch_dir)
    written = spark.read.parquet(os.path.join(scratch_dir, "student_month"))
    assert same_rows(written, wh.raw("student_month"))
    assert written.filter("marital_status = ''").count() > 0  # blank text stays blank
    want = {r.column_name: r.comment for r in comments.collect()}
    got = {f.name: f.metadata.get("comment") for f in written.schema.fields}
    assert got == want
    assert any(v is not None for v in got.values())


def test_comment_job_writes_candidates_and_ordered_conflicts(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    candidates = program_jobs.dictionary_comment_fill(wh, scratch_dir)
    assert candidates.count() > 0
    conflicts = spark.read.parquet(os.path.join(scratch_dir, "comment_conflicts")).collect()
    keys = [(r.column_name, r.comments is None, r.comments or "") for r in conflicts]
    assert keys == sorted(keys)


def test_monthly_course_refresh_appends_outcomes(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    out = course_jobs.monthly_course_refresh(wh, SINCE, AS_OF, scratch_dir)
    history = spark.read.parquet(os.path.join(scratch_dir, course_jobs.COURSE_HISTORY))
    assert history.count() == out["outcomes"].count() > 0
    assert out["status_rows"].agg(F.sum("n")).collect()[0][0] == \
        spark.read.parquet(os.path.join(scratch_dir, "closed_term_status")).count()


def test_quarantine_sets_aside_rows_missing_a_match_value(spark, scratch_dir):
    from campuslens.jobs import feeds
    from tests.builders import D, warehouse

    # Made-up activity rows: two complete, one without a date, one with a blank course.
    eng = [dict(student_pidm=1, course_number="C1", calendar_date=D(2017, 9, 1), n_complete=1),
           dict(student_pidm=1, course_number="C1", calendar_date=D(2017, 9, 2), n_complete=0),
           dict(student_pidm=2, course_number="C1", calendar_date=None, n_complete=3),
           dict(student_pidm=3, course_number="", calendar_date=D(2017, 9, 3), n_complete=2)]
    wh = warehouse(spark, engagement=eng)
    counts, accepted = feeds.quarantine_feeds(wh, scratch_dir)
    by_table = {r.table_name: (r.n_rows, r.n_quarantined) for r in counts.collect()}
    assert by_table["engagement"] == (4, 2)
    side = spark.read.parquet(os.path.join(scratch_dir, "quarantine", "engagement"))
    assert sorted(r.student_pidm for r in side.collect()) == [2, 3]
    assert set(side.columns) >= {"table_name", "student_pidm", "course_number"}
    assert accepted["engagement"].count() == 2


def test_quarantine_counts_match_reference_sql(spark, sf001, scratch_dir):
    from campuslens import reports
    from tests.oracle import compare

    ok, message = compare(reports.source_quarantine(spark, sf001, out=scratch_dir), sf001,
                          "source_quarantine")
    assert ok, message


def test_empty_snapshot_replaces_a_partial_archive_and_the_roster_is_rebuilt(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    late = "2030-01-01 00:00:00"  # no term is open then
    stale = courses.weekly_course_snapshot(wh, PREV).limit(5)
    stale.write.parquet(os.path.join(scratch_dir, course_jobs.WEEKLY_HISTORY, "run_key=20300101T000000"))
    result = course_jobs.weekly_course_refresh(wh, AS_OF, late, scratch_dir)
    assert result["archived"].count() == 0
    assert result["roster"].count() > 0


def test_backfill_archives_each_listed_moment_repeats_included(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    rows = course_jobs.status_history_backfill(wh, [PREV, AS_OF, PREV], scratch_dir)
    once = {t: courses.weekly_course_snapshot(wh, t) for t in (PREV, AS_OF)}
    assert same_rows(rows, once[PREV].unionByName(once[AS_OF]).unionByName(once[PREV]))
    assert course_jobs.weekly_history(spark, scratch_dir).count() == rows.count()


def test_targets_and_tickets_jobs_write_their_reports(spark, sf001, scratch_dir):
    from campuslens.plans import targets, tickets

    wh = Warehouse(spark, sf001)
    assert same_rows(program_jobs.monthly_targets_refresh(wh, AS_OF, scratch_dir), targets.college_targets(wh, AS_OF))
    assert same_rows(spark.read.parquet(os.path.join(scratch_dir, "program_targets")), targets.program_targets(wh))
    assert same_rows(program_jobs.monthly_tickets_refresh(wh, scratch_dir), tickets.unified_tickets(wh))


def test_first_weekly_run_archives_nothing_and_builds_the_roster(spark, sf001, scratch_dir):
    from campuslens import reports

    archived = reports.weekly_course_refresh(spark, sf001, prev_as_of=None, out=scratch_dir)
    assert archived.count() == 0
    assert archived.columns == courses.SNAPSHOT_COLUMNS
    assert dict(archived.dtypes) == dict(courses.weekly_course_snapshot(Warehouse(spark, sf001), AS_OF).dtypes)
    assert spark.read.parquet(os.path.join(scratch_dir, "active_roster")).count() > 0


def test_student_summaries_answer_any_period(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    program_jobs.student_summary_refresh(wh, scratch_dir)
    program_jobs.student_summary_refresh(wh, scratch_dir)  # loading again replaces
    active = wh.student_month.filter("active = 1")
    for first, last in ((None, None), ("2016-01-31", "2016-12-31"), ("2017-03-31", "2017-03-31"), ("2030-01-31", None)):
        rows = active.filter((F.col("month_end_date") >= F.lit(first or "1900-01-01").cast("date"))
                             & (F.col("month_end_date") <= F.lit(last or "2100-01-01").cast("date")))
        exact = {("college", r.college_code): r.n for r in rows.groupBy("college_code").agg(F.countDistinct("student_pidm").alias("n")).collect()}
        if exact:
            exact["all", None] = rows.select("student_pidm").distinct().count()
        found = {(r.scope, r.college_code): r.n_active for r in
                 program_jobs.active_students_any_period(spark, scratch_dir, first, last).collect()}
        assert found == pytest.approx(exact, rel=0.02)


def test_completion_risk_beats_the_baseline_on_unseen_students(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    tables = outreach.completion_risk_refresh(wh, AS_OF, scratch_dir)
    error = tables["evaluation"].first()
    assert error.squared_error < 0.85 * error.baseline_error
    scores = tables["scores"]
    means = {r.completed: r.p for r in scores.groupBy("completed").agg(F.avg("completion_probability").alias("p")).collect()}
    assert means[1] > means[0] + 0.1
    expected = status.daily_status(wh, AS_OF).filter(F.col("term_start_date") <= F.lit("2017-10-15").cast("date")).select(
        "student_pidm", "program_code", "term_code", "course_code").distinct()
    assert scores.count() == expected.count() == scores.join(expected, expected.columns, "left_semi").count()
    assert scores.filter("completion_probability is null or completion_probability not between 0 and 1").count() == 0
