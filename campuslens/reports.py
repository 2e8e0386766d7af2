"""Run any report over a folder of warehouse tables.

Each function takes a SparkSession and the folder holding the source tables
(``<folder>/<table>.parquet``), reads them with their declared schemas and
returns the report as a DataFrame; reports on statuses write shared
intermediates while they are built.  Reporting parameters are keyword
arguments; their defaults describe one reporting run in the autumn 2017
term calendar (reporting moment 2017-10-15 12:00, window from 2017-07-01).
Production runs pass their own ``as_of`` — reports never read the clock.

    from campuslens import reports
    reports.daily_course_summary(spark, "/warehouse/campus", as_of="2017-10-27 07:00:00").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens.plans import activity, course_insights, courses, dictionary, features, milestones, persistence, roster, signals
from campuslens.plans import status, students, targets, tickets
from campuslens.sources.warehouse import Warehouse

DEFAULT_AS_OF = "2017-10-15 12:00:00"
DEFAULT_SINCE = "2017-07-01"
DEFAULT_MOMENTS = ("2017-08-15 12:00:00", "2017-09-15 12:00:00", "2017-10-15 12:00:00")
DEFAULT_EARLIER = "2017-09-15 12:00:00"


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


# Rosters and signals ------------------------------------------------------

def active_roster(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Assessments assigned to active students in terms not ended at ``as_of``."""
    return roster.active_roster(_wh(spark, source_dir), as_of)


def active_roster_year_aware(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active roster whose month of term counts across year boundaries."""
    return roster.active_roster(_wh(spark, source_dir), as_of, year_aware=True)


def closed_term_roster(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Assessments of students whose terms ended between ``since`` and ``as_of``."""
    return roster.closed_term_roster(_wh(spark, source_dir), since, as_of)


def assessment_signal(spark, source_dir, category="Assessment") -> DataFrame:
    """Objective-assessment attempt and completion per student, term and course."""
    return signals.assessment_signal(_wh(spark, source_dir), category)


def unit_signal(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Learning-unit flags of active-roster students per course."""
    wh = _wh(spark, source_dir)
    return signals.unit_signal(roster.active_roster(wh, as_of), wh)


def preassessment_signal(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pre-assessment flags of active-roster students per course."""
    wh = _wh(spark, source_dir)
    return signals.preassessment_signal(roster.active_roster(wh, as_of), wh)


def task_signal(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active-roster students and courses with a returned task inside the term."""
    wh = _wh(spark, source_dir)
    return signals.task_signal(roster.active_roster(wh, as_of), wh)


# Statuses ---------------------------------------------------------------

def daily_status(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status of each active enrolment at ``as_of``."""
    return status.daily_status(_wh(spark, source_dir), as_of)


def daily_status_one_per_enrolment(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily status with exactly one status per enrolment."""
    return status.daily_status_one_per_enrolment(_wh(spark, source_dir), as_of)


def daily_status_by_activity_day(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily status judging learning units day by day."""
    return status.daily_status_by_activity_day(_wh(spark, source_dir), as_of)


def closed_term_status(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Final status of enrolments in terms that ended in the window."""
    return status.closed_term_status(_wh(spark, source_dir), since, as_of)


# Course reports ---------------------------------------------------------

def daily_course_summary(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Zero-filled distinct-student counts by status, program, course and month of term."""
    return courses.daily_course_summary(_wh(spark, source_dir), as_of)


def daily_course_summary_approx(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily course summary with approximate distinct counts."""
    return courses.daily_course_summary_approx(_wh(spark, source_dir), as_of)


def daily_student_detail(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Student-level daily rows with cohort sizes and course attributes."""
    return courses.daily_student_detail(_wh(spark, source_dir), as_of)


def weekly_course_snapshot(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily course summary with curriculum position, as archived weekly."""
    return courses.weekly_course_snapshot(_wh(spark, source_dir), as_of)


def monthly_course_outcomes(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """End-of-term course outcomes per term, program version and course version."""
    return courses.monthly_course_outcomes(_wh(spark, source_dir), since, as_of)


def course_outcome_rates(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completion share per term and course of closed terms."""
    return courses.course_outcome_rates(_wh(spark, source_dir), since, as_of)


def dormant_student_outreach(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolments under way with no activity signal at all."""
    return courses.dormant_student_outreach(_wh(spark, source_dir), as_of)


def status_history_backfill(spark, source_dir, moments=DEFAULT_MOMENTS, out=None) -> DataFrame:
    """Backfill job: the weekly snapshot of each past moment appended to history; returns those rows."""
    from campuslens.jobs import courses as course_jobs

    return course_jobs.status_history_backfill(_wh(spark, source_dir), moments, _out(spark, out, "backfill"))


def course_status_trend(spark, source_dir, moments=DEFAULT_MOMENTS) -> DataFrame:
    """Distinct students per course and status at each reporting moment."""
    return courses.course_status_trend(_wh(spark, source_dir), moments)


def audit_status_rows(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per status in the end-of-term status table."""
    return courses.audit_status_rows(_wh(spark, source_dir), since, as_of)


def status_transitions(spark, source_dir, earlier=DEFAULT_EARLIER, later=DEFAULT_AS_OF) -> DataFrame:
    """Enrolment status movements per course between two reporting moments."""
    return courses.status_transitions(_wh(spark, source_dir), earlier, later)


def audit_students_by_term_month(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct active-roster students per month of term."""
    return courses.audit_students_by_term_month(_wh(spark, source_dir), as_of)


def audit_history_rows(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly history rows per run date, week and month of term."""
    return courses.audit_history_rows(_wh(spark, source_dir), as_of)


def course_engagement_funnel(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of enrolments per course and month of term that reached each stage."""
    return courses.course_engagement_funnel(_wh(spark, source_dir), as_of)


def curriculum_pace(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completion terms against the suggested term per program version and course."""
    return courses.curriculum_pace(_wh(spark, source_dir), as_of)


def enrollment_milestones(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First unit, pre-assessment, assessment and returned task of each closed enrolment."""
    return milestones.enrollment_milestones(_wh(spark, source_dir), since, as_of)


# Program measures -------------------------------------------------------

def active_students(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active students in running terms with demographics and term month."""
    return students.active_students(_wh(spark, source_dir), as_of)


def monthly_drops(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drops, returns from drop and their denominator per month and program."""
    return students.monthly_drops(_wh(spark, source_dir), since, as_of)


def monthly_retention(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Term-to-term retention numerator and denominator per month and program."""
    return students.monthly_retention(_wh(spark, source_dir), since, as_of)


def monthly_headcount(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actives, new starts and graduates per month and program."""
    return students.monthly_headcount(_wh(spark, source_dir), since, as_of)


def monthly_on_time_progress(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """On-time progress numerator and denominator per month and program."""
    return students.monthly_on_time_progress(_wh(spark, source_dir), since, as_of)


def monthly_program_kpis(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ten zero-filled monthly program measures."""
    return students.monthly_program_kpis(_wh(spark, source_dir), since, as_of)


def monthly_program_kpis_full_key(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly program measures, exactly one row per five-key combination."""
    return students.monthly_program_kpis_full_key(_wh(spark, source_dir), since, as_of)


def program_kpi_rates(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly retention, on-time progress and drop rates per program."""
    return students.program_kpi_rates(_wh(spark, source_dir), since, as_of)


def term_retention_cohorts(spark, source_dir) -> DataFrame:
    """Term-to-term retention of each start-term cohort."""
    return students.term_retention_cohorts(_wh(spark, source_dir))


def audit_periods(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month ends loaded by the drop measures, sorted."""
    return students.audit_periods(_wh(spark, source_dir), since, as_of)


# Targets and tickets ----------------------------------------------------

def college_targets(spark, source_dir, as_of=DEFAULT_AS_OF,
                    categories=targets.DEFAULT_CATEGORIES) -> DataFrame:
    """Fifteen monthly targets per college and month."""
    return targets.college_targets(_wh(spark, source_dir), as_of, categories)


def program_targets(spark, source_dir) -> DataFrame:
    """Fiscal-year goals per program."""
    return targets.program_targets(_wh(spark, source_dir))


def college_kpi_vs_target(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly college rates against monthly targets."""
    return targets.college_kpi_vs_target(_wh(spark, source_dir), since, as_of)


def program_goal_attainment(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fiscal-year program rates against program goals."""
    return targets.program_goal_attainment(_wh(spark, source_dir), since, as_of)


def unified_tickets(spark, source_dir, feedback_prefix=tickets.DEFAULT_FEEDBACK_PREFIX,
                    issue_prefix=tickets.DEFAULT_ISSUE_PREFIX) -> DataFrame:
    """Feedback cases and development issues in one ticket schema."""
    return tickets.unified_tickets(_wh(spark, source_dir), feedback_prefix, issue_prefix)


def ticket_counts_by_course(spark, source_dir) -> DataFrame:
    """Tickets per course and source, with the number still open."""
    return tickets.ticket_counts_by_course(_wh(spark, source_dir))


def course_outcomes_with_tickets(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """End-of-term course outcomes next to ticket volume."""
    wh = _wh(spark, source_dir)
    return tickets.course_outcomes_with_tickets(wh, courses.monthly_course_outcomes(wh, since, as_of))


# Column dictionary ------------------------------------------------------

def dictionary_search(spark, source_dir, owner=None, pattern=None, documented=None) -> DataFrame:
    """Catalog columns by owner, name pattern and documentation."""
    return dictionary.dictionary_search(_wh(spark, source_dir), owner, pattern, documented)


def dictionary_fill_candidates(spark, source_dir) -> DataFrame:
    """Unambiguous comments proposed for undocumented columns."""
    return dictionary.dictionary_fill_candidates(_wh(spark, source_dir))


def dictionary_conflicts(spark, source_dir) -> DataFrame:
    """Catalog rows of column names with conflicting comments, in review order."""
    return dictionary.dictionary_conflicts(_wh(spark, source_dir))


def dictionary_all_candidates(spark, source_dir, pattern=None, exclude=()) -> DataFrame:
    """Every stored comment that could fill an undocumented base-table column."""
    return dictionary.dictionary_all_candidates(_wh(spark, source_dir), pattern, exclude)


def dictionary_coverage(spark, source_dir) -> DataFrame:
    """Documented share of catalog columns per owner and object type."""
    return dictionary.dictionary_coverage(_wh(spark, source_dir))


# Enrolment features -----------------------------------------------------

def course_month_enrollment(spark, source_dir) -> DataFrame:
    """Distinct students per course and month end."""
    return features.course_month_enrollment(_wh(spark, source_dir))


def approx_course_month_students(spark, source_dir) -> DataFrame:
    """Approximate distinct students per course and month end."""
    return features.approx_course_month_students(_wh(spark, source_dir))


def enrollment_training_set(spark, source_dir) -> DataFrame:
    """Enrolment rows without orientation, with course-month sizes."""
    return features.enrollment_training_set(_wh(spark, source_dir))


def index_categories(spark, source_dir) -> DataFrame:
    """Frequency indexes of the ten categorical enrolment attributes."""
    return features.index_categories(_wh(spark, source_dir))


def one_hot_encode(spark, source_dir) -> DataFrame:
    """One-hot encodings of the ten category indexes."""
    return features.one_hot_encode(_wh(spark, source_dir))


def index_label(spark, source_dir) -> DataFrame:
    """The enrolment count as a frequency-indexed class label."""
    return features.index_label(_wh(spark, source_dir))


def assemble_features(spark, source_dir) -> DataFrame:
    """Label and assembled feature vector per enrolment row."""
    return features.enrollment_features(_wh(spark, source_dir))


def enrollment_label_model(spark, source_dir) -> DataFrame:
    """Held-out predictions of a classifier trained on the enrolment features."""
    return features.enrollment_label_model(_wh(spark, source_dir))


# Activity feeds ---------------------------------------------------------

def student_activity_timeline(spark, source_dir) -> DataFrame:
    """Daily activity per student across the three activity feeds."""
    return activity.student_activity_timeline(_wh(spark, source_dir))


def engagement_weekly_units(spark, source_dir) -> DataFrame:
    """Units and distinct students per course and Monday-starting week."""
    return activity.engagement_weekly_units(_wh(spark, source_dir))


def out_of_term_activity(spark, source_dir) -> DataFrame:
    """Engagement rows per course that fall outside the student's terms."""
    return activity.out_of_term_activity(_wh(spark, source_dir))


def source_quarantine(spark, source_dir, out=None) -> DataFrame:
    """Feed check: writes quarantined rows to a side table; returns rows and quarantined per feed."""
    from campuslens.jobs import feeds

    counts, _accepted = feeds.quarantine_feeds(_wh(spark, source_dir), _out(spark, out, "quarantine"))
    return counts


def duplicate_activity_audit(spark, source_dir) -> DataFrame:
    """Exact repeated rows per growing source table."""
    return activity.duplicate_activity_audit(_wh(spark, source_dir))


def approx_active_students_by_college(spark, source_dir) -> DataFrame:
    """Approximate distinct active students per month end and college."""
    return students.approx_active_students_by_college(_wh(spark, source_dir))


# Attention and persistence ------------------------------------------------

def most_dormant_courses(spark, source_dir, as_of=DEFAULT_AS_OF, k=10) -> DataFrame:
    """The courses of each development team with the most dormant enrolments, ranked."""
    return course_insights.most_dormant_courses(_wh(spark, source_dir), as_of, k)


def course_outcomes_by_fix(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Course completion before and after each closed ticket."""
    return course_insights.course_outcomes_by_fix(_wh(spark, source_dir), as_of)


def course_paths(spark, source_dir, as_of=DEFAULT_AS_OF, min_percent=5, min_students=5) -> DataFrame:
    """The orders in which many students of a program take its courses."""
    return course_insights.course_paths(_wh(spark, source_dir), as_of, min_percent, min_students)


def drop_survival_by_cohort(spark, source_dir) -> DataFrame:
    """Share of each start-term cohort that has not dropped after each month."""
    return persistence.drop_survival_by_cohort(_wh(spark, source_dir))


def study_streaks(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Longest streak of active weeks and longest pause of each enrolment."""
    return persistence.study_streaks(_wh(spark, source_dir), as_of)


def dictionary_merge_proposals(spark, source_dir) -> DataFrame:
    """One comment for names whose conflicting comments mean the same."""
    return dictionary.dictionary_merge_proposals(_wh(spark, source_dir))


def dictionary_similar_names(spark, source_dir, max_edits=2) -> DataFrame:
    """Documented names that nearly equal a name with undocumented columns."""
    return dictionary.dictionary_similar_names(_wh(spark, source_dir), max_edits)


# Jobs -------------------------------------------------------------------
# Each job writes its tables under ``out``; without one, a fresh folder in the
# session's shared checkpoint folder is used.

def _out(spark, out, name):
    from campuslens.sources.sinks import run_folder

    return out or run_folder(spark, name)


def daily_course_refresh(spark, source_dir, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Daily job: status table, then the course summary table; returns the summary."""
    from campuslens.jobs import courses as course_jobs

    return course_jobs.daily_course_refresh(_wh(spark, source_dir), as_of, _out(spark, out, "daily"))


def daily_detail_refresh(spark, source_dir, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Rewritten daily job: activity-day statuses and student detail as new tables."""
    from campuslens.jobs import courses as course_jobs

    return course_jobs.daily_detail_refresh(_wh(spark, source_dir), as_of, _out(spark, out, "detail"))


def weekly_course_refresh(spark, source_dir, as_of=DEFAULT_AS_OF, prev_as_of=DEFAULT_EARLIER,
                          out=None) -> DataFrame:
    """Weekly job: archive the summary of ``prev_as_of``, rebuild the roster; returns the archive."""
    from campuslens.jobs import courses as course_jobs

    result = course_jobs.weekly_course_refresh(_wh(spark, source_dir), as_of, prev_as_of,
                                               _out(spark, out, "weekly"))
    if "archived" in result:
        return result["archived"]
    return spark.createDataFrame([], courses.SNAPSHOT_SCHEMA)


def weekly_archive_rerun(spark, source_dir, as_of=DEFAULT_AS_OF, prev_as_of=DEFAULT_EARLIER,
                         out=None) -> DataFrame:
    """The weekly job run twice with the same parameters: history holds one copy of the run.

    In a fresh folder the daily job of ``prev_as_of`` comes first, as in the
    schedule: both runs archive the summary table that it leaves.
    """
    from campuslens.jobs import courses as course_jobs

    folder = _out(spark, out, "weekly")
    wh = _wh(spark, source_dir)
    if out is None and prev_as_of is not None:
        course_jobs.daily_course_refresh(wh, prev_as_of, folder)
    course_jobs.weekly_course_refresh(wh, as_of, prev_as_of, folder)
    return course_jobs.weekly_course_refresh(wh, as_of, prev_as_of, folder)["archived"]


def monthly_course_refresh(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Monthly course job: closed-term roster and status tables, outcomes appended to history."""
    from campuslens.jobs import courses as course_jobs

    return course_jobs.monthly_course_refresh(_wh(spark, source_dir), since, as_of,
                                              _out(spark, out, "monthly-course"))["outcomes"]


def monthly_student_refresh(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Monthly student job: snapshot, staging tables and program measures appended to history."""
    from campuslens.jobs import programs as program_jobs

    return program_jobs.monthly_student_refresh(_wh(spark, source_dir), since, as_of,
                                                _out(spark, out, "monthly-student"))["kpis"]


def monthly_kpi_rerun(spark, source_dir, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """The monthly student job rerun in replace mode: each month end appears once in history."""
    from campuslens.jobs import programs as program_jobs

    folder = _out(spark, out, "monthly-student")
    wh = _wh(spark, source_dir)
    program_jobs.monthly_student_refresh(wh, since, as_of, folder)
    program_jobs.monthly_student_refresh(wh, since, as_of, folder, replace_periods=True)
    return program_jobs.program_history_in_window(wh, since, as_of, folder)


def monthly_targets_refresh(spark, source_dir, as_of=DEFAULT_AS_OF,
                            categories=targets.DEFAULT_CATEGORIES, out=None) -> DataFrame:
    """Monthly targets job: college targets and program goals tables."""
    from campuslens.jobs import programs as program_jobs

    return program_jobs.monthly_targets_refresh(_wh(spark, source_dir), as_of,
                                                _out(spark, out, "targets"), categories)


def monthly_tickets_refresh(spark, source_dir, feedback_prefix=tickets.DEFAULT_FEEDBACK_PREFIX,
                            issue_prefix=tickets.DEFAULT_ISSUE_PREFIX, out=None) -> DataFrame:
    """Monthly tickets job: the merged ticket table."""
    from campuslens.jobs import programs as program_jobs

    return program_jobs.monthly_tickets_refresh(_wh(spark, source_dir), _out(spark, out, "tickets"),
                                                feedback_prefix, issue_prefix)


def dictionary_comment_fill(spark, source_dir, sources=("student_month",), out=None) -> DataFrame:
    """Dictionary job: candidates, conflict review list and documented source tables."""
    from campuslens.jobs import programs as program_jobs

    return program_jobs.dictionary_comment_fill(_wh(spark, source_dir), _out(spark, out, "dictionary"),
                                                sources)


def documented_table_write(spark, source_dir, table="student_month", out=None) -> DataFrame:
    """Write a source table with its unambiguous catalog comments; returns the comments."""
    from campuslens.jobs import programs as program_jobs

    return program_jobs.documented_table_write(_wh(spark, source_dir), table,
                                               _out(spark, out, "documented"))


def enrollment_features(spark, source_dir) -> DataFrame:
    """Feature job: fit the indexes on the training set and emit label and features."""
    return features.enrollment_features(_wh(spark, source_dir))


# Streams ----------------------------------------------------------------
# ``source_dir`` is read as a landing folder: every <table>*.parquet file in
# it is a batch of the feed.

def engagement_stream_units(spark, source_dir, out=None) -> DataFrame:
    """Streaming running unit totals per student, course and day."""
    from campuslens.streaming import jobs as stream_jobs

    return stream_jobs.engagement_stream_units(spark, source_dir, _out(spark, out, "unit-stream"))


def task_stream_returns(spark, source_dir, out=None) -> DataFrame:
    """Streaming returned-task counts per student and assessment."""
    from campuslens.streaming import jobs as stream_jobs

    return stream_jobs.task_stream_returns(spark, source_dir, _out(spark, out, "task-stream"))


def ticket_stream_current(spark, source_dir, out=None) -> DataFrame:
    """Streaming current ticket table from both feeds."""
    from campuslens.streaming import jobs as stream_jobs

    return stream_jobs.ticket_stream_current(spark, source_dir, _out(spark, out, "ticket-stream"))


def activity_stream_status(spark, source_dir, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Streaming enrolment statuses kept current as activity arrives."""
    from campuslens.streaming import jobs as stream_jobs

    return stream_jobs.activity_stream_status(_wh(spark, source_dir), source_dir, as_of,
                                              _out(spark, out, "status-stream"))


def course_completion_risk(spark, source_dir, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Early-warning job: completion probability of every running enrolment; writes the model's error beside it."""
    from campuslens.jobs import outreach

    return outreach.completion_risk_refresh(_wh(spark, source_dir), as_of, _out(spark, out, "outreach"))["scores"]


def active_students_any_period(spark, source_dir, first_month=None, last_month=None, out=None) -> DataFrame:
    """Stores monthly student summaries, then counts the distinct active students of a period from them."""
    from campuslens.jobs import programs

    folder = _out(spark, out, "students")
    programs.student_summary_refresh(_wh(spark, source_dir), folder)
    return programs.active_students_any_period(spark, folder, first_month, last_month)


def course_enrollment_forecast(spark, source_dir, month_end=None, out=None) -> DataFrame:
    """Capacity job: students that each course will have in a month; writes the method's past error beside it."""
    from campuslens.jobs import outreach

    return outreach.enrollment_forecast_refresh(_wh(spark, source_dir), _out(spark, out, "capacity"), month_end)["scores"]
