"""Activity signals of roster enrolments.

Each signal turns one activity feed into 0/1 flags per student and course.
Feeds are aggregated to one row per key before they meet the roster, so the
range joins below carry one row per student, course and day rather than raw
(and re-sent) activity rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.rules import as_moment
from campuslens.sources.warehouse import Warehouse, blanks_to_null

SC = ["student_pidm", "course_number"]
TERM = ["student_pidm", "course_number", "term_start_date", "term_end_date"]


class Span(NamedTuple):
    """Earliest term start, latest term end and the term codes of a roster."""

    start: dt.date
    end: dt.date
    term_codes: list[str]


def roster_span(roster: DataFrame) -> Span | None:
    """The span of a roster, or None if it is empty.

    Activity and results outside of it can never pair with a roster term, so
    feeds are filtered to it before they are aggregated; as literal bounds
    and a literal list of terms the filters reach the Parquet scan and skip
    row groups and date partitions of older history.
    """
    row = roster.agg(F.min("term_start_date"), F.max("term_end_date"), F.sort_array(F.collect_set("term_code"))).first()
    return Span(*row) if row is not None and row[0] is not None else None


def _within(df: DataFrame, col: str, span, upper: bool = True) -> DataFrame:
    if span is None:
        return df.limit(0)
    cond = F.col(col) >= F.lit(span.start)
    if upper:
        cond = cond & (F.col(col) < F.date_add(F.lit(span.end), 1))
    return df.filter(cond)


def assessment_signal(wh: Warehouse, category: str | None = "Assessment", span: Span | None = None) -> DataFrame:
    """Objective-assessment attempt and completion per student, term and course.

    ``oa_atmpt`` is the maximum of pass + fail (NULL if either is NULL, so
    only a clean 1 counts later) and ``completed`` the maximum completion
    flag.  Only rows whose category equals ``category`` exactly are used, or
    every row when it is None; with ``span`` only results of its terms.
    """
    def build():
        rows = wh.assessment_result
        if span is not None:  # ahead of the clean-up of empty texts, so that the filter reaches the scan
            rows = blanks_to_null(wh.raw("assessment_result").filter(F.col("term_code").isin(span.term_codes)))
        if category is not None:
            rows = rows.filter(F.col("assessment_category") == category)
        return rows.groupBy("student_pidm", "term_code", "course_number").agg(
            F.max(F.col("assessment_pass") + F.col("assessment_fail")).alias("oa_atmpt"),
            F.max("course_completion").alias("completed"),
        )

    return build() if span is not None else wh.shared(f"assessment_signal:{category}", build)


def units_by_day(wh: Warehouse, span=None) -> DataFrame:
    """Units completed per student, course and day (NULL if all NULL).

    With ``span`` only days inside it are kept, before the aggregation.  They
    are dealt by student and course, so that joining them to roster terms
    needs no second shuffle.
    """
    if span is not None:
        return (_within(wh.engagement, "calendar_date", span).repartition(*SC)
                .groupBy("student_pidm", "course_number", "calendar_date")
                .agg(F.sum("n_complete").alias("units")))
    return wh.shared("units_by_day", lambda: (
        wh.engagement.groupBy("student_pidm", "course_number", "calendar_date")
        .agg(F.sum("n_complete").alias("units"))))


def _units_per_term(roster: DataFrame, wh: Warehouse, span) -> DataFrame:
    """Per roster term, the days with engagement inside it and the units of all pairs of a roster row and a day."""
    # Roster rows per term: each pair counts once per roster row.
    terms = roster.groupBy(*TERM).agg(F.count(F.lit(1)).alias("roster_rows"))
    days = units_by_day(wh, span)
    joined = terms.join(
        days,
        (days.student_pidm == terms.student_pidm) & (days.course_number == terms.course_number)
        & days.calendar_date.between(terms.term_start_date, terms.term_end_date),
        "left",
    ).select(*[terms[c] for c in TERM], terms.roster_rows, days.calendar_date,
             (days.units * terms.roster_rows).alias("units"))
    return joined.groupBy(*TERM).agg(
        F.count("calendar_date").alias("pairs"), F.sum("units").alias("units"))


def _unit_totals() -> list[Column]:
    return [F.sum("units").alias("units"), F.max((F.col("pairs") > 0).cast("int")).alias("any_paired"),
            F.max((F.col("pairs") == 0).cast("int")).alias("any_unpaired")]


def _unit_flags() -> Column:
    """The set of unit flags that the totals of some terms stand for."""
    flags = F.array(
        F.when(F.col("any_paired") == 1, F.when(F.col("units") > 0, 1).otherwise(0)),
        F.when(F.col("any_unpaired") == 1, F.lit(0)))
    return F.array_distinct(F.filter(flags, lambda x: x.isNotNull()))


def unit_signal(roster: DataFrame, wh: Warehouse, span=None) -> DataFrame:
    """Learning-unit flags per student and course, as the set of values seen.

    Roster rows pair with engagement rows of the same student and course dated
    within the roster term (both ends inclusive).  For a student and course
    with pairs the flag is 1 if n_complete summed over all pairs is above 0;
    a roster term without any pair adds a 0.  Activity in one term therefore
    also counts for the student's other terms of the course.

    Engagement is first reduced to one row per student, course and day, which
    bounds every join key by the number of calendar days however hot a
    course is.  The term join is partitioned on (student, course), and both
    follow-up aggregations group by supersets of that key, so they run
    without another shuffle.
    """
    per_course = _units_per_term(roster, wh, span).groupBy(*SC).agg(*_unit_totals())
    return per_course.select(*SC, F.explode(_unit_flags()).alias("unit_atmpt"))


def _preassessment_hits(roster: DataFrame, wh: Warehouse, span) -> DataFrame:
    """Pre-assessment roster rows, and whether each has an attempt on or after its term's start."""
    pre = (roster.filter(F.col("assessment_sub_type").startswith("Pre"))
           .select("student_pidm", "course_number", "assessment_code", "term_start_date", "term_end_date")
           .distinct())
    if span is not None:
        # Only attempts on or after some term start can decide a flag.
        latest = (_within(wh.objective_attempt, "assess_date", span, upper=False)
                  .groupBy("student_pidm", "assessment_code")
                  .agg(F.max("assess_date").alias("last_attempt")))
    else:
        latest = wh.shared("latest_attempt", lambda: (
            wh.objective_attempt.groupBy("student_pidm", "assessment_code")
            .agg(F.max("assess_date").alias("last_attempt"))))
    hit = F.coalesce(F.col("last_attempt") >= F.col("term_start_date"), F.lit(False)).cast("int")
    return pre.join(latest, ["student_pidm", "assessment_code"], "left").select(*SC, "term_end_date", hit.alias("hit"))


def _preassessment_totals() -> list[Column]:
    return [F.max("hit").alias("any_hit"), F.min("hit").alias("all_hit")]


def _preassessment_flags() -> Column:
    """The set of pre-assessment flags that the totals of some roster rows stand for."""
    flags = F.array(F.when(F.col("any_hit") == 1, F.lit(1)), F.when(F.col("all_hit") == 0, F.lit(0)))
    return F.array_distinct(F.filter(flags, lambda x: x.isNotNull()))


def preassessment_signal(roster: DataFrame, wh: Warehouse, span=None) -> DataFrame:
    """Pre-assessment flags per student and course, as the set of values seen.

    A roster row whose assessment sub-type starts with ``Pre`` is attempted if
    the student has an attempt of that assessment dated on or after the term
    start; there is no upper bound.  "Some attempt on or after the start"
    equals "the latest attempt is on or after the start", so attempts are
    reduced to their latest date per student and assessment and the range
    join becomes an equi-join.
    """
    # One group per student and course keeps the result partitioned like the
    # other signals, so joining them to the enrolments needs no reshuffle.
    per_course = _preassessment_hits(roster, wh, span).groupBy(*SC).agg(*_preassessment_totals())
    return per_course.select(*SC, F.explode(_preassessment_flags()).alias("preasmt_atmpt"))


def returned_tasks(wh: Warehouse, span=None) -> DataFrame:
    """Distinct returned performance-task submissions (returned counter = 1)."""
    if span is not None:
        return (_within(wh.task_submission.filter(F.col("task_returned_counter") == 1),
                        "task_submit_date", span)
                .select("student_pidm", "assessment_code", "task_submit_date").distinct())
    return wh.shared("returned_tasks", lambda: (
        wh.task_submission.filter(F.col("task_returned_counter") == 1)
        .select("student_pidm", "assessment_code", "task_submit_date").distinct()))


def _returned_in_term(roster: DataFrame, wh: Warehouse, span) -> DataFrame:
    """Performance-task roster rows with a returned task submitted within their term."""
    perf = (roster.filter(F.col("assessment_type") == "Performance")
            .select("student_pidm", "course_number", "assessment_code",
                    "term_start_date", "term_end_date").distinct())
    tasks = returned_tasks(wh, span)
    return perf.join(
        tasks,
        (perf.student_pidm == tasks.student_pidm) & (perf.assessment_code == tasks.assessment_code)
        & as_moment(tasks.task_submit_date).between(as_moment(perf.term_start_date),
                                                    as_moment(perf.term_end_date)),
        "left_semi",
    )


def task_signal(roster: DataFrame, wh: Warehouse, span=None) -> DataFrame:
    """Students and courses with a returned task submitted within the roster term.

    Term bounds are midnights, so a submission at 09:00 on the end date is
    outside.  Only performance-task roster rows take part.
    """
    return _returned_in_term(roster, wh, span).groupBy(*SC).agg(F.lit(1).alias("task_atmpt"))


def signals_at_moments(roster: DataFrame, wh: Warehouse, moments: Column, span=None) -> DataFrame:
    """Unit, pre-assessment and task flags per student and course at each of several moments.

    ``roster`` is that of the earliest moment; at a later one its ended terms
    no longer count.  So the flags of a student's course only change when one
    of its terms ends: between two ends they hold for every moment.  Signals
    are summed up per term end, from the last one back, and each sum goes to
    the moments in its interval.  Every feed is read once, however many
    moments there are.  ``moments`` is an array of timestamps; flags are 0
    where a signal has no row.
    """
    ends = [*SC, "term_end_date"]
    units = _units_per_term(roster, wh, span).groupBy(*ends).agg(*_unit_totals())
    pre = _preassessment_hits(roster, wh, span).groupBy(*ends).agg(*_preassessment_totals())
    tasks = _returned_in_term(roster, wh, span).groupBy(*ends).agg(F.lit(1).alias("task_atmpt"))
    dated = units.join(pre, ends, "left").join(tasks, ends, "left")

    course = Window.partitionBy(*SC).orderBy(F.desc("term_end_date"))
    onwards = course.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"units": F.sum, "all_hit": F.min} | dict.fromkeys(["any_paired", "any_unpaired", "any_hit", "task_atmpt"], F.max)
    swept = dated.select(*ends, as_moment(F.lead("term_end_date").over(course)).alias("since"),
                         *[total(c).over(onwards).alias(c) for c, total in sums.items()])
    inside = F.filter(moments, lambda t: (t < as_moment("term_end_date")) & F.coalesce(t >= F.col("since"), F.lit(True)))
    return _flags_of_totals(swept.withColumn("date_run", F.explode(inside)), [*SC, "date_run"])


def _flags_of_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and combination of its unit and pre-assessment flags, with the task flag."""
    return (totals.withColumn("unit_atmpt", F.explode(_unit_flags()))
            .withColumn("preasmt_atmpt", F.explode_outer(_preassessment_flags()))
            .select(*keys, "unit_atmpt", F.coalesce("preasmt_atmpt", F.lit(0)).alias("preasmt_atmpt"),
                    F.coalesce("task_atmpt", F.lit(0)).alias("task_atmpt")))


def matched_activity(roster: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """What each activity row adds to the signals of its student's courses, row by row.

    A unit row names the roster term that it falls in, with its units for
    each of the term's roster rows; an attempt names the pre-assessment that
    it meets.  Without any grouping of the feeds, these may be streams;
    :func:`activity_totals` sums up the rows of a course, and
    :func:`signals_of_activity` turns the sums into flags.
    """
    terms = roster.groupBy(*TERM).agg(F.count(F.lit(1)).alias("roster_rows"))
    tests = roster.select(*TERM, "assessment_code", "assessment_type", "assessment_sub_type").distinct()
    start, end = as_moment("term_start_date"), as_moment("term_end_date")
    units = feeds["engagement"].join(terms, SC).filter(F.col("calendar_date").between(F.col("term_start_date"), F.col("term_end_date")))
    hits = (feeds["objective_attempt"].join(tests.filter(_is_pre()), ["student_pidm", "assessment_code"])
            .filter(F.col("assess_date") >= F.col("term_start_date")))
    tasks = (feeds["task_submission"].filter("task_returned_counter = 1")
             .join(tests.filter("assessment_type = 'Performance'"), ["student_pidm", "assessment_code"])
             .filter(as_moment("task_submit_date").between(start, end)))
    parts = [units.select(*SC, _term().alias("term"), (F.col("n_complete") * F.col("roster_rows")).alias("units")),
             hits.select(*SC, _test().alias("test")), tasks.select(*SC, F.lit(1).alias("task_atmpt"))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def activity_totals(matched: DataFrame) -> DataFrame:
    """The rows of :func:`matched_activity` summed up per student and course."""
    return matched.groupBy(*SC).agg(F.sum("units").alias("units"), F.collect_set("term").alias("terms"),
                                    F.collect_set("test").alias("tests"), F.max("task_atmpt").alias("task_atmpt"))


def signals_of_activity(roster: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
    """Unit, pre-assessment and task flags of the student courses in ``totals`` (``how="left"``: of the whole roster)."""
    courses = roster.groupBy(*SC).agg(F.size(F.collect_set(_term())).alias("n_terms"),
                                      F.size(F.collect_set(F.when(_is_pre(), _test()))).alias("n_tests"))
    met = {name: F.coalesce(F.size(name), F.lit(0)) for name in ("terms", "tests")}
    return _flags_of_totals(courses.join(totals, SC, how).select(
        *SC, "units", "task_atmpt", (met["terms"] > 0).cast("int").alias("any_paired"),
        (met["terms"] < F.col("n_terms")).cast("int").alias("any_unpaired"), (met["tests"] > 0).cast("int").alias("any_hit"),
        (met["tests"] == F.col("n_tests")).cast("int").alias("all_hit")), SC)


def _is_pre() -> Column:
    return F.coalesce(F.col("assessment_sub_type").startswith("Pre"), F.lit(False))


def _term() -> Column:
    return F.struct("term_start_date", "term_end_date")


def _test() -> Column:
    return F.struct("assessment_code", "term_start_date", "term_end_date")


def unit_days_signal(roster: DataFrame, wh: Warehouse, span=None) -> DataFrame:
    """Unit flags per roster term, judged day by day.

    For each day with engagement of the term's student and course inside the
    term, 1 if that day's units sum above 0, else 0; a term without such a day
    gets 0.  Keyed by student, course and term dates.
    """
    terms = roster.select(*TERM).distinct()
    days = units_by_day(wh, span)
    joined = terms.join(
        days,
        (days.student_pidm == terms.student_pidm) & (days.course_number == terms.course_number)
        & days.calendar_date.between(terms.term_start_date, terms.term_end_date),
        "left",
    ).select(*[terms[c] for c in TERM],
             F.when(days.calendar_date.isNull(), 0).when(days.units > 0, 1).otherwise(0)
             .alias("unit_atmpt"))
    return joined.distinct()


def preassessment_in_term(roster: DataFrame, wh: Warehouse, span=None) -> DataFrame:
    """Pre-assessment roster rows with an attempt dated within their term.

    Keyed by student, assessment and term dates; ``preasmt_atmpt`` is 1.
    """
    pre = (roster.filter(F.col("assessment_sub_type").startswith("Pre"))
           .select("student_pidm", "assessment_code", "term_start_date", "term_end_date")
           .distinct())
    attempts = wh.objective_attempt if span is None else _within(wh.objective_attempt, "assess_date", span)
    attempts = attempts.select("student_pidm", "assessment_code", "assess_date").distinct()
    hit = pre.join(
        attempts,
        (pre.student_pidm == attempts.student_pidm)
        & (pre.assessment_code == attempts.assessment_code)
        & attempts.assess_date.between(pre.term_start_date, pre.term_end_date),
        "left_semi",
    )
    return hit.withColumn("preasmt_atmpt", F.lit(1))
