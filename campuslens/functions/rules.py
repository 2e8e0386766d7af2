"""Reporting calendar and business rules as Spark Column expressions.

All of them are built-in expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four enrolment statuses, from most to least progress.
STATUSES = ("completed", "attempted", "engaged", "dormant")


def moment_text(value) -> str:
    """A reporting moment as ISO text ``YYYY-MM-DD HH:MM:SS[.ffffff]``, which sorts in time order."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat() + " 00:00:00"
    text = str(value).strip()
    return text + " 00:00:00" if len(text) == 10 else text


def moment(value) -> Column:
    """A reporting moment as a ``timestamp_ntz`` literal.

    Accepts ``datetime``, ``date`` (its midnight) or ISO text such as
    ``"2017-10-15"`` or ``"2017-10-15 12:00:00"``.  The run's clock is always
    a parameter; the reports never read the wall clock.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(moment_text(value)).cast("timestamp_ntz")


def day_of(value) -> Column:
    """Calendar date of a reporting moment given as in :func:`moment`."""
    return F.to_date(moment(value))


def as_moment(col: str | Column) -> Column:
    """A date or timestamp column as ``timestamp_ntz`` (a date is its midnight)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def calendar_day(col: str | Column) -> Column:
    """The calendar date of a date or timestamp column (time of day dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def week_of_month(as_of) -> Column:
    """Reporting week 1-5: floor(day of month / 7) + 1.

    Week 1 has six days (1-6); weeks 2-4 start on days 7, 14 and 21 and week 5
    covers day 28 to the month's end.
    """
    return (F.floor(F.dayofmonth(moment(as_of)) / 7) + 1).cast("int")


def month_of_term(as_of, term_start: str | Column, year_aware: bool = False) -> Column:
    """Calendar month of the term at ``as_of``: 1 + month(as_of) - month(start).

    By default years are ignored, so a November start gives -9 in January and
    future terms give zero or negative values.  ``year_aware=True`` adds twelve
    months per year of difference.
    """
    start = F.col(term_start) if isinstance(term_start, str) else term_start
    now = moment(as_of)
    months = F.lit(1) + F.month(now) - F.month(start)
    if year_aware:
        months = months + F.lit(12) * (F.year(now) - F.year(start))
    return months.cast("int")


def elapsed_days(as_of, since: str | Column) -> Column:
    """Fractional days from ``since`` (a date or timestamp) to ``as_of``."""
    start = as_moment(since)
    return F.timestamp_diff("SECOND", start, moment(as_of)) / F.lit(86400.0)


def term_month(as_of, term_start: str | Column) -> Column:
    """Month of term from elapsed days e = as_of - term start (fractional).

    1 if e < 27; 2 for 27-56; 3 for 57-86; 4 for 87-116; 5 for 117-146;
    6 for 147-176; otherwise NULL.  Bounds are inclusive and e keeps its
    fraction, so 56.5 falls between buckets and gives NULL.
    """
    e = elapsed_days(as_of, term_start)
    rule = F.when(e < 27, 1)
    for month, (low, high) in enumerate(((27, 56), (57, 86), (87, 116), (117, 146), (147, 176)), start=2):
        rule = rule.when(e.between(low, high), month)
    return rule.cast("int")


def prev_month_end(as_of) -> Column:
    """Last day of the month that contained ``as_of`` minus 27 days.

    The previous month until day 27, the current month from day 28 on.
    """
    return F.last_day(F.date_sub(day_of(as_of), 27))


def recode_team(college: str | Column) -> Column:
    """Course development team of a college: LA is served by GE."""
    c = F.col(college) if isinstance(college, str) else college
    return F.when(c == "LA", F.lit("GE")).otherwise(c)


def collapse_marital_status(status: str | Column) -> Column:
    """Married and Single are kept, NULL stays NULL, anything else is Other."""
    c = F.col(status) if isinstance(status, str) else status
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(c.isin("Married", "Single"), c).otherwise(F.lit("Other"))


def classify_status(completed="completed", oa_atmpt="oa_atmpt", task_atmpt="task_atmpt",
                    unit_atmpt="unit_atmpt", preasmt_atmpt="preasmt_atmpt") -> Column:
    """Enrolment status from its signals; NULL signals compare as false.

    completed if completed = 1; else attempted if an objective assessment or a
    performance task was attempted; else engaged if learning units were
    completed or a pre-assessment attempted; else dormant.
    """
    def flag(name):
        return F.coalesce(F.col(name) == 1, F.lit(False))

    return (F.when(flag(completed), "completed")
            .when(flag(oa_atmpt) | flag(task_atmpt), "attempted")
            .when(flag(unit_atmpt) | flag(preasmt_atmpt), "engaged")
            .otherwise("dormant"))


def fiscal_year(day: str | Column) -> Column:
    """Fiscal year ending June 30: the calendar year for January-June, else the next."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) + F.when(F.month(d) > 6, 1).otherwise(0)).cast("int")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))
