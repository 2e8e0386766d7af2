"""Business rules on hand-picked values, including the calendar edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslens.functions import rules


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("day,week", [(1, 1), (6, 1), (7, 2), (27, 4), (28, 5), (31, 5)])
def test_week_of_month_week_one_has_six_days(spark, day, week):
    assert one(spark, rules.week_of_month(f"2017-10-{day:02d} 12:00:00")) == week


def test_month_of_term_ignores_years_unless_asked(spark):
    start = F.lit(dt.date(2017, 11, 1))
    assert one(spark, rules.month_of_term("2018-01-15", start)) == -9
    assert one(spark, rules.month_of_term("2018-01-15", start, year_aware=True)) == 3


@pytest.mark.parametrize("elapsed,bucket", [
    (-3, 1), (26.5, 1), (27, 2), (56, 2), (56.5, None), (57, 3), (176, 6), (176.5, None)])
def test_term_month_keeps_fractional_gaps(spark, elapsed, bucket):
    start = dt.datetime(2017, 1, 1)
    as_of = start + dt.timedelta(days=elapsed)
    expr = rules.term_month(as_of, F.lit(dt.date(2017, 1, 1)))
    assert one(spark, expr) == bucket


@pytest.mark.parametrize("run,month_end", [("2017-10-27", dt.date(2017, 9, 30)),
                                           ("2017-10-28", dt.date(2017, 10, 31))])
def test_previous_month_end_switches_on_day_28(spark, run, month_end):
    assert one(spark, rules.prev_month_end(run)) == month_end


def test_status_precedence_and_null_signals(spark):
    rows = [  # completed, oa, task, unit, pre -> expected
        (1, 1, 1, 1, 1, "completed"), (None, None, 1, 0, 0, "attempted"),
        (0, 0, 0, 1, 0, "engaged"), (None, None, 0, 0, 0, "dormant"),
        (0, 1, 0, 0, 0, "attempted"), (None, 2, 0, 0, 0, "dormant"),
    ]
    df = spark.createDataFrame(rows, "completed int, oa_atmpt int, task_atmpt int, "
                                     "unit_atmpt int, preasmt_atmpt int, want string")
    got = df.select(rules.classify_status().alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_marital_status_collapses_to_other(spark):
    df = spark.createDataFrame([("Married",), ("Divorced",), (None,), ("Single",)], "m string")
    got = [r.v for r in df.select(rules.collapse_marital_status("m").alias("v")).collect()]
    assert got == ["Married", "Other", None, "Single"]


def test_team_recode_and_fiscal_year(spark):
    df = spark.createDataFrame([("LA", dt.date(2017, 6, 30)), ("IT", dt.date(2017, 7, 31))],
                               "c string, d date")
    got = df.select(rules.recode_team("c").alias("t"), rules.fiscal_year("d").alias("y")).collect()
    assert [(r.t, r.y) for r in got] == [("GE", 2017), ("IT", 2018)]


def test_moment_accepts_dates_text_and_datetimes(spark):
    want = dt.datetime(2017, 10, 15, 0, 0)
    assert one(spark, rules.moment("2017-10-15")) == want
    assert one(spark, rules.moment(dt.date(2017, 10, 15))) == want
    assert one(spark, rules.moment(dt.datetime(2017, 10, 15, 9, 30))) == dt.datetime(2017, 10, 15, 9, 30)
