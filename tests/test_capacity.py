"""Enrolment forecasts: a hand-made case, and their error on the sample months."""

import pytest

from campuslens.jobs import outreach
from campuslens.plans import capacity
from campuslens.sources.warehouse import Warehouse
from tests.builders import D, warehouse


def test_students_stay_as_before_and_new_ones_come(spark):
    def rows(course, student, *months, term=201701):
        return [dict(c_id=course, s_id=student, month_end_date=m, term_code=term) for m in months]

    jan, feb, mar = D(2017, 1, 31), D(2017, 2, 28), D(2017, 3, 31)
    table = [*rows("C1", 1, jan, feb), *rows("C1", 2, jan), *rows("C1", 1, feb), *rows("C1", 3, feb, term=201702),
             *rows("C1", 4, mar, term=201703), *rows("C2", 1, jan), *rows("ORA1", 1, jan, feb)]
    cohorts = capacity.monthly_cohorts(warehouse(spark, course_enrollment=table))
    # by March it is known that one of three students stayed after the first month of a term
    found = {r.c_id: tuple(r)[1:] for r in capacity.forecast_months(cohorts, [mar]).collect()}
    # nobody is known to have left after the second month; C1 had three new students in the last three months
    assert found["C1"] == (mar, 2, pytest.approx(1 + 1 / 3 + 3 / 3))
    assert found["C2"] == (mar, 0, pytest.approx(1 / 3))
    assert set(found) == {"C1", "C2"}
    assert capacity.course_enrollment_forecast(warehouse(spark))[0].count() == 0


def test_forecasts_beat_repeating_the_month_before(spark, sf001, scratch_dir):
    tables = outreach.enrollment_forecast_refresh(Warehouse(spark, sf001), scratch_dir)
    error = tables["evaluation"].first()
    assert error.squared_error < 0.9 * error.repeated_error
    assert tables["scores"].filter("predicted_students is null or predicted_students < 0").count() == 0
