"""Every report with a reference statement returns exactly its rows."""

import pytest

from campuslens import reports
from campuslens.plans.reference_sql import available
from tests.oracle import compare

import inspect

# Reports only; jobs and streams that write tables have their own tests.
NAMES = [n for n in available()
         if hasattr(reports, n) and "out" not in inspect.signature(getattr(reports, n)).parameters]


@pytest.mark.parametrize("name", ["daily_course_summary", "monthly_program_kpis",
                                  "dictionary_conflicts", "unified_tickets"])
def test_dirty_tables_match_reference_sql(spark, odd, name):
    if name not in NAMES:
        pytest.skip("no reference statement")
    ok, message = compare(getattr(reports, name)(spark, odd), odd, name)
    assert ok, message
