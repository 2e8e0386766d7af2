"""Column expressions for the reporting calendar and the business rules."""

from campuslens.functions.rules import (
    calendar_day,
    classify_status,
    collapse_marital_status,
    fiscal_year,
    moment,
    month_of_term,
    prev_month_end,
    recode_team,
    term_month,
    week_of_month,
)

__all__ = [
    "calendar_day", "classify_status", "collapse_marital_status", "fiscal_year", "moment",
    "month_of_term", "prev_month_end", "recode_team", "term_month", "week_of_month",
]
