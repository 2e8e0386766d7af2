"""Jobs that look ahead: early warning for student outreach, and capacity."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from campuslens.plans import capacity, risk
from campuslens.sources.sinks import replace_table
from campuslens.sources.warehouse import Warehouse


def completion_risk_refresh(wh: Warehouse, as_of, out: str) -> dict[str, DataFrame]:
    """Score every running enrolment and write the scores, the model's error and its calibration as tables."""
    report = risk.course_completion_risk(wh, as_of)
    return {name: replace_table(table, os.path.join(out, f"completion_risk_{name}"))
            for name, table in report._asdict().items()}


def enrollment_forecast_refresh(wh: Warehouse, out: str, month_end=None) -> dict[str, DataFrame]:
    """Forecast each course's students of a month and write it with the method's error in past months."""
    scores, evaluation = capacity.course_enrollment_forecast(wh, month_end)
    return {name: replace_table(table, os.path.join(out, f"enrollment_forecast_{name}"))
            for name, table in (("scores", scores), ("evaluation", evaluation))}
