"""Executive targets: monthly college targets, fiscal-year program goals,
and actual rates set against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import fiscal_year, moment, safe_ratio
from campuslens.plans.students import kpi_totals, monthly_program_kpis_full_key
from campuslens.sources.warehouse import Warehouse

# Categories reported monthly: the institution as a whole, the overall
# figure and the five colleges.
DEFAULT_CATEGORIES = ("INST", "Overall", "GE", "BU", "IT", "HE", "TC")

# Target metric names as stored in the long-form table, and the report
# column each one becomes, in report order.
TARGET_COLUMNS = (
    ("T2T Retention", "retention_rate"),
    ("OTP", "otp_rate"),
    ("Completion Rate", "completion_rate"),
    ("Drop Rate", "drop_rate"),
    ("Enroll", "enroll"),
    ("Matric", "matric"),
    ("Graduates", "graduates"),
    ("OA Avg Balance", "oa_avg_balance"),
    ("OA Avg Discrimination", "oa_avg_discrimination"),
    ("OA Avg Reliability", "oa_avg_reliability"),
    ("OA Pass Rate", "oa_pct_pr_in_thresh"),
    ("PA Avg Balance", "pa_avg_balance"),
    ("PA Avg Discrimination", "pa_avg_discrimination"),
    ("PA Avg Reliability", "pa_avg_reliability"),
    ("PA PCT PR IN THRESH", "pa_pct_pr_in_thresh"),
)

# Fiscal-year program goals: metric name and goal column.
GOAL_COLUMNS = (("T2T Retention", "t2t"), ("OTP", "term_otp"), ("Drop Rate", "drop_rate"))


def college_targets(wh: Warehouse, as_of, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Fifteen monthly targets per college and month, pivoted from long form.

    Monthly rows of the listed categories whose month began before
    ``as_of`` (so the current month is included).  Each cell is the maximum
    target of its metric; a group with only other metrics keeps fifteen NULLs.
    """
    rows = wh.metric_target.filter(
        (F.col("time_period") == "Month") & F.col("metric_category").isin(list(categories))
        & (F.trunc("end_date", "month").cast("timestamp_ntz") < moment(as_of)))
    cells = [F.max(F.when(F.col("metric") == metric, F.col("target"))).alias(name)
             for metric, name in TARGET_COLUMNS]
    return rows.groupBy(F.col("end_date").alias("prev_month_end"),
                        F.col("metric_category").alias("college_code")).agg(*cells)


def program_targets(wh: Warehouse) -> DataFrame:
    """Fiscal-year retention, on-time progress and drop-rate goals per program."""
    rows = wh.metric_target.filter(
        (F.col("time_period") == "Fiscal Year")
        & F.col("metric").isin([m for m, _ in GOAL_COLUMNS]))
    cells = [F.max(F.when(F.col("metric") == metric, F.col("target"))).alias(name)
             for metric, name in GOAL_COLUMNS]
    return rows.groupBy(F.year("end_date").alias("fiscal_year"),
                        F.col("metric_category").alias("program_code")).agg(*cells)


def college_kpi_vs_target(wh: Warehouse, since, as_of, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Monthly college retention, on-time progress and drop rates next to targets."""
    keys = ["prev_month_end", "college_code"]
    totals = kpi_totals(monthly_program_kpis_full_key(wh, since, as_of), keys)
    actual = totals.select(
        *keys,
        safe_ratio("n_t2t_retains", "n_t2t_denom").alias("retention_rate"),
        safe_ratio("n_otp", "n_otp_denom").alias("otp_rate"),
        safe_ratio("n_drops", "n_drop_denom").alias("drop_rate"))
    targets = college_targets(wh, as_of, categories).select(
        F.col("prev_month_end").alias("t_month"), F.col("college_code").alias("t_college"),
        F.col("retention_rate").alias("retention_target"),
        F.col("otp_rate").alias("otp_target"), F.col("drop_rate").alias("drop_target"))
    joined = actual.join(
        targets, (actual.prev_month_end == targets.t_month)
        & actual.college_code.eqNullSafe(targets.t_college), "left")
    return joined.select("prev_month_end", "college_code", "retention_rate", "retention_target",
                         "otp_rate", "otp_target", "drop_rate", "drop_target")


def program_goal_attainment(wh: Warehouse, since, as_of) -> DataFrame:
    """Fiscal-year retention, on-time progress and drop rates per program against goals."""
    kpis = monthly_program_kpis_full_key(wh, since, as_of) \
        .withColumn("fiscal_year", fiscal_year("prev_month_end"))
    totals = kpi_totals(kpis, ["fiscal_year", "program_code"])
    actual = totals.select(
        "fiscal_year", "program_code",
        safe_ratio("n_t2t_retains", "n_t2t_denom").alias("t2t_rate"),
        safe_ratio("n_otp", "n_otp_denom").alias("otp_rate"),
        safe_ratio("n_drops", "n_drop_denom").alias("drop_rate"))
    goals = program_targets(wh).select(
        F.col("fiscal_year").alias("g_year"), F.col("program_code").alias("g_program"),
        F.col("t2t").alias("t2t_goal"), F.col("term_otp").alias("otp_goal"),
        F.col("drop_rate").alias("drop_goal"))
    joined = actual.join(goals, (actual.fiscal_year == goals.g_year)
                         & (actual.program_code == goals.g_program), "left")
    return joined.select("fiscal_year", "program_code", "t2t_rate", "t2t_goal", "otp_rate",
                         "otp_goal", "drop_rate", "drop_goal")
