"""Monthly program measures from the student-month table.

Four measure families (drops, term-to-term retention, headcount and on-time
progress) are each computed per month end, college, level, program and
program version, then combined into ten zero-filled program measures.
Each family first takes distinct (key, student, flags) tuples, so repeated
source rows never count twice while a student with two distinct flag tuples
counts in both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import (
    as_moment, collapse_marital_status, day_of, moment, prev_month_end, safe_ratio, term_month)
from campuslens.operators.aggregates import SKETCH_BITS, approx_distinct_count
from campuslens.operators.reuse import materialize
from campuslens.plans.roster import program_catalog
from campuslens.sources.warehouse import Warehouse

KEYS = ["prev_month_end", "college_code", "level_code", "program_code", "program_version"]
MEASURES = [
    "n_actives", "n_newbies", "n_grads", "n_drop_returns", "n_drops", "n_drop_denom",
    "n_t2t_retains", "n_t2t_denom", "n_otp_denom", "n_otp",
]
ACTIVE_STUDENT_COLUMNS = [
    "prev_month_end", "college_code", "level_code", "program_code", "program_version",
    "term_code_ctlg", "prog_cus_required", "prog_cus_remaining", "student_pidm",
    "campus_description", "student_resi_state", "marital_status", "gender", "age",
    "term_sequence", "term_month",
]


# Student-month flags that the measure families count.
MONTH_FLAGS = ["active", "new_start", "grad", "return_from_drop", "drops", "student_month_retention_den",
               "t2t_reten_denom", "t2t_reten_numer", "term_otp"]


def student_flags(wh: Warehouse, since, as_of) -> DataFrame:
    """Distinct student-months of the window with their program version and flags.

    All measure families count from these rows, so callers of several
    families write them once.
    """
    rows = wh.student_month.filter(as_moment("month_end_date").between(moment(since), moment(as_of)))
    catalog = wh.dimension(program_catalog(wh), "program_guide")
    return (rows.join(catalog, ["program_code", "term_code_ctlg"], "inner")
            .withColumn("prev_month_end", F.col("month_end_date"))
            .select(*KEYS, "student_pidm", *MONTH_FLAGS).distinct())


def _family(wh: Warehouse, since, as_of, months: DataFrame | None, keep, flags, measures) -> DataFrame:
    months = student_flags(wh, since, as_of) if months is None else months
    return months.filter(keep).select(*KEYS, "student_pidm", *flags).distinct().groupBy(*KEYS).agg(*measures)


def monthly_drops(wh: Warehouse, since, as_of, months: DataFrame | None = None) -> DataFrame:
    """Drops, returns from drop and the drop denominator per month and program.

    Only months with a return from drop or a retention-denominator flag are
    used, so a drop without either is not counted.
    """
    keep = (F.col("return_from_drop") == 1) | (F.col("student_month_retention_den") == 1)
    return _family(wh, since, as_of, months, keep,
                   ["return_from_drop", "drops", "student_month_retention_den"],
                   [F.sum("return_from_drop").cast("long").alias("n_drop_returns"),
                    F.sum("drops").cast("long").alias("n_drops"),
                    F.sum("student_month_retention_den").cast("long").alias("n_drop_denom")])


def monthly_retention(wh: Warehouse, since, as_of, months: DataFrame | None = None) -> DataFrame:
    """Term-to-term retention numerator and denominator per month and program."""
    return _family(wh, since, as_of, months, F.col("t2t_reten_denom") == 1,
                   ["t2t_reten_denom", "t2t_reten_numer"],
                   [F.sum("t2t_reten_numer").cast("long").alias("n_t2t_retains"),
                    F.sum("t2t_reten_denom").cast("long").alias("n_t2t_denom")])


def monthly_headcount(wh: Warehouse, since, as_of, months: DataFrame | None = None) -> DataFrame:
    """Active students, new starts and graduates per month and program."""
    keep = (F.col("active") == 1) | (F.col("new_start") == 1) | (F.col("grad") == 1)
    return _family(wh, since, as_of, months, keep, ["active", "new_start", "grad"],
                   [F.sum("active").cast("long").alias("n_actives"),
                    F.sum("new_start").cast("long").alias("n_newbies"),
                    F.sum("grad").cast("long").alias("n_grads")])


def monthly_on_time_progress(wh: Warehouse, since, as_of, months: DataFrame | None = None) -> DataFrame:
    """On-time progress numerator and denominator per month and program."""
    return _family(wh, since, as_of, months, F.col("term_otp").isNotNull(), ["term_otp"],
                   [F.count(F.lit(1)).alias("n_otp_denom"),
                    F.sum("term_otp").cast("long").alias("n_otp")])


def _families(wh: Warehouse, since, as_of) -> list[DataFrame]:
    months = materialize(student_flags(wh, since, as_of))
    return [plan(wh, since, as_of, months) for plan in
            (monthly_headcount, monthly_drops, monthly_retention, monthly_on_time_progress)]


def monthly_program_kpis(wh: Warehouse, since, as_of, families: list[DataFrame] | None = None) -> DataFrame:
    """Ten zero-filled monthly program measures, as appended to program history.

    The key set is the union of the four families' five-column keys.  Each
    family is matched on month, program and program version only, so a
    program seen under two colleges or levels fans out; a missing match
    gives zeros.  No rates are computed.
    """
    fams = families or _families(wh, since, as_of)
    keys = reduce(DataFrame.unionByName, [f.select(KEYS) for f in fams]).distinct()
    out = keys
    join_on = ["prev_month_end", "program_code", "program_version"]
    for fam in fams:
        names = [c for c in fam.columns if c.startswith("n_")]
        right = fam.select(*join_on, *names)
        out = out.join(right, join_on, "left")
    return out.select(*KEYS, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in MEASURES])


def monthly_program_kpis_full_key(wh: Warehouse, since, as_of,
                                  families: list[DataFrame] | None = None) -> DataFrame:
    """Monthly program measures with exactly one row per five-key combination.

    Families are matched on all five keys with NULL equal to NULL, so totals
    equal the families' totals.
    """
    fams = families or _families(wh, since, as_of)
    keys = reduce(DataFrame.unionByName, [f.select(KEYS) for f in fams]).distinct()
    out = keys
    for fam in fams:
        names = [c for c in fam.columns if c.startswith("n_")]
        right = fam.select(*[F.col(k).alias(f"r_{k}") for k in KEYS], *names)
        cond = reduce(lambda a, b: a & b, [out[k].eqNullSafe(right[f"r_{k}"]) for k in KEYS])
        out = out.join(right, cond, "left").drop(*[f"r_{k}" for k in KEYS])
    return out.select(*KEYS, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in MEASURES])


def program_kpi_rates(wh: Warehouse, since, as_of) -> DataFrame:
    """Retention, on-time progress and drop rates per month and program."""
    k = monthly_program_kpis_full_key(wh, since, as_of)
    return k.select(*KEYS,
                    safe_ratio("n_t2t_retains", "n_t2t_denom").alias("retention_rate"),
                    safe_ratio("n_otp", "n_otp_denom").alias("otp_rate"),
                    safe_ratio("n_drops", "n_drop_denom").alias("drop_rate"))


def active_students(wh: Warehouse, as_of) -> DataFrame:
    """Active students in running terms, with demographics, credits and term month.

    Students with ``active = 1`` whose term and month both end after
    ``as_of``, matched to the program catalog on their catalog term.
    """
    now = moment(as_of)
    rows = wh.student_month.filter(
        (F.col("active") == 1) & (as_moment("term_end_date") > now)
        & (as_moment("month_end_date") > now))
    catalog = wh.dimension(program_catalog(wh), "program_guide")
    joined = rows.join(catalog, ["program_code", "term_code_ctlg"], "inner")
    return joined.select(
        prev_month_end(as_of).alias("prev_month_end"), "college_code", "level_code",
        "program_code", "program_version", "term_code_ctlg", "prog_cus_required",
        "prog_cus_remaining", "student_pidm", "campus_description", "student_resi_state",
        collapse_marital_status("marital_status").alias("marital_status"), "gender", "age",
        "term_sequence", term_month(as_of, "term_start_date").alias("term_month"),
    ).distinct()


def term_retention_cohorts(wh: Warehouse) -> DataFrame:
    """Retention of each start-term cohort over its following terms.

    A student's cohort in a program is the term of their first term there;
    students without one form a cohort of their own.  Rows equal in student,
    program and month end are copies and count once.
    """
    student = ["student_pidm", "program_code"]
    rows = wh.student_month.select(*student, "month_end_date", "term_code", "term_sequence", "term_start_date",
                                   "t2t_reten_denom", "t2t_reten_numer").dropDuplicates([*student, "month_end_date"])
    first = F.struct(F.col("term_start_date").isNull(), "term_start_date", "term_code")
    starts = (wh.student_month.filter(F.col("term_sequence") == 1).groupBy(*student)
              .agg(F.min(first)["term_code"].alias("start_term_code")))
    counted = rows.filter(F.col("t2t_reten_denom") == 1)
    joined = counted.join(starts, [counted[k].eqNullSafe(starts[k]) for k in student], "left")
    retained = F.count(F.when(F.col("t2t_reten_numer") == 1, 1))
    return joined.groupBy("start_term_code", "term_sequence").agg(
        F.count(F.lit(1)).alias("n_t2t_denom"), retained.alias("n_t2t_retains"),
        (retained / F.count(F.lit(1))).alias("retention_rate"))


def audit_periods(wh: Warehouse, since, as_of, drops: DataFrame | None = None) -> DataFrame:
    """Month ends loaded by the drop measures, ascending with NULL last."""
    drops = drops if drops is not None else monthly_drops(wh, since, as_of)
    return drops.select("prev_month_end").distinct().orderBy(F.asc_nulls_last("prev_month_end"))


def kpi_totals(kpis: DataFrame, keys) -> DataFrame:
    """Sums of the rate numerators and denominators per ``keys``."""
    return kpis.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in (
        "n_t2t_retains", "n_t2t_denom", "n_otp", "n_otp_denom", "n_drops", "n_drop_denom")])




def approx_active_students_by_college(wh: Warehouse) -> DataFrame:
    """Estimated distinct active students per month end and college (exact for small groups)."""
    return approx_distinct_count(wh.student_month.filter(F.col("active") == 1),
                                 ["month_end_date", "college_code"], "student_pidm", "n_active")


# One summary of distinct students per month end and college, whatever their number.
SUMMARY_SCHEMA = "college_code string, n_active_rows bigint, students binary, month_end_date date"


def student_summaries(wh: Warehouse) -> DataFrame:
    """A mergeable sketch of the active students of each month end and college, NULL being a college of its own.

    Groups without active students are kept with an empty sketch, so that
    storing a month again replaces whatever it held before.
    """
    active = F.when(F.col("active") == 1, F.col("student_pidm"))
    return wh.student_month.groupBy("month_end_date", "college_code").agg(
        F.count(active).alias("n_active_rows"), F.hll_sketch_agg(active, SKETCH_BITS).alias("students"))


def active_students_any_period(summaries: DataFrame, first_month=None, last_month=None) -> DataFrame:
    """Estimated distinct active students of a range of month ends, per college and for all together.

    Sketches of :func:`student_summaries` are united, so a student counts once
    per row however many months they were active in, and no source row is read.
    Bounds are inclusive; without one the period is open on that side.
    """
    rows = summaries.filter("n_active_rows > 0")
    if first_month is not None:
        rows = rows.filter(F.col("month_end_date") >= day_of(first_month))
    if last_month is not None:
        rows = rows.filter(F.col("month_end_date") <= day_of(last_month))
    n_active = F.hll_sketch_estimate("students").cast("double").alias("n_active")
    colleges = rows.groupBy("college_code").agg(F.hll_union_agg("students").alias("students"))
    together = colleges.groupBy().agg(F.hll_union_agg("students").alias("students"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    return (colleges.select(F.lit("college").alias("scope"), "college_code", n_active)
            .unionByName(together.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("college_code"), n_active)))
