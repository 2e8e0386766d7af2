"""Forecasts of how many students each course will have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.rules import day_of
from campuslens.operators.reuse import materialize
from campuslens.sources.warehouse import Warehouse

ORIENTATION = "ORA1"
START_MONTHS = 3  # new students are expected as in so many months before


def monthly_cohorts(wh: Warehouse) -> DataFrame:
    """Students per course, month and month of term, and how many of them are there in the next month too."""
    begun = F.to_date(F.col("term_code").cast("string"), "yyyyMM")
    rows = (wh.course_enrollment.filter(F.col("c_id") != ORIENTATION)
            .groupBy("c_id", "s_id", "month_end_date").agg(F.max(begun).alias("begun")))
    following = F.lead("month_end_date").over(Window.partitionBy("c_id", "s_id").orderBy("month_end_date"))
    stays = F.coalesce(following == F.last_day(F.add_months("month_end_date", 1)), F.lit(False)).cast("int")
    of_term = F.months_between("month_end_date", F.last_day("begun")).cast("int")
    return rows.withColumn("stays", stays).groupBy("c_id", "month_end_date", of_term.alias("month_of_term")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stays").alias("n_stay"))


def forecast_months(cohorts: DataFrame, months: list) -> DataFrame:
    """Expected students per course in each of ``months``, from earlier months alone.

    Those of the month before are expected to stay at the rate that students
    of their month of term have shown so far, over all courses; new ones are
    expected as on average of the last ``START_MONTHS`` months.  A course has
    a row if it had a student in any earlier month.
    """
    ahead = F.months_between("target", "month_end_date").cast("int")
    rows = (cohorts.withColumn("target", F.explode(F.array(*[F.lit(m).cast("date") for m in months])))
            .withColumn("ahead", ahead).filter("month_end_date < target"))
    known = F.col("ahead") >= 2  # whether they stayed is known by then
    rates = rows.groupBy("target", "month_of_term").agg(
        (F.sum(F.when(known, F.col("n_stay"))) / F.sum(F.when(known, F.col("n")))).alias("rate"))
    term = [rows[c].eqNullSafe(rates[c]) for c in ("target", "month_of_term")]
    rows = rows.join(rates, term, "left").select(rows["*"], F.coalesce("rate", F.lit(1.0)).alias("rate"))
    before = F.when(F.col("ahead") == 1, F.col("n"))
    begins = F.when((F.col("month_of_term") == 0) & (F.col("ahead") <= START_MONTHS), F.col("n"))
    total = [F.coalesce(F.sum(x), F.lit(0)) for x in (before, before * F.col("rate"), begins)]
    return rows.groupBy("c_id", F.col("target").alias("month_end_date")).agg(
        total[0].cast("bigint").alias("students_before"), (total[1] + total[2] / START_MONTHS).cast("double").alias("predicted_students"))


def course_enrollment_forecast(wh: Warehouse, month_end=None) -> tuple[DataFrame, DataFrame]:
    """Forecast of one month, by default the one after the last on record, and the method's error on the last twelve.

    The second table has the mean squared error of forecasting each of the
    last twelve months from the months before it, beside that of expecting
    the same students as in the month before.
    """
    cohorts = materialize(monthly_cohorts(wh))
    last = wh.course_enrollment.agg(F.max("month_end_date")).first()[0]
    if last is None:
        nothing = forecast_months(cohorts, ["1970-01-31"])
        return nothing, nothing.agg(F.lit(None).cast("double").alias("squared_error"), F.lit(None).cast("double").alias("repeated_error"))
    spark = cohorts.sparkSession
    target, *past = spark.range(1).select(*[F.last_day(F.add_months(F.lit(last), k)) for k in range(1, -12, -1)]).first()
    if month_end is not None:
        target = spark.range(1).select(day_of(month_end)).first()[0]
    actual = cohorts.groupBy("c_id", "month_end_date").agg(F.sum("n").alias("actual"))
    tested = forecast_months(cohorts, past).join(actual, ["c_id", "month_end_date"], "left").fillna(0, ["actual"])

    def squared(guess: str) -> F.Column:
        return F.avg(F.pow(F.col(guess) - F.col("actual"), F.lit(2)))

    return forecast_months(cohorts, [target]), tested.agg(
        squared("predicted_students").alias("squared_error"), squared("students_before").alias("repeated_error"))
