"""How long students stay in their programs, and how steadily they study."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.rules import day_of
from campuslens.operators.partitions import spread
from campuslens.sources.warehouse import Warehouse

ENROLMENT = ["student_pidm", "program_code", "term_code", "course_number", "term_start_date", "term_end_date"]
MONDAY = "1970-01-05"


def drop_survival_by_cohort(wh: Warehouse) -> DataFrame:
    """Share of each start-term cohort that has not dropped after each month (product-limit estimate).

    A student enters a program in their first month with ``new_start`` there
    and is followed to the first month with a drop or graduation, otherwise to
    the last month on record.  Those who leave without dropping count as at
    risk until then and no longer, so short observation doesn't look like
    staying.  Students without a new start are left out.
    """
    student = ["student_pidm", "program_code"]
    starts = F.min(F.when(F.col("new_start") == 1, F.struct("month_end_date", "term_code")))
    months = (wh.student_month.select(*student, "month_end_date", "term_code", "new_start", "drops", "grad")
              .withColumn("entry", starts.over(Window.partitionBy(*student)))
              .filter(F.col("month_end_date") >= F.col("entry.month_end_date")))
    stays = F.when(F.col("drops") == 1, 0).otherwise(1)  # a drop goes before a graduation in the same month
    left = F.min(F.when((F.col("drops") == 1) | (F.col("grad") == 1), F.struct("month_end_date", stays.alias("stays"))))
    followed = months.groupBy(*student, "entry").agg(left.alias("left"), F.max("month_end_date").alias("last"))

    def month_count(day: str) -> F.Column:
        return F.year(day) * 12 + F.month(day)

    followed = followed.withColumn("end", F.coalesce("left.month_end_date", "last")).select(
        F.col("entry.term_code").alias("start_term_code"),
        (month_count("end") - month_count("entry.month_end_date") + 1).cast("int").alias("month_number"),
        F.coalesce(1 - F.col("left.stays"), F.lit(0)).alias("dropped"))
    leaving = followed.groupBy("start_term_code", "month_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dropped").alias("n_dropped"))
    # months in which nobody leaves have a row too
    grid = leaving.groupBy("start_term_code").agg(F.max("month_number").alias("longest")).select(
        "start_term_code", F.explode(F.sequence(F.lit(1), "longest")).alias("month_number"))
    cells = grid.join(leaving, [grid[c].eqNullSafe(leaving[c]) for c in ("start_term_code", "month_number")], "left").select(
        grid["*"], F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
    cohort = Window.partitionBy("start_term_code")
    at_risk = F.sum("n").over(cohort.orderBy(F.desc("month_number")))
    kept = (1 - F.col("n_dropped") / F.col("n_at_risk")).cast("double")
    return cells.withColumn("n_at_risk", at_risk).withColumn("kept", kept).select(
        "start_term_code", "month_number", "n_at_risk", "n_dropped",
        F.product("kept").over(cohort.orderBy("month_number")).alias("survival"))


def study_streaks(wh: Warehouse, as_of) -> DataFrame:
    """Longest run of active weeks, longest pause and present pause of each enrolment.

    An enrolment is watched from its term's start to its end or ``as_of``,
    whichever comes first; a day is active if a unit was completed on it.
    Successive active days are compared in the order of time: a step of more
    than one week begins a new streak, and the days between are a pause.
    """
    course_keys, n_rows = ["student_pidm", "course_number"], max(wh.row_count("assessment_result"), wh.row_count("engagement"))
    assigned = wh.assessment_result.filter(F.col("course_assign") == 1).select(*ENROLMENT)
    terms = (spread(assigned, n_rows, *course_keys).distinct()
             .withColumn("until", F.least("term_end_date", day_of(as_of)))
             .filter("term_end_date is not null and term_start_date <= until"))
    done = (wh.engagement.filter((F.col("n_complete") > 0) & (F.col("calendar_date") <= day_of(as_of)))
            .select("student_pidm", "course_number", F.col("calendar_date").alias("day")))
    active = spread(done, n_rows, *course_keys).distinct()
    inside = F.col("day").between(F.col("term_start_date"), F.col("until"))
    course = (terms["student_pidm"] == active["student_pidm"]) & (terms["course_number"] == active["course_number"])
    days = terms.join(active, course & inside, "left").select(*[terms[c] for c in [*ENROLMENT, "until"]], "day")

    by_day = Window.partitionBy(*ENROLMENT).orderBy("day")
    week = F.floor(F.datediff("day", F.lit(MONDAY).cast("date")) / 7)
    days = days.withColumn("week", week).withColumn(
        "pause", F.datediff("day", F.coalesce(F.lag("day").over(by_day), F.date_sub("term_start_date", 1))) - 1)
    new_streak = F.coalesce(F.col("week") - F.lag("week").over(by_day) > 1, F.lit(False)).cast("int")
    streaks = (days.withColumn("new", new_streak).withColumn("streak", F.sum("new").over(by_day))
               .groupBy(*ENROLMENT, "until", "streak")
               .agg(F.count("day").alias("days"), (F.max("week") - F.min("week") + 1).alias("weeks"),
                    F.max("pause").alias("pause"), F.max("day").alias("last")))
    last = F.coalesce(F.max("last"), F.date_sub("term_start_date", 1))
    current = F.datediff("until", last)
    return streaks.groupBy(*ENROLMENT, "until").agg(
        F.sum("days").cast("int").alias("n_active_days"), F.coalesce(F.max("weeks"), F.lit(0)).cast("int").alias("longest_streak_weeks"),
        F.greatest(F.max("pause"), current).alias("longest_pause_days"), current.alias("current_pause_days")).drop("until")
