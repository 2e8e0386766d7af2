"""Early warning: how likely running enrolments are to be completed, learned from closed terms."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.rules import as_moment, day_of, moment
from campuslens.operators.reuse import materialize
from campuslens.plans import status as statuses
from campuslens.sources.warehouse import Warehouse

KEY = ["student_pidm", "program_code", "term_code", "course_code"]
COUNTS = ["units", "active_days", "preassessments", "assessments", "returned_tasks"]
FEATURES = ["age", "idle_days", *COUNTS]
EVER = "0001-01-01"
HELD_OUT_PERCENT = 20
TREES, DEPTH, LEAST_ROWS = 40, 7, 25  # leaves of few rows would give extreme shares


class RiskReport(NamedTuple):
    """Scores of running enrolments, and how the model did on students that it never saw."""

    scores: DataFrame
    evaluation: DataFrame
    calibration: DataFrame


def daily_progress(wh: Warehouse, as_of) -> DataFrame:
    """Activity up to ``as_of`` with its student, course and day, from all three feeds; repeated rows count once.

    A day may have several rows, to be summed up: one for its units, and one
    for each attempt and returned task.
    """
    courses = wh.dimension(wh.course_version.select(
        "assessment_code", F.col("course_number").alias("course_code"),
        F.coalesce(F.col("assessment_sub_type").startswith("Pre"), F.lit(False)).alias("pre")).distinct(), "course_version")
    day, key = F.col("day"), ["student_pidm", "course_code", "day"]
    units = (wh.engagement.filter((F.col("calendar_date") <= day_of(as_of)) & (F.col("n_complete") != 0))
             .repartition("student_pidm", "course_number").distinct()
             .groupBy("student_pidm", F.col("course_number").alias("course_code"), F.col("calendar_date").alias("day"))
             .agg(F.sum("n_complete").alias("units")).filter("units > 0").withColumn("active_days", F.lit(1)))
    tests = (wh.objective_attempt.select("student_pidm", "assessment_code", "assess_attempt_id", F.col("assess_date").alias("day"))
             .filter(day <= day_of(as_of)).distinct().join(courses, "assessment_code")
             .select(*key, F.col("pre").cast("int").alias("preassessments"), (~F.col("pre")).cast("int").alias("assessments")))
    tasks = (wh.task_submission.filter((F.col("task_returned_counter") == 1) & (as_moment("task_submit_date") <= moment(as_of)))
             .select("student_pidm", "assessment_code", "actionlogid", F.to_date("task_submit_date").alias("day")).distinct()
             .join(courses.drop("pre").distinct(), "assessment_code").select(*key, F.lit(1).alias("returned_tasks")))
    return units.unionByName(tests, allowMissingColumns=True).unionByName(tasks, allowMissingColumns=True)


def progress_at_age(enrolments: DataFrame, progress: DataFrame, ages: list[int] | None = None) -> DataFrame:
    """``enrolments`` with what each had done by day ``age`` of its term, and the days since it was last active.

    With ``ages``, each enrolment gets a row for every one of them.  It still
    meets its activity only once: all ages are summed up side by side.
    """
    e, p = enrolments, progress
    looks = [F.col("age")] if ages is None else [F.lit(a) for a in ages]
    latest = F.date_add(e["term_start_date"], F.greatest(*looks) if len(looks) > 1 else looks[0])
    same = (e["student_pidm"] == p["student_pidm"]) & (e["course_code"] == p["course_code"])
    seen = e.join(p, same & p["day"].between(e["term_start_date"], latest), "left").select(
        e["*"], p["day"], F.datediff(p["day"], e["term_start_date"]).alias("on"), *[p[c] for c in COUNTS])

    def look(age: Column) -> Column:
        by_then = F.col("on") <= age
        idle = age - F.coalesce(F.max(F.when(by_then, F.col("on"))), F.lit(-1))
        return F.struct(age.alias("age"), idle.alias("idle_days"),
                        *[F.coalesce(F.sum(F.when(by_then, F.col(c))), F.lit(0)).alias(c) for c in COUNTS])

    kept = [c for c in e.columns if c != "age"]
    return seen.groupBy(*e.columns).agg(F.array(*map(look, looks)).alias("looks")).select(*kept, F.inline("looks"))


def _weighted(value: Column) -> Column:
    """The mean of ``value`` over rows that stand for ``n`` each."""
    return F.sum(value * F.col("n")) / F.sum("n")


def _error(rows: DataFrame, students: DataFrame, share: float) -> DataFrame:
    """Mean squared error of the probabilities, beside that of giving everyone the training share."""
    def squared(guess: Column) -> Column:
        return _weighted(F.pow(F.col("label") - guess, F.lit(2)))

    errors = rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_enrolment_ages"),
                      squared(F.col("completion_probability")).alias("squared_error"), squared(F.lit(share)).alias("baseline_error"))
    return students.agg(F.countDistinct("student_pidm").alias("n_students")).crossJoin(errors)


def course_completion_risk(wh: Warehouse, as_of) -> RiskReport:
    """Probability that each enrolment under way at ``as_of`` will be completed by the end of its term.

    The model learns from all closed terms how progress by a certain day of
    the term relates to completion.  Each closed enrolment is looked at on
    every day of its term that some running term has reached by now, with
    the activity up to that day alone, so both kinds are compared at equal
    age.  No assessment result is an input.  A forest of small trees gives
    shares of completed enrolments among similar ones as probabilities.  It
    learns from each different progress once, weighted by the number of
    enrolments that had made it: there are far fewer of these than enrolments,
    and their number grows more slowly.

    One in five students is held out, with all their enrolments: their error,
    the baseline's, and predicted beside observed shares are part of the
    report.  Without closed terms every probability is 0.5; if these agree on
    one outcome, it is their share.
    """
    age = F.datediff(day_of(as_of), F.to_date("term_start_date"))
    running = materialize(statuses.daily_status(wh, as_of).filter(as_moment("term_start_date") <= moment(as_of))
                          .groupBy(*KEY).agg(F.max(F.coalesce((F.col("completed") == 1).cast("int"), F.lit(0))).alias("completed"),
                                             F.min("term_start_date").alias("term_start_date")).withColumn("age", age))
    ages = running.select(F.sort_array(F.collect_set("age"))).first()[0]  # terms begin on few days, so these are few
    held_out = F.pmod(F.xxhash64("student_pidm"), F.lit(100)) < HELD_OUT_PERCENT
    closed = (statuses.closed_term_status(wh, EVER, as_of).withColumnRenamed("course_number", "course_code")
              .filter("term_start_date is not null").groupBy(*KEY, "term_start_date")
              .agg(F.max(F.coalesce((F.col("completed") == 1).cast("int"), F.lit(0))).alias("label")).withColumn("held_out", held_out))
    closed = materialize(closed if ages else closed.limit(0))  # nobody is at an age to learn about
    progress = materialize(daily_progress(wh, as_of))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = materialize(assemble.transform(progress_at_age(closed, progress, ages or [0])
                                           .groupBy("held_out", "label", *FEATURES).agg(F.count(F.lit(1)).alias("n"))))
    training = known.filter("not held_out")
    n, share = training.agg(F.sum("n"), _weighted(F.col("label"))).first()
    recent = progress.filter(F.col("day") >= F.date_sub(day_of(as_of), max(ages, default=0)))  # since the first running term began
    now = assemble.transform(progress_at_age(running, recent))

    if n and 0 < share < 1:
        # Trees differ by the features that they may split on; drawing rows would drop a common progress as a whole.
        model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minWeightFractionPerNode=min(LEAST_ROWS / n, 0.49),
                                       weightCol="n", bootstrap=False, seed=1).fit(training)

        def rate(rows: DataFrame) -> DataFrame:
            return model.transform(rows).withColumn("completion_probability", vector_to_array("probability")[1])
    else:
        share = 0.5 if not n else share

        def rate(rows: DataFrame) -> DataFrame:
            return rows.withColumn("completion_probability", F.lit(float(share)))

    tested = materialize(rate(known.filter("held_out")).select("n", "label", "completion_probability"))
    tenth = F.least(F.floor(F.col("completion_probability") * 10), F.lit(9)).cast("int").alias("tenth")
    calibration = tested.groupBy(tenth).agg(F.sum("n").alias("n"), _weighted(F.col("completion_probability")).alias("predicted_share"),
                                            _weighted(F.col("label")).alias("completed_share"))
    return RiskReport(rate(now).select(*KEY, "completed", "completion_probability"),
                      _error(tested, closed.filter("held_out"), share), calibration)
