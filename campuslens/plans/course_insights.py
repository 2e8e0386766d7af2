"""Where courses need attention, whether fixes helped, and in which order students take them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.rules import as_moment, calendar_day, moment, recode_team, safe_ratio
from campuslens.operators.reuse import materialize
from campuslens.operators.topk import top_k
from campuslens.plans import status as statuses
from campuslens.plans import tickets
from campuslens.sources.warehouse import Warehouse

PATHS = "program_code string, path array<string>, n_students bigint, n_completed bigint"
EVER = "0001-01-01"  # a start of the reporting window that lets every closed term in


def most_dormant_courses(wh: Warehouse, as_of, k: int = 10) -> DataFrame:
    """The ``k`` courses of each development team with the most dormant enrolments at ``as_of``.

    An enrolment is a student in a term under way, whatever the program.  Of
    equally dormant courses the smaller one ranks first, then the first by
    name.  A course whose versions belong to several teams ranks in each.
    """
    status = statuses.daily_status_one_per_enrolment(wh, as_of).filter(as_moment("term_start_date") <= moment(as_of))
    courses = (status.groupBy("course_code", "student_pidm", "term_code")
               .agg(F.max((F.col("status") == "dormant").cast("int")).alias("dormant"))
               .groupBy("course_code").agg(F.count(F.lit(1)).alias("n_enrolments"), F.sum("dormant").alias("n_dormant")))
    teams = wh.dimension(wh.course_version.select(
        F.col("course_number").alias("course_code"), recode_team("college_code").alias("pdev_team")).distinct(), "course_version")
    ranked = top_k(courses.filter("n_dormant > 0").join(teams, "course_code"), ["pdev_team"],
                   [F.desc("n_dormant"), F.asc("n_enrolments"), F.asc("course_code")], k)
    return ranked.select("pdev_team", "rank", "course_code", "n_enrolments", "n_dormant",
                         safe_ratio("n_dormant", "n_enrolments").alias("dormant_share"))


def _closed_enrolments(wh: Warehouse, as_of, key) -> DataFrame:
    """Enrolments of all terms that ended by ``as_of``, and whether any of their status rows is completed."""
    return (statuses.closed_term_status(wh, EVER, as_of).filter("term_start_date is not null").groupBy(*key)
            .agg(F.max((F.col("status") == "completed").cast("int")).alias("completed")))


def course_outcomes_by_fix(wh: Warehouse, as_of) -> DataFrame:
    """Completion of each course by the last ticket closed before its students began.

    Enrolments are first counted per course and start date.  These counts and
    the closing dates of tickets then form one timeline per course, along
    which the latest closing date is carried forward, so that each enrolment
    belongs to exactly one fix or, at first, to none.
    """
    key = ["student_pidm", "program_code", "term_code", "course_number", "term_start_date"]
    starts = (_closed_enrolments(wh, as_of, key).groupBy("course_number", F.col("term_start_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("completed").alias("done")))
    fixes = (tickets.unified_tickets(wh).select("course_number", calendar_day("end_date").alias("day")).dropna().distinct()
             .withColumn("fix", F.col("day")))
    timeline = starts.unionByName(fixes, allowMissingColumns=True)
    earlier = Window.partitionBy("course_number").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_fix = (timeline.withColumn("last_fix_date", F.max("fix").over(earlier)).filter("n is not null")
              .groupBy("course_number", "last_fix_date")
              .agg(F.sum("n").alias("n_enrolments"), F.sum("done").alias("n_completed"))
              .withColumn("completed_share", safe_ratio("n_completed", "n_enrolments")))
    before = F.lag("completed_share").over(Window.partitionBy("course_number").orderBy(F.asc_nulls_first("last_fix_date")))
    return by_fix.withColumn("share_change", F.col("completed_share") - before)


def course_paths(wh: Warehouse, as_of, min_percent: float = 5, min_students: int = 5) -> DataFrame:
    """The orders in which many students of a program take its courses, and how many completed all of a path.

    A path counts if at least ``min_students`` students follow it and these
    are at least ``min_percent`` percent of the program's; see :func:`frequent_paths`.
    """
    key = ["student_pidm", "program_code", "course_number", "term_start_date"]
    return frequent_paths(_closed_enrolments(wh, as_of, key), min_percent, min_students)


def frequent_paths(enrolments: DataFrame, min_percent: float, min_students: int) -> DataFrame:
    """Ordered course lists that many students of a program follow, each course begun later than the one before.

    Paths grow by one course a round.  Every part of a common path is common
    itself, so a path is only extended by courses that form a common pair
    with its last one, and rounds end when no longer path has enough
    followers.  A round keeps one row per student and path, with the earliest
    date on which the student can have begun its last course.
    """
    taken = materialize(enrolments)
    students = taken.groupBy("program_code").agg(F.countDistinct("student_pidm").alias("n"))
    least = materialize(students.select("program_code", F.greatest(
        F.lit(min_students), F.ceil(F.col("n") * F.lit(min_percent) / 100)).alias("least")))
    courses = taken.groupBy("student_pidm", "program_code", "course_number").agg(
        F.max("completed").alias("done"), F.sort_array(F.collect_set("term_start_date")).alias("starts"))

    def common(followers: DataFrame) -> DataFrame:
        counts = followers.groupBy("program_code", "path").agg(
            F.count(F.lit(1)).alias("n_students"), F.sum("done").alias("n_completed"))
        return materialize(counts.join(least, "program_code").filter("n_students >= least").drop("least"))

    followers = courses.select("student_pidm", "program_code", F.array("course_number").alias("path"), "done",
                               F.col("starts")[0].alias("reached"))
    singles = common(followers)
    steps = materialize(courses.join(singles.select("program_code", F.col("path")[0].alias("course_number")),
                                     ["program_code", "course_number"], "left_semi")
                        .select("student_pidm", "program_code", F.col("course_number").alias("next"),
                                F.col("done").alias("next_done"), "starts"))
    followers = followers.join(singles, ["program_code", "path"], "left_semi")
    paths, pairs = taken.sparkSession.createDataFrame([], PATHS), None
    while True:
        later = F.array_min(F.filter("starts", lambda day: day > F.col("reached")))
        longer = (followers.join(steps, ["student_pidm", "program_code"]).filter(~F.array_contains("path", F.col("next")))
                  .withColumn("reached", later).filter("reached is not null"))
        if pairs is not None:
            longer = longer.withColumn("pair", F.array(F.element_at("path", -1), "next")).join(pairs, ["program_code", "pair"], "left_semi")
        longer = materialize(longer.select("student_pidm", "program_code", F.concat("path", F.array("next")).alias("path"),
                                           F.least("done", "next_done").alias("done"), "reached"))
        kept = common(longer)
        if kept.isEmpty():
            return paths.withColumn("completed_share", safe_ratio("n_completed", "n_students"))
        paths = paths.unionByName(kept)
        pairs = pairs or kept.withColumnRenamed("path", "pair")
        followers = longer.join(kept, ["program_code", "path"], "left_semi")
