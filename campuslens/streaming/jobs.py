"""Streaming jobs over the activity and ticket landing folders.

All jobs run with an ``availableNow`` trigger by default (process what has
landed, then stop), which suits scheduled runs; pass ``trigger`` to keep a
query running.  Results are read back with the ``current_*`` functions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.rules import moment_text
from campuslens.plans import roster as rosters
from campuslens.plans import signals
from campuslens.plans import status as statuses
from campuslens.plans import tickets
from campuslens.sources.sinks import replace_table, table_complete
from campuslens.sources.warehouse import Warehouse
from campuslens.streaming.feeds import latest_by_key, read_changelog, read_feed, run_until_caught_up, write_batch

# State is kept on disk, as it has every key that ever arrived; counting its keys would look each one up again.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
UNIT_KEYS = ["student_pidm", "course_number", "calendar_date"]
RETURN_KEYS = ["student_pidm", "assessment_code"]
TICKET_KEYS = ["tool", "ticket_name"]
UNIT_TOTALS = "student_pidm bigint, course_number string, calendar_date date, n_rows bigint, units bigint"
TASK_RETURNS = "student_pidm bigint, assessment_code string, n_returned bigint, first_returned timestamp_ntz"


def _start(stream, out: str, name: str, sink, mode: str = "append", trigger=None):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", os.path.join(out, "_checkpoints", name)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# Running unit totals -----------------------------------------------------

def engagement_stream_units(spark: SparkSession, landing: str, out: str,
                            max_files_per_trigger: int | None = None, trigger=None) -> DataFrame:
    """Running rows and units per student, course and day, late rows included.

    A streaming aggregation without a watermark: no row is ever dropped for
    arriving late, and the aggregation state (one entry per key) lives in the
    checkpoint.  Each micro-batch emits the updated totals of the keys it
    touched; readers take each key's newest totals.
    """
    # Dealt by key ahead of the sums, so that no task groups whole files; as many parts as the state has.
    rows = read_feed(spark, landing, "engagement", max_files_per_trigger).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *UNIT_KEYS)
    totals = rows.groupBy(*UNIT_KEYS).agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.sum("n_complete").alias("units"))
    changes = os.path.join(out, "unit_totals")
    query = _start(totals, out, "unit_totals",
                   lambda df, bid: write_batch(df, changes, bid), "update", trigger)
    if trigger is None:
        run_until_caught_up(query)
    return current_unit_totals(spark, out)


def current_unit_totals(spark: SparkSession, out: str) -> DataFrame:
    """Newest running totals per student, course and day."""
    return latest_by_key(read_changelog(spark, os.path.join(out, "unit_totals"), UNIT_TOTALS), UNIT_KEYS,
                         ["n_rows", "units"])


# Returned tasks ----------------------------------------------------------

def task_stream_returns(spark: SparkSession, landing: str, out: str,
                        max_files_per_trigger: int | None = None, trigger=None) -> DataFrame:
    """Returned task submissions per student and assessment; re-sent rows count once.

    Submissions are de-duplicated on their action id (a re-sent row is an
    exact copy), then counted with the earliest submission time.
    """
    rows = read_feed(spark, landing, "task_submission", max_files_per_trigger)
    returned = (rows.filter(F.col("task_returned_counter") == 1)
                .dropDuplicates(["actionlogid"])
                .groupBy(*RETURN_KEYS)
                .agg(F.count(F.lit(1)).alias("n_returned"),
                     F.min("task_submit_date").alias("first_returned")))
    changes = os.path.join(out, "task_returns")
    query = _start(returned, out, "task_returns",
                   lambda df, bid: write_batch(df, changes, bid), "update", trigger)
    if trigger is None:
        run_until_caught_up(query)
    return current_task_returns(spark, out)


def current_task_returns(spark: SparkSession, out: str) -> DataFrame:
    """Newest returned-task counts per student and assessment."""
    return latest_by_key(read_changelog(spark, os.path.join(out, "task_returns"), TASK_RETURNS), RETURN_KEYS,
                         ["n_returned", "first_returned"])


# Current tickets ---------------------------------------------------------

def ticket_stream_current(spark: SparkSession, landing: str, out: str,
                          feedback_prefix: str = tickets.DEFAULT_FEEDBACK_PREFIX,
                          issue_prefix: str = tickets.DEFAULT_ISSUE_PREFIX,
                          max_files_per_trigger: int | None = None, trigger=None) -> DataFrame:
    """One current row per ticket from both feeds; the last arrival wins.

    Each micro-batch keeps, per (tool, ticket name), the row that arrived
    last in it; readers take the newest batch's row per ticket.
    """
    fb_rows = read_feed(spark, landing, "feedback_ticket", max_files_per_trigger)
    is_rows = read_feed(spark, landing, "project_issue", max_files_per_trigger)
    feedback = tickets.feedback_tickets(fb_rows, feedback_prefix, keep=["arrival"])
    issues = tickets.issue_tickets(is_rows, issue_prefix, keep=["arrival"])
    values = [c for c in tickets.TICKET_COLUMNS if c not in TICKET_KEYS]
    changes = os.path.join(out, "tickets")

    def sink(df, bid):
        last = df.groupBy(*TICKET_KEYS).agg(F.max_by(F.struct(*values), "arrival").alias("v"))
        write_batch(last.select(*TICKET_KEYS, *[F.col(f"v.{c}").alias(c) for c in values]),
                    changes, bid)

    query = _start(feedback.unionByName(issues), out, "tickets", sink, "append", trigger)
    if trigger is None:
        run_until_caught_up(query)
    return current_tickets(spark, out)


def current_tickets(spark: SparkSession, out: str) -> DataFrame:
    """The current row of every ticket, in the unified ticket schema."""
    values = [c for c in tickets.TICKET_COLUMNS if c not in TICKET_KEYS]
    latest = latest_by_key(read_changelog(spark, os.path.join(out, "tickets"), tickets.TICKET_SCHEMA), TICKET_KEYS, values)
    return latest.select(tickets.TICKET_COLUMNS)


# Enrolment statuses ------------------------------------------------------

COURSE_STATUSES = "course_statuses"
ACTIVITY_FEEDS = ("engagement", "objective_attempt", "task_submission")
TERM_DATES = "term_start_date: date, term_end_date: date"
COURSE_ACTIVITY = (f"student_pidm bigint, course_number string, units bigint, terms array<struct<{TERM_DATES}>>, "
                   f"tests array<struct<assessment_code: string, {TERM_DATES}>>, task_atmpt int")


def activity_stream_status(wh: Warehouse, landing: str, as_of, out: str,
                           max_files_per_trigger: int | None = None, trigger=None) -> DataFrame:
    """Keep enrolment statuses at ``as_of`` current as activity arrives.

    The roster is fixed for the run and written once; a restart in the same
    folder must name the same ``as_of``.  Statuses before any activity are
    written as batch -1.  The stream's state sums up the activity of each
    student's course as far as it decides a status, so a micro-batch reads no
    earlier rows: it adds what is new, recomputes the statuses of the courses
    it touched, and writes them as that batch's status rows.  A course's
    current statuses are those of the newest batch that touched it, so late
    rows update statuses and a replayed batch rewrites only its own output.
    """
    spark = wh.spark
    roster_path = os.path.join(out, "roster")
    activity_path = os.path.join(out, "course_activity")
    status_path = os.path.join(out, COURSE_STATUSES)
    if not table_complete(spark, roster_path):
        replace_table(rosters.active_roster(wh, as_of).withColumn("as_of", F.lit(moment_text(as_of))), roster_path)
    roster = spark.read.parquet(roster_path)
    first = roster.select("as_of").first()
    if first and first[0] != moment_text(as_of):
        raise ValueError(f"{out} holds statuses at {first[0]}, not at {moment_text(as_of)}")
    roster = roster.drop("as_of")
    if not table_complete(spark, os.path.join(status_path, "batch_id=-1")):
        nothing = spark.createDataFrame([], COURSE_ACTIVITY)
        write_batch(statuses.status_of_roster(roster, wh, as_of, signals.signals_of_activity(roster, nothing, "left")), status_path, -1)
    feeds = {name: read_feed(spark, landing, name, max_files_per_trigger) for name in ACTIVITY_FEEDS}
    totals = signals.activity_totals(signals.matched_activity(roster, feeds))

    def sink(batch: DataFrame, bid: int):
        write_batch(batch, activity_path, bid)  # once, as reading the batch again would run the stream again
        activity = spark.read.schema(COURSE_ACTIVITY).parquet(os.path.join(activity_path, f"batch_id={bid}"))
        changed = roster.join(activity.select(*signals.SC), signals.SC, "left_semi")
        write_batch(statuses.status_of_roster(changed, wh, as_of, signals.signals_of_activity(changed, activity)), status_path, bid)

    query = _start(totals, out, COURSE_STATUSES, sink, "update", trigger)
    if trigger is None:
        run_until_caught_up(query)
    return current_statuses(spark, out)


def current_statuses(spark: SparkSession, out: str) -> DataFrame:
    """The statuses of each student's course from the newest batch that touched it."""
    changes = spark.read.parquet(os.path.join(out, COURSE_STATUSES))
    newest = changes.groupBy("student_pidm", "course_code").agg(F.max("batch_id").alias("batch_id"))
    return changes.join(newest, ["student_pidm", "course_code", "batch_id"], "left_semi") \
        .select(statuses.DAILY_STATUS_COLUMNS)
