"""Course tickets: feedback cases and development issues in one schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.sources.warehouse import Warehouse

DEFAULT_FEEDBACK_PREFIX = "https://feedback.example/"
DEFAULT_ISSUE_PREFIX = "https://issues.example/"
TICKET_COLUMNS = ["tool", "ticket_link", "ticket_name", "end_date", "status", "assigned_to",
                  "type", "subtype", "pdev_team", "course_number"]
# Column types of the ticket table, in report order.
TICKET_SCHEMA = ("tool string, ticket_link string, ticket_name string, end_date date, status string, assigned_to string, "
                 "type string, subtype string, pdev_team string, course_number string")


def _link(prefix: str, ident) -> F.Column:
    # A missing id leaves just the prefix, as text concatenation that skips NULL.
    return F.concat(F.lit(prefix), F.coalesce(ident, F.lit("")))


def feedback_tickets(feedback: DataFrame, prefix: str = DEFAULT_FEEDBACK_PREFIX,
                     keep=()) -> DataFrame:
    """Feedback cases raised by program development about a course.

    ``keep`` names extra input columns carried through unchanged.
    """
    rows = feedback.filter((F.col("submitterrole__c") == "Program Development")
                           & F.col("coursename__c").isNotNull())
    return rows.select(
        F.lit("SF").alias("tool"), _link(prefix, F.substring("id", 1, 15)).alias("ticket_link"),
        F.col("name").alias("ticket_name"), F.to_date("dateclosed__c").alias("end_date"),
        F.col("status__c").alias("status"), F.col("queue__c").alias("assigned_to"),
        F.col("type__c").alias("type"), F.col("subtype__c").alias("subtype"),
        F.col("college__c").alias("pdev_team"), F.col("coursename__c").alias("course_number"),
        *keep)


def issue_tickets(issues: DataFrame, prefix: str = DEFAULT_ISSUE_PREFIX, keep=()) -> DataFrame:
    """Every course development issue; ``keep`` as in :func:`feedback_tickets`."""
    return issues.select(
        F.lit("JIRA").alias("tool"), _link(prefix, F.col("key")).alias("ticket_link"),
        F.col("key").alias("ticket_name"), F.to_date("full_release").alias("end_date"),
        "status", F.col("assignee").alias("assigned_to"),
        F.col("dev_project_type").alias("type"), F.lit(None).cast("string").alias("subtype"),
        F.col("college").alias("pdev_team"), F.col("course_code").alias("course_number"),
        *keep)


def unified_tickets(wh: Warehouse, feedback_prefix: str = DEFAULT_FEEDBACK_PREFIX,
                    issue_prefix: str = DEFAULT_ISSUE_PREFIX) -> DataFrame:
    """Feedback cases and development issues in one ticket schema, repeats kept."""
    return feedback_tickets(wh.feedback_ticket, feedback_prefix).unionByName(
        issue_tickets(wh.project_issue, issue_prefix))


def ticket_counts_by_course(wh: Warehouse, tickets: DataFrame | None = None) -> DataFrame:
    """Tickets per course and source, with the number still open."""
    tickets = tickets if tickets is not None else unified_tickets(wh)
    return tickets.groupBy("course_number", "tool").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("n_open"))


def course_outcomes_with_tickets(wh: Warehouse, outcomes: DataFrame,
                                 tickets: DataFrame | None = None) -> DataFrame:
    """End-of-term course outcomes next to each course's ticket volume."""
    tickets = tickets if tickets is not None else unified_tickets(wh)
    per_course = tickets.filter(F.col("course_number").isNotNull()).groupBy("course_number").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("n_open"))
    return (outcomes.join(per_course, ["course_number"], "left")
            .select(*outcomes.columns,
                    F.coalesce("n_tickets", F.lit(0)).alias("n_tickets"),
                    F.coalesce("n_open", F.lit(0)).alias("n_open")))
