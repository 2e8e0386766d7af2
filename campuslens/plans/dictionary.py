"""Column dictionary audits over the warehouse's column catalog.

The catalog has one row per owner, table and column with its comment (NULL
when undocumented).  Comments compare exactly: case and trailing spaces make
two comments distinct, and an empty comment counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.sources.warehouse import Warehouse

CATALOG_COLUMNS = ["owner", "table_name", "column_name", "comments", "object_type"]
CANDIDATE_COLUMNS = ["table_name", "column_name", "comments", "comments_stored"]


def dictionary_search(wh: Warehouse, owner: str | None = None, pattern: str | None = None,
                      documented: bool | None = None) -> DataFrame:
    """Catalog rows by owner, SQL LIKE pattern over the column name, and documentation."""
    rows = wh.column_catalog
    if owner is not None:
        rows = rows.filter(F.col("owner") == owner)
    if pattern is not None:
        rows = rows.filter(F.col("column_name").like(pattern))
    if documented is True:
        rows = rows.filter(F.col("comments").isNotNull())
    elif documented is False:
        rows = rows.filter(F.col("comments").isNull())
    return rows.select(CATALOG_COLUMNS)


def comment_variety(wh: Warehouse) -> DataFrame:
    """Per column name: number of distinct comments and one of them."""
    return (wh.column_catalog.filter(F.col("comments").isNotNull())
            .groupBy("column_name")
            .agg(F.countDistinct("comments").alias("n_comments"),
                 F.max("comments").alias("comments_stored")))


def dictionary_fill_candidates(wh: Warehouse) -> DataFrame:
    """Proposed comments for undocumented columns whose name has one comment elsewhere.

    Matching ignores owner and object type; a name with no comment or with
    several distinct comments proposes nothing.
    """
    single = comment_variety(wh).filter(F.col("n_comments") == 1).drop("n_comments")
    missing = wh.column_catalog.filter(F.col("comments").isNull())
    return missing.join(single, ["column_name"], "inner").select(
        "table_name", "column_name", F.lit(None).cast("string").alias("comments"),
        "comments_stored")


def dictionary_conflicts(wh: Warehouse) -> DataFrame:
    """Every catalog row of column names with two or more distinct comments.

    Undocumented rows of such names are included.  Ordered for review by
    column name, then comment with NULL last.
    """
    conflicting = comment_variety(wh).filter(F.col("n_comments") >= 2).select("column_name")
    rows = wh.column_catalog.join(conflicting, ["column_name"], "left_semi")
    return rows.select(CATALOG_COLUMNS).orderBy(F.asc("column_name"), F.asc_nulls_last("comments"))


def dictionary_all_candidates(wh: Warehouse, pattern: str | None = None,
                              exclude=()) -> DataFrame:
    """Every stored comment that could fill an undocumented base-table column.

    Base tables are table names with a ``TABLE`` row under some owner.  Owners
    are not matched, so each candidate repeats once for every owner with such
    a row and every catalog row, of any owner, of the table and column.
    Ambiguous names list all their distinct comments.
    """
    catalog = wh.column_catalog
    tables = catalog.filter(F.col("object_type") == "TABLE").select("owner", "table_name") \
        .distinct().select("table_name")
    missing = catalog
    if pattern is not None:
        missing = missing.filter(F.col("column_name").like(pattern))
    if exclude:
        missing = missing.filter(~F.col("column_name").isin(list(exclude)))
    # one row per table and column, repeated for each pair of an undocumented and any catalog row of it
    missing = missing.groupBy("table_name", "column_name").agg(
        ((F.count(F.lit(1)) - F.count("comments")) * F.count(F.lit(1))).alias("times"))
    missing = missing.withColumn("time", F.explode(F.sequence(F.lit(1), F.nullif("times", F.lit(0)))))
    stored = (catalog.filter(F.col("comments").isNotNull())
              .select("column_name", F.col("comments").alias("comments_stored")).distinct())
    return (missing.join(tables, ["table_name"], "inner")
            .join(stored, ["column_name"], "inner")
            .select("table_name", "column_name", F.lit(None).cast("string").alias("comments"),
                    "comments_stored"))


def dictionary_merge_proposals(wh: Warehouse) -> DataFrame:
    """One comment for each name whose conflicting comments differ only in case or white space.

    The comment that most catalog rows carry is proposed, the first in binary
    order if several do.  Names with comments of different meaning get none
    and need a review.  Nothing is applied.
    """
    tidy = F.lower(F.trim(F.regexp_replace("comments", r"[ \t\r\n]+", " ")))
    comments = wh.column_catalog.groupBy("column_name", "comments").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("comments").isNotNull()
    names = comments.groupBy("column_name").agg(
        F.count("comments").alias("n_comments"), F.countDistinct(tidy).alias("n_meanings"), F.sum("n").alias("rows"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "comments"))).alias("master")).filter("n_comments >= 2")
    agreed = F.col("n_meanings") == 1
    return names.select("column_name", "n_comments", "n_meanings", F.when(agreed, F.col("master.comments")).alias("master_comment"),
                        F.when(agreed, F.col("rows") + F.col("master.n")).otherwise(0).alias("n_rows_changed"))


def _segments(size: F.Column, parts: int, part: F.Column) -> tuple[F.Column, F.Column]:
    """Start (from 0) and length of one of ``parts`` segments of a name of ``size`` characters."""
    short = F.floor(size / parts).cast("int")
    longer = size - short * parts  # so many segments, the last ones, have one more character
    return part * short + F.greatest(part - (parts - longer), F.lit(0)), short + (part >= parts - longer).cast("int")


def dictionary_similar_names(wh: Warehouse, max_edits: int = 2) -> DataFrame:
    """Documented names within ``max_edits`` edits of each name that has undocumented columns.

    A name is cut into one segment more than there may be edits.  At least
    one of them then stands unchanged in every similar name, moved by no more
    than ``max_edits`` characters, so names are joined on segments and only
    pairs that share one are compared.
    """
    parts = max_edits + 1
    single = comment_variety(wh).filter("n_comments = 1").select(F.col("column_name").alias("similar_name"), "comments_stored")
    missing = wh.column_catalog.filter("comments is null").groupBy("column_name").agg(F.count(F.lit(1)).alias("n_undocumented"))

    size = F.length("similar_name")
    start, length = _segments(size, parts, F.col("part"))
    stored = (single.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
              .select("similar_name", "part", size.alias("size"), F.substring("similar_name", start + 1, length).alias("segment")))

    around = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    start, length = _segments(F.col("size"), parts, F.col("part"))
    at = start + F.col("shift")
    sought = (missing.select("column_name", F.explode(F.transform(around, lambda d: F.length("column_name") + d)).alias("size"))
              .filter("size > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
              .withColumn("shift", F.explode(around)).filter((at >= 0) & (at + length <= F.length("column_name")))
              .select("column_name", "size", "part", F.substring("column_name", at + 1, length).alias("segment")).distinct())
    pairs = sought.join(stored, ["size", "part", "segment"]).filter("column_name <> similar_name").select(
        "column_name", "similar_name").distinct()
    edits = F.levenshtein("column_name", "similar_name", max_edits)  # -1 beyond
    return (pairs.withColumn("edits", edits).filter("edits >= 0").join(missing, "column_name").join(single, "similar_name")
            .select("column_name", "similar_name", "edits", "n_undocumented", "comments_stored"))


def column_comments(wh: Warehouse, source: DataFrame) -> DataFrame:
    """The unambiguous catalog comment for each column of ``source``, in column order.

    A column takes the single distinct comment carried by catalog rows named
    like it in upper case, or NULL when there is none or several.
    """
    spark = wh.spark
    names = spark.createDataFrame(
        [(i, name, name.upper()) for i, name in enumerate(source.columns)],
        "position int, column_name string, catalog_name string")
    single = comment_variety(wh).filter(F.col("n_comments") == 1).select(
        F.col("column_name").alias("catalog_name"), F.col("comments_stored").alias("comment"))
    return (names.join(single, ["catalog_name"], "left")
            .orderBy("position").select("column_name", "comment"))


def dictionary_coverage(wh: Warehouse) -> DataFrame:
    """Share of catalog columns with a comment, per owner and object type."""
    out = wh.column_catalog.groupBy("owner", "object_type").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count("comments").alias("n_documented"))
    return out.withColumn("documented_share",
                          F.col("n_documented").cast("double") / F.col("n_columns").cast("double"))
