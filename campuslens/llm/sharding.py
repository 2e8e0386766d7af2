"""Sharding of documents by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jumps after which the search for a shard ends.  The number of jumps has a
# mean of the logarithm of the number of shards, so even a million shards
# practically never take so many; a key cut off there keeps its shard as
# shards are appended, like any other.
MOST_JUMPS = 64
SLOT_ROWS = 50_000  # about so many rows of a shard are numbered by one task


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard, from 0, that ``key`` (a 64-bit hash) has among ``n_shards``.

    From shard ``b`` a key jumps to ``floor((b + 1) / r)``, where ``r`` in
    (0, 1] is drawn from the key and ``b``, until it would leave the range.
    When a shard is appended, a key either stays or moves into the new one.
    """

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["to"]), 11) + 1) / F.lit(float(2**53))
        to = F.least(F.floor((state["to"] + 1) / draw), F.lit(n_shards).cast("bigint"))
        return F.when(state["to"] < n_shards, F.struct(state["to"].alias("at"), to.alias("to"))).otherwise(state)

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("to"))
    steps = F.sequence(F.lit(0), F.lit(min(n_shards, MOST_JUMPS)))
    return F.aggregate(steps, first, jump, lambda state: state["at"].cast("int"))


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to ``n_shards`` shards by their id alone.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16 for the record's
    frame), ``text_crc32``, ``shard``, ``slot`` (the document's position in
    its shard, gapless from 0) and ``grown_shard``, its shard if one more is
    appended.  Only these columns are shuffled, never texts.

    A NULL text counts as empty.  Rows with the same id share a shard, and all
    rows without an id form one such group.  Within a part of a shard slots
    follow id, checksum and size.  An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.xxhash64(F.col(id_col).cast("bigint"))
    rows = docs.select(F.col(id_col), (F.octet_length(content) + 16).cast("bigint").alias("size"),
                       F.crc32(content).alias("text_crc32"), key.alias("key"))
    rows = rows.withColumn("shard", jump_shard(F.col("key"), n_shards)).withColumn(
        "grown_shard", jump_shard(F.col("key"), n_shards + 1))
    # a shard is numbered in parts of bounded size, each of which starts where the one before ends
    parts = 1 + docs.count() // (n_shards * SLOT_ROWS)
    part = F.pmod(F.xxhash64(id_col, "text_crc32", "size"), F.lit(parts)).alias("part")
    rows = rows.select("*", part)
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "part").orderBy(id_col, "text_crc32", "size")
    return (rows.withColumn("rank", F.row_number().over(order)).join(starts, ["shard", "part"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"),
                    "grown_shard"))
