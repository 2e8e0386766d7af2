"""Merkle manifests of data sets: one digest vouches for all rows, and each row has a proof."""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.operators.reuse import materialize

BLOCK_LEVELS = 12  # levels of a tree that one task reduces at once, from 2**12 nodes to one
WORD_BITS = 6  # a word of a bitmap holds 2**6 ids
DIRECTORY_BITS = 20  # words, and then directory entries, that the next directory counts as one
STEP = "struct<left: boolean, digest: string>"


def row_digest(*cols) -> Column:
    """SHA-256 (lower-case hex) of columns that tells any two different rows apart.

    Each value is written as text behind its length in bytes, NULL as a dash.
    """
    values = [F.col(c).cast("string") for c in cols]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold_proof(leaf, proof) -> Column:
    """The root that a row's digest and its proof lead to; it equals the manifest's if the row is unchanged."""
    def up(node: Column, step: Column) -> Column:
        return F.sha2(F.when(step["digest"].isNull(), node).when(step["left"], F.concat(step["digest"], node))
                      .otherwise(F.concat(node, step["digest"])), 256)

    return F.aggregate(proof, F.col(leaf), up)


def _bitmaps(leaves: DataFrame) -> DataFrame:
    """The ids of each group as 64-bit words, merged by OR; ids without a bit set take no room."""
    return leaves.groupBy("__group", "__late", F.shiftright("__id", WORD_BITS).alias("__word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(__id & 63 as int)))").alias("bits"), F.count(F.lit(1)).alias("rows"))


def _directory(bitmaps: DataFrame) -> DataFrame:
    """``bitmaps`` with the number of ids in all earlier words of the group, and in the whole group.

    Directories of growing reach count the bits, so that no window holds more
    than 2**DIRECTORY_BITS entries of a group.
    """
    words = bitmaps.select("__group", "__late", "__word", "bits", F.bit_count("bits").cast("bigint").alias("n"))
    near, far = F.shiftright("__word", DIRECTORY_BITS), F.shiftright("__word", 2 * DIRECTORY_BITS)
    words = words.withColumn("near", near).withColumn("far", far)
    nears = words.groupBy("__group", "__late", "far", "near").agg(F.sum("n").alias("n"))
    fars = nears.groupBy("__group", "__late", "far").agg(F.sum("n").alias("n"))

    def before(keys: list[str], order: list[str]) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys).orderBy(*order)) - F.col("n")

    fars = fars.select("__group", "__late", "far", before(["__group"], ["__late", "far"]).alias("before_far"),
                       F.sum("n").over(Window.partitionBy("__group")).alias("__n"))
    nears = nears.select("__group", "__late", "far", "near", before(["__group", "__late", "far"], ["near"]).alias("before_near"))
    words = words.withColumn("before", before(["__group", "__late", "near"], ["__word"]))
    return (words.join(nears, ["__group", "__late", "far", "near"]).join(fars, ["__group", "__late", "far"])
            .select("__group", "__late", "__word", "bits", "__n",
                    (F.col("before") + F.col("before_near") + F.col("before_far")).alias("before")))


def _slots(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``__slot``, the rank of each id in its group (from 0), and ``__n``, the group's leaves."""
    bitmaps = materialize(_bitmaps(leaves))
    crowded = bitmaps.filter("not __late and rows > bit_count(bits)").select("__group", "__word")
    if not crowded.isEmpty():  # some id occurs more than once
        word = F.shiftright("__id", WORD_BITS)
        repeated = (leaves.filter("not __late").withColumn("__word", word).join(crowded, ["__group", "__word"], "left_semi")
                    .groupBy("__group", "__id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
                    .select("__group", "__id", F.lit(True).alias("__again")))
        leaves = leaves.join(repeated, ["__group", "__id"], "left")
        leaves = materialize(leaves.withColumn("__id", F.when(F.col("__again"), _digest_key()).otherwise(F.col("__id")))
                             .withColumn("__late", F.col("__late") | F.coalesce("__again", F.lit(False))).drop("__again"))
        bitmaps = materialize(_bitmaps(leaves))
    ranked = leaves.withColumn("__word", F.shiftright("__id", WORD_BITS)).join(_directory(bitmaps), ["__group", "__late", "__word"])
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, cast(__id & 63 as int)))")  # set bits of smaller ids in the word
    return ranked.withColumn("__slot", F.col("before") + lower).drop("__word", "__late", "__id", "bits", "before")


def _digest_key() -> Column:
    """The first 60 bits of a leaf as a number, which stands in for a missing or repeated id."""
    return F.conv(F.substring("__leaf", 1, 15), 16, 10).cast("bigint")


def _levels(slots: np.ndarray, digests: np.ndarray, n: int) -> list[np.ndarray]:
    """The nodes of a block's part of the tree, level by level, each in the order of its slots."""
    nodes = np.zeros(int(slots.max()) + 1, "S64")
    nodes[slots] = digests
    levels = [nodes]
    for _ in range(min(BLOCK_LEVELS, (n - 1).bit_length())):
        at = levels[-1].tolist()
        levels.append(np.array([sha256(b"".join(at[k:k + 2])).hexdigest() for k in range(0, len(at), 2)], "S64"))
    return levels


def _hex(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), "S64")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Reduce the nodes of each group to one; returns the tables of nodes on the way, from leaves to roots."""

    def reduce_block(table: pa.Table) -> pa.Table:
        slot, n = table["__slot"].to_numpy(), table["__n"][0].as_py()
        levels = _levels(slot % (1 << BLOCK_LEVELS), _hex(table["__leaf"]), n)
        return pa.table({"__group": table["__group"][:1], "__slot": [int(slot[0]) >> BLOCK_LEVELS],
                         "__n": [-(-n // (1 << BLOCK_LEVELS))], "__leaf": [levels[-1][0].decode()]})

    tables = [nodes]
    largest = nodes.agg(F.max("__n")).first()[0] or 0
    while True:
        block = F.shiftright("__slot", BLOCK_LEVELS)
        nodes = materialize(nodes.select("__group", "__slot", "__n", "__leaf").groupBy("__group", block).applyInArrow(
            reduce_block, "__group string, __slot bigint, __n bigint, __leaf string"))
        tables.append(nodes)
        largest = -(-largest // (1 << BLOCK_LEVELS))
        if largest <= 1:
            return tables


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``__proof``: each one's neighbours up to its block's node, then the steps of that one in ``above``."""
    names, kinds = nodes.columns, [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]

    def prove(table: pa.Table, parent: pa.Table) -> pa.Table:
        slot = table["__slot"].to_numpy() % (1 << BLOCK_LEVELS)
        levels = _levels(slot, _hex(table["__leaf"]), table["__n"][0].as_py())
        further = parent["__proof"][0].as_py()
        shape = (len(slot), len(levels) - 1 + len(further))
        digest, left = np.zeros(shape, "S64"), np.zeros(shape, bool)
        for k, level in enumerate(levels[:-1]):
            beside = slot >> k ^ 1
            digest[:, k] = np.append(level, b"")[np.minimum(beside, len(level))]
            left[:, k] = slot >> k & 1
        for k, step in enumerate(further, len(levels) - 1):
            digest[:, k], left[:, k] = (step["digest"] or "").encode(), step["left"]
        text = pa.LargeStringArray.from_buffers(digest.size, pa.py_buffer(np.arange(digest.size + 1) * 64), pa.py_buffer(digest.tobytes()))
        known = pc.if_else(pa.array(digest.ravel() != b""), text, None).cast(pa.string())
        steps = pa.StructArray.from_arrays([pa.array(left.ravel()), known], ["left", "digest"])
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(slot) + 1, dtype=np.int32) * shape[1]), steps)
        return table.select(names).append_column("__proof", proofs)

    block = F.shiftright("__slot", BLOCK_LEVELS)
    return nodes.groupBy("__group", block).cogroup(above.groupBy("__group", "__slot")).applyInArrow(
        prove, ", ".join([*kinds, f"__proof array<{STEP}>"]))


def _prove(tables: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of the trees of :func:`_climb` with proofs that go on with those of ``roots``."""
    return reduce(lambda above, nodes: _descend(nodes, above), reversed(tables[:-1]), roots)


def build_manifest(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, given the digest of each row in ``leaf_col``.

    The leaves of a group stand in the order of their integer ids.  Every two
    consecutive nodes are hashed into one (a last one alone by itself) until
    the group's ``subroot`` is left; the subroots of all groups, in binary
    order with NULL first, give the ``root`` in the same way.  ``proof`` lists
    a row's neighbours from its leaf to the root, each with the side on which
    it stands, or a NULL digest where there is none: see :func:`fold_proof`.

    Ids are ranked by bitmaps.  Each group's ids form words of 64 bits, which
    partial aggregation merges; directories count the bits before each word,
    and an id's place follows from its word without sorting any rows.  Blocks
    of 4,096 leaves are then reduced at once, each to one node of the next
    round, so no task sees more of a group, however large it is.

    Rows whose id is NULL or repeated in the group follow all others, in the
    order of their digests; if their digests are equal too, they share a leaf.
    An empty table gives an empty result.  Existing columns ``subroot``,
    ``root`` and ``proof`` are replaced.  All groups' subroots meet in one
    task, so groups should be few, such as languages.
    """
    own = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(*own, name.alias("__group"), F.col(leaf_col).alias("__leaf"), F.col(id_col).isNull().alias("__late"))
    leaves = materialize(leaves.withColumn("__id", F.coalesce(F.col(id_col).cast("bigint"), _digest_key())))
    trees = _climb(materialize(_slots(leaves)))
    subroots = trees[-1].select(
        F.lit("").alias("__group"), (F.row_number().over(Window.orderBy("__group")) - 1).cast("bigint").alias("__slot"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("__n"), "__leaf", F.col("__group").alias("name"))
    top = _climb(materialize(subroots))
    root = top[-1].select("__group", "__slot", F.expr(f"cast(array() as array<{STEP}>)").alias("__proof"))
    proven = _prove(top, root).select(F.col("name").alias("__group"), F.lit(0).cast("bigint").alias("__slot"), "__proof",
                                      F.col("__leaf").alias("subroot"))
    proven = materialize(proven.withColumn("root", top[-1].select("__leaf").scalar()))
    ends = proven.select("__group", "subroot", "root")
    return _prove(trees, proven).join(ends, "__group").select(*own, "subroot", "root", F.col("__proof").alias("proof"))
