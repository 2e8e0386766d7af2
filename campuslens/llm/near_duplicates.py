"""Near-duplicate documents by an inverted join over MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.components import connected_components
from campuslens.llm.textblocks import mix, shingle_sets, text_blocks, words
from campuslens.operators.reuse import materialize

# Signature length and the number of equal coordinates below which a pair is
# not looked at.  A coordinate joins the minima of two hash functions, so that
# common shingles alone rarely make two texts agree in it: sets of similarity s
# agree in a share s * s of the coordinates.  At 0.8 they agree in fewer than
# 16 of 48 with a probability of 4e-6, and more similar sets hardly ever.
COORDINATES = 48
LEAST_MATCHES = 16
LEAST_SIMILARITY = 0.8

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, 2 * COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, 2 * COORDINATES, dtype=np.uint64)

_FINGERPRINT = "doc_id bigint, text_a bigint, text_b bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>"


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values per non-empty set, each made of two minima.

    Minima keep 64 bits: those of long texts are small numbers, and of fewer
    bits they would often agree by chance.
    """
    full = [s for s in sets if len(s)]
    out = np.zeros((len(full), COORDINATES), np.uint64)
    if full:
        x = np.concatenate(full)
        starts = np.cumsum([0, *(len(s) for s in full[:-1])])
        for k in range(2 * COORDINATES):
            least = np.minimum.reduceat(x * _FACTORS[k] + _OFFSETS[k], starts)
            out[:, k // 2] = mix(out[:, k // 2] + least)
    return out


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                n = block.stop - block.start
                sets = shingle_sets(words(block), n, shingle_words)
                sizes = np.array([len(s) for s in sets], np.int64)
                signatures = _signatures(sets).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
                totals = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets],
                                  np.uint64).view(np.int64).reshape(n, 2)
                rows = batch.slice(block.start, n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_a"), rows.column("text_b"), pa.array(sizes),
                     pa.array(totals[:, 0]), pa.array(totals[:, 1]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(signatures.reshape(-1)))],
                    ["doc_id", "text_a", "text_b", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                n = block.stop - block.start
                sets = shingle_sets(words(block), n, shingle_words)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(block.start, n),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["node", "shingles"])

    return run



def _flat(column: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Lengths of a list column's lists and the values of all of them together."""
    return column.value_lengths().to_numpy(zero_copy_only=False), column.flatten()


def _members(values: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, groups, set sizes and concatenated shingles of a chunk."""
    node, group, shingles = (values.field(k) for k in ("node", "part", "shingles"))
    sizes, flat = _flat(shingles)
    return node.to_numpy(), group.to_numpy(), sizes.astype(np.int64), flat.to_numpy()


def _chunk_links(percent: int):
    """Links between documents of two chunks that are not yet in one component."""

    def links(left, right):
        (a, part_a, size_a, flat_a), (b, part_b, size_b, flat_b) = left, right
        owner_a, owner_b = np.repeat(np.arange(len(a)), size_a), np.repeat(np.arange(len(b)), size_b)
        order = np.argsort(flat_b, kind="stable")
        flat_b, owner_b = flat_b[order], owner_b[order]
        first, last = np.searchsorted(flat_b, flat_a, "left"), np.searchsorted(flat_b, flat_a, "right")
        common = np.zeros(len(a) * len(b), np.int64)
        hits = last - first
        bounds = np.concatenate([[0], np.cumsum(hits)])
        at = 0
        while at < len(hits):  # a few million equal shingles at a time
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 4_000_000, "right")) - 1)
            n = hits[at:to]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:to], n)
            common += np.bincount(np.repeat(owner_a[at:to], n) * len(b) + owner_b[place], minlength=len(common))
            at = to
        common = common.reshape(len(a), len(b))
        total = size_a[:, None] + size_b[None, :] - common
        x, y = np.nonzero((common * 100 >= total * percent) & (part_a[:, None] != part_b[None, :]))
        pairs = np.stack([part_a[x], part_b[y]], 1)
        _, one = np.unique(pairs, axis=0, return_index=True)  # one link joins two components as well as many
        return a[x[one]], b[y[one]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links(_members(left.values), _members(right.values))
                     for left, right in zip(batch.column("left"), batch.column("right"))]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)], ["a", "b"])

    return run


# Documents of one family are compared in chunks of about this many shingles
# and members; a task holds a count for each pair of members of two chunks.
CHUNK_SHINGLES = 1 << 16
CHUNK_MEMBERS = 1_000


def _families(compared: DataFrame) -> DataFrame:
    """The leader at the end of each document's chain of best leaders, as ``home``.

    A leader always carries more weight than the documents it leads, so chains
    end; three doublings follow eight steps, and a chain cut there only makes
    two families of one.
    """
    homes = materialize(
        compared.filter("common * 2 >= total").groupBy("b")
        .agg(F.max(F.struct(F.col("common") / F.col("total"), "a")).alias("best"))
        .select(F.col("b").alias("node"), F.col("best.a").alias("home")))
    for _ in range(3):
        above = homes.select(F.col("node").alias("home"), F.col("home").alias("top"))
        homes = materialize(homes.join(above, "home", "left").select("node", F.coalesce("top", "home").alias("home")))
    return homes


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes of the common and of the total set for pairs of nodes ``a`` and ``b``."""
    common = F.size(F.array_intersect("left.shingles", "right.shingles"))
    return (pairs.join(sets.alias("left"), F.col("a") == F.col("left.node"))
            .join(sets.alias("right"), F.col("b") == F.col("right.node"))
            .select("a", "b", common.alias("common"),
                    (F.size("left.shingles") + F.size("right.shingles") - common).alias("total")))


def _remaining_links(postings: DataFrame, homes: DataFrame, parts: DataFrame, sets: DataFrame,
                     percent: int) -> DataFrame:
    """Links between documents that share a posting but are not in one component yet.

    Documents belong to the family of the leader that they resemble most.  A
    family is compared chunk by chunk on full sets, so a large one is spread
    over tasks and only links leave them.  Pairs across families are few and
    compared one by one.
    """
    rows = materialize(
        postings.select("token", "node", "n_shingles").join(parts, "node", "left").join(homes, "node", "left")
        .select("token", "node", "n_shingles", F.coalesce("component", "node").alias("part"),
                F.coalesce("home", "node").alias("family")))
    open_tokens = (rows.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                   .filter("low < high").select("token"))
    rows = materialize(rows.join(open_tokens, "token"))

    members = rows.select("node", "n_shingles", "part", "family").distinct()
    n_chunks = F.ceil(F.greatest(F.sum("n_shingles") / CHUNK_SHINGLES, F.count(F.lit(1)) / CHUNK_MEMBERS)).cast("int")
    sizes = (members.groupBy("family").agg(n_chunks.alias("n_chunks"), F.min("part").alias("low"),
                                           F.max("part").alias("high")).filter("low < high").select("family", "n_chunks"))
    members = members.join(sizes, "family").join(sets, "node").withColumn("chunk", F.pmod(F.hash("node"), "n_chunks"))
    chunks = materialize(members.groupBy("family", "chunk").agg(
        F.collect_list(F.struct("node", "part", "shingles")).alias("members")))
    inside = (chunks.alias("l").join(chunks.alias("r"), F.expr("l.family = r.family and l.chunk <= r.chunk"))
              .select(F.col("l.members").alias("left"), F.col("r.members").alias("right"))
              .mapInArrow(_chunk_links(percent), "a bigint, b bigint"))

    across = (rows.alias("x").join(rows.alias("y"), F.expr(
        f"x.token = y.token and x.family < y.family and x.part <> y.part and "
        f"least(x.n_shingles, y.n_shingles) * 100 >= greatest(x.n_shingles, y.n_shingles) * {percent}"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    across = _compared(across, sets).filter(F.col("common") * 100 >= F.col("total") * percent).select("a", "b")
    return inside.unionByName(across)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Words are runs without ASCII white space, with A-Z in lower case.  Returns
    one row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that a chain of links reaches, its own
    included) and ``kept``, true for the document that carries that id.

    Method: every distinct set gets a MinHash signature and is posted under
    each (coordinate, value) pair of it.  A pair that agrees in
    ``LEAST_MATCHES`` coordinates must share one of each other's rarest
    postings, so only that prefix is merged, and sets with too few shared
    postings are skipped.  Within a posting all documents are first compared
    with the one that resembles most others, and then only those that are
    still in different components with each other, always on full sets.

    A NULL or blank text has the empty set and no links.  A NULL id takes part
    in links but is never the smallest id; a group without any id has a NULL
    component and keeps its rows.  Repeated rows give repeated result rows.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    percent = round(similarity * 100)
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(7), "text").alias("text_b"))
    rows = materialize(keyed.mapInArrow(_fingerprints(shingle_words), _FINGERPRINT)
                       .withColumn("node", F.monotonically_increasing_id()))
    same_set = ["n_shingles", "set_a", "set_b"]
    nodes = materialize(rows.filter("n_shingles > 0").dropDuplicates(same_set))

    tokens = nodes.select("node", "n_shingles", F.explode("signature").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    prefixes = (tokens.join(shared, "token").groupBy("node", "n_shingles")
                .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("found"), F.sum("n").alias("weight"))
                .filter(F.size("found") >= LEAST_MATCHES)
                .withColumn("found", F.slice("found", F.lit(1), F.size("found") - (LEAST_MATCHES - 1))))
    postings = materialize(prefixes.select("node", "n_shingles", "weight", F.explode("found.token").alias("token")))

    owners = nodes.join(postings.select("node").distinct(), "node").select(
        "node", F.col("doc_id").alias("owner"), "text_a", "text_b")
    sets = materialize(keyed.join(owners, ["text_a", "text_b"]).filter(F.col("doc_id").eqNullSafe(F.col("owner")))
                       .select("node", "text").mapInArrow(_sets(shingle_words), "node bigint, shingles array<bigint>")
                       .dropDuplicates(["node"]))

    leaders = postings.groupBy("token").agg(F.max(F.struct("weight", "node")).alias("leader"))
    stars = (postings.join(leaders, "token").select(F.col("leader.node").alias("a"), F.col("node").alias("b"))
             .filter("a <> b").distinct())
    compared = materialize(_compared(stars, sets))
    links = compared.filter(F.col("common") * 100 >= F.col("total") * percent).select("a", "b")
    parts = connected_components(links)
    rest = materialize(_remaining_links(postings, _families(compared), parts, sets, percent))
    parts = connected_components(links.unionByName(rest))

    classes = nodes.select(*same_set, "node").join(parts, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("part"))
    members = materialize(rows.select("doc_id", "node", *same_set).join(classes, same_set, "left")
                          .select("doc_id", "n_shingles", F.coalesce("part", "node").alias("part")))
    least = members.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "part").select(
        F.col("doc_id").alias(id_col), "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
