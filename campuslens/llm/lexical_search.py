"""Ranked word search: sketches of term frequencies bound every score, and only promising documents are scored."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapreplace
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.textblocks import text_blocks, words
from campuslens.operators.reuse import materialize
from campuslens.operators.topk import top_k

COORDINATES = 4096  # of a document's sketch
LARGEST = 255  # a coordinate with this value stands for any larger frequency as well
BLOCK_ROWS = 2048  # documents whose impacts are held at once
# Queries are searched for in blocks of about this many characters, which
# bounds what the driver and each task hold of them.
BLOCK_CHARS = 4_000_000
LENGTH_SHARE = 25  # percent of the damping that depends on a document's length
DAMPING = 12
SCALE = 1_000_000_000

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An array's stretches between ``bounds`` as binary values."""
    offsets = (bounds * flat.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                            [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(flat.tobytes())]).cast(pa.binary())


def _terms(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: number of terms of each text, the texts' bounds in the next two, distinct terms, their frequencies."""
    for block in text_blocks(text):
        found, n = words(block, _TERM), block.stop - block.start
        order = np.lexsort((found.hashes, found.rows))
        term, row = found.hashes[order], found.rows[order]
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
        starts = np.flatnonzero(new)
        yield (np.bincount(row, minlength=n), np.searchsorted(row[starts], np.arange(n + 1)), term[starts],
               np.diff(np.append(starts, len(term))))


def index_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but its text, with what a search needs of every whole text.

    ``n_terms`` counts the terms with repeats; ``terms`` and ``uses`` hold the
    distinct ones (as 64-bit hashes, ascending) and how often each occurs.
    ``sketch`` has ``COORDINATES`` bytes: a term belongs to the coordinate
    that its hash gives, which keeps the largest frequency of its terms.
    Terms are runs of letters and digits (every character beyond ASCII counts
    as one), with A-Z in lower case.  NULL and empty texts have none.

    Write the index to a table to search it more than once.
    """

    @F.arrow_udf("struct<n_terms: bigint, terms: binary, uses: binary, sketch: binary>")
    def index(text: pa.Array) -> pa.Array:
        parts = []
        for n_terms, bounds, term, uses in _terms(text):
            sketch = np.zeros((len(n_terms), COORDINATES), np.uint8)
            order = np.argsort(uses, kind="stable")  # of several terms at a coordinate, the most frequent is written last
            row = np.repeat(np.arange(len(n_terms)), np.diff(bounds))[order]
            sketch[row, term[order] % np.uint64(COORDINATES)] = np.minimum(uses[order], LARGEST)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n_terms), _binary(term, bounds), _binary(uses.astype(np.uint32), bounds),
                 _binary(sketch.ravel(), np.arange(len(n_terms) + 1) * COORDINATES)], ["n_terms", "terms", "uses", "sketch"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_terms", pa.int64()), ("terms", pa.binary()), ("uses", pa.binary()), ("sketch", pa.binary())]))

    own = [c for c in docs.columns if c not in (text_col, "n_terms", "terms", "uses", "sketch")]
    return docs.select(*own, index(F.col(text_col)).alias("__index")).select(*own, "__index.*")


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the given ascending terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint64)
            place = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
            total += np.bincount(place[terms[place] == held], minlength=len(terms))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    out = np.zeros(len(terms), np.int64)
    if not len(terms):
        return out
    found = index.filter("n_terms > 0").select("terms").mapInArrow(count, "place bigint, n bigint")
    for place, n in found.groupBy("place").agg(F.sum("n")).collect():  # at most one row per query term
        out[place] = n
    return out


def _impact(uses: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight; it grows with the term's frequency."""
    return SCALE * uses // (1000 * uses + DAMPING * damping)


class _Query:
    """The distinct terms of a query, their weights, and the best ``k`` scores that a task has seen for it."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights = terms, weights
        self.coordinates = (terms % np.uint64(COORDINATES)).astype(np.int64)
        self.best = [0] * k

    def score(self, terms: np.ndarray, uses: np.ndarray, damping: int) -> int:
        place = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        held = terms[place] == self.terms
        return int((self.weights[held] * _impact(uses[place[held]].astype(np.int64), damping)).sum())

    def search(self, impacts: np.ndarray, terms: list, uses: list, damping: np.ndarray) -> Iterator[tuple[int, int]]:
        """Documents of a block with their scores, unless ``k`` others are known to score higher."""
        bound = self.weights.astype(float) @ impacts[self.coordinates]
        likely = np.flatnonzero(bound >= max(self.best[0], 1))
        for doc in likely[np.argsort(-bound[likely], kind="stable")].tolist():
            if bound[doc] < self.best[0]:
                break
            score = self.score(np.frombuffer(terms[doc], np.uint64), np.frombuffer(uses[doc], np.uint32), damping[doc])
            if score >= max(self.best[0], 1):
                yield doc, score
                if score > self.best[0]:
                    heapreplace(self.best, score)


def _search(terms: list[np.ndarray], weights: list[np.ndarray], k: int, n_documents: int, all_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [_Query(t, w, k) for t, w in zip(terms, weights)]
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                size = batch.column("n_terms").to_numpy()
                damping = 100 - LENGTH_SHARE + LENGTH_SHARE * size * n_documents // all_terms
                sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
                doc, coordinate = np.nonzero(sketch)
                uses = sketch[doc, coordinate].astype(np.int64)
                impacts = np.zeros((COORDINATES, len(sketch)), np.float32)  # whole numbers up to 1,000,000 are exact
                impacts[coordinate, doc] = np.where(uses < LARGEST, _impact(uses, damping[doc]), SCALE // 1000)
                own, counts = batch.column("terms").to_pylist(), batch.column("uses").to_pylist()
                found = [(n, *hit) for n, q in enumerate(queries) for hit in q.search(impacts, own, counts, damping)]
                n, doc, score = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(n), batch.column("doc").take(pa.array(doc)), pa.array(score)],
                                                 ["query", "doc", "score"])

    return run


def search_documents(index: DataFrame, queries: DataFrame, k: int, id_col: str = "doc_id", query_col: str = "item_id",
                     text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for each query: ``query_col``, ``rank``, ``id_col`` and ``score``.

    A query's score is the sum over its terms, repeats included, of a weight
    that falls with the number of documents that hold the term, times an
    impact that grows with the term's frequency in the document and falls with
    the document's length.  All but the weight's logarithm is whole-number
    arithmetic, so scores are the same everywhere.  Only scores above 0 count;
    equal ones rank by id, NULL first.  Each row of ``queries`` is a query of
    its own; those without text, or without a term that some document holds,
    find nothing, and an empty index gives an empty result.

    The sketches of :func:`index_documents` give an upper bound for each
    document.  A task scores its documents exactly in descending order of
    their bounds and stops when these fall below the ``k``-th best score it
    has seen, so the result is the same as from scoring every document.
    Documents stay where they are; queries go to them in blocks of bounded
    size, each of which reads the index once.
    """
    n_documents, all_terms = index.filter("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = queries.select(F.col(query_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    n_blocks = 1 + int((asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    rows = index.filter("n_terms > 0").select(F.col(id_col).alias("doc"), "n_terms", "terms", "uses", "sketch")
    kinds = {"query": "bigint", "doc": index.schema[id_col].dataType.simpleString(), "score": "bigint"}
    results = []
    for block in range(n_blocks):
        part = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        own = [(term[a:b], uses[a:b]) for _, bounds, term, uses in _terms(_column(part, "text"))
               for a, b in zip(bounds[:-1], bounds[1:])]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in own)]))
        weight = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * n + 1)))
                           for n in _document_counts(index, vocabulary).tolist()], np.int64)
        weights = [weight[np.searchsorted(vocabulary, t)] * n for t, n in own]
        hits = rows.mapInArrow(_search([t for t, _ in own], weights, k, n_documents, max(all_terms, 1)),
                               ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
        best = top_k(hits, ["query"], [F.desc("score"), F.asc("doc")], k)
        names = queries.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(part.num_rows), pa.int64()), "id": _column(part, "id")}))
        results.append(best.join(F.broadcast(names), "query"))  # as many rows as the block has queries
    return reduce(DataFrame.unionByName, results).select(
        F.col("id").alias(query_col), "rank", F.col("doc").alias(id_col), "score")


def _column(table: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    chunks = table[name].combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else chunks.chunk(0)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text", **columns) -> DataFrame:
    """Index the documents in the shared folder for intermediate tables, then search: see :func:`search_documents`."""
    index = materialize(index_documents(docs.select(id_col, text_col), text_col))
    return search_documents(index, queries, k, id_col, **columns)
