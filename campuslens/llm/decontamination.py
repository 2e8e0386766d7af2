"""Benchmark passages in training documents, found by spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.textblocks import mix, text_blocks, unspaced, words

# Positions of a window whose words are hashed; the others may differ.  With
# up to a fifth of its words replaced, any passage of ten words or more still
# agrees with its source under one of the two masks.
MASKS = ("1111", "10001011")
# Items of few words have masks of their own, by the number of words: up to
# four words must all agree, and of five to seven any one may differ.
SHORT_MASKS = {"1": (1, 1), "11": (2, 2), "111": (3, 3), "11011": (5, 7), "10111": (5, 5), "11101": (5, 5)}
LEAST_RUN = 8  # words of an item that make a leak where they stand in a document; all of a shorter item
# In scripts without spaces each character counts as a word, and so many of
# them as one word of a run.
WORD_CHARACTERS = 3
# One in five words of a run may differ: counted like this, its equal words
# outweigh the others.
EQUAL, DIFFERENT = 1, -4
# Benchmark texts are searched for in blocks of about this many characters,
# which bounds what the driver and each task hold of them.
BLOCK_CHARS = 16_000_000
PAIR_WORDS = 2_000_000  # words of items that are compared at once

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each window of words, of those under the mask's ones."""
    n = len(hashes) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1" and n > 0:
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return mix(total)


class _Items:
    """The words of a block of benchmark items and an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        hashes, sizes, characters = [], [], []
        for block in text_blocks(pa.array(texts, pa.large_string())):
            found = words(block, _WORD, characters=True)
            hashes.append(found.hashes)
            sizes.append(np.bincount(found.rows, minlength=block.stop - block.start))
            alone = np.searchsorted(block.bounds, unspaced(block.data)[0], "right") - 1
            characters.append(np.bincount(alone, minlength=block.stop - block.start))
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.sizes = np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64)
        share = np.concatenate([np.zeros(0, np.int64), *characters]) / np.maximum(self.sizes, 1)
        self.least = np.minimum(self.sizes, np.ceil(LEAST_RUN * (1 + (WORD_CHARACTERS - 1) * share)).astype(np.int64))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.seeds = []
        for mask, (low, high) in ({m: (4, len(self.hashes)) for m in MASKS} | SHORT_MASKS).items():
            seeds = _seeds(self.hashes, mask)
            place = np.arange(len(seeds))
            size = self.sizes[owner[place]]
            own = (owner[place] == owner[place + len(mask) - 1]) & (size >= low) & (size <= high)
            if own.any():
                order = np.argsort(seeds[own], kind="stable")
                self.seeds.append((mask, seeds[own][order], place[own][order]))
        self.owner = owner
        # most windows of a document are ruled out by a table of seed endings
        self.bits = max(16, int(np.ceil(np.log2(64 * max(len(self.hashes), 1)))))
        self.likely = []
        for _, seeds, _ in self.seeds:
            table = np.zeros(1 << self.bits, bool)
            table[seeds & np.uint64((1 << self.bits) - 1)] = True
            self.likely.append(table)

    def hits(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct (item, position of its first word, row) triples that share a seed with the words of a row."""
        out = [np.zeros((0, 3), np.int64)]
        for (mask, seeds, places), likely in zip(self.seeds, self.likely):
            found = _seeds(hashes, mask)
            at = np.flatnonzero(likely[found & np.uint64((1 << self.bits) - 1)])
            at = at[rows[at] == rows[at + len(mask) - 1]]
            low, high = np.searchsorted(seeds, found[at], "left"), np.searchsorted(seeds, found[at], "right")
            n = high - low
            place = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            item = self.owner[place]
            at = np.repeat(at, n)
            out.append(np.stack([item, at - (place - self.starts[item]), rows[at]], 1))
        return np.unique(np.concatenate(out), axis=0)


def _longest_runs(equal: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and equal words of the longest run with four in five words equal, for each stretch of ``size`` flags."""
    # running totals of each stretch, with a zero ahead; a run is good if the total doesn't fall over it
    heads = np.cumsum(size + 1) - (size + 1)
    steps = np.zeros(len(equal) + len(size), np.int64)
    stretch = np.repeat(np.arange(len(size)), size + 1)
    inner = np.ones(len(steps), bool)
    inner[heads] = False
    steps[inner] = np.where(equal, EQUAL, DIFFERENT)
    total = np.cumsum(steps)
    total -= total[heads][stretch]
    # the earliest place with a total as low; stretches are set so far apart that none finds another's
    apart = stretch * (10 * int(size.max(initial=0)) + 10)
    begin = np.searchsorted(-np.minimum.accumulate(total - apart), apart - total, "left")
    length = np.arange(len(steps)) - begin
    longest = np.maximum.reduceat(length, heads)
    ends = np.flatnonzero(length == longest[stretch])
    end = ends[np.searchsorted(ends, heads)]
    count = np.cumsum(steps == EQUAL)
    return end - longest - heads, longest, count[end] - count[end - longest]


def _search(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block, _WORD, characters=True)
                hits = items.hits(found.hashes, found.rows)
                bounds = np.cumsum(items.sizes[hits[:, 0]]) // PAIR_WORDS
                for part in np.split(hits, np.flatnonzero(np.diff(bounds)) + 1):
                    if not len(part):
                        continue
                    # compare the item with the words in place, as far as they are of the same document
                    item, first, row = part.T
                    size = items.sizes[item]
                    pair = np.repeat(np.arange(len(item)), size)
                    inner = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
                    place = first[pair] + inner
                    inside = (place >= 0) & (place < len(found.hashes))
                    place = np.clip(place, 0, len(found.hashes) - 1)
                    equal = (inside & (found.rows[place] == row[pair])
                             & (found.hashes[place] == items.hashes[items.starts[item[pair]] + inner]))
                    start, length, matched = _longest_runs(equal, size)
                    good = length >= items.least[item]
                    item, row, size, matched = item[good], row[good], size[good], matched[good]
                    begin = np.maximum((first + start)[good] - np.searchsorted(found.rows, row), 0)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row + block.start)), pa.array(items.ids[item]),
                         pa.array(begin), pa.array(matched), pa.array(size)],
                        ["doc_id", "item_id", "first_word", "matched_words", "item_words"])

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that stand in training documents, whole or in part, with up to a fifth of the words replaced.

    A part counts from ``LEAST_RUN`` words on, whatever its share of the item,
    so that a question without its answer is found too; a shorter item counts
    as a whole.  Returns one row per document and item: their ids,
    ``first_word`` (where the common part begins in the document),
    ``matched_words`` (its equal words) and ``item_words``; of several parts
    of an item in a document the best counts.  Words are runs of letters and
    digits with A-Z in lower case, and single characters in scripts without
    spaces.  Items of up to four words must stand in a document unchanged.

    Every window of words is hashed under fixed masks that leave out some
    positions, on both sides; a common hash fixes how the item lies on the
    document, and then the longest run of words that agree is looked for.

    The documents are never shuffled: the benchmark goes to them in blocks of
    bounded size, each of which is searched for in all documents.  Items without
    words, or with a NULL id or text, match nothing, and so do NULL and empty
    documents.  Documents with a NULL id are reported under it.
    """
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + int(chars // BLOCK_CHARS)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for k in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        part = texts.mapInArrow(_search(_Items([r["item_id"] for r in rows], [r["text"] for r in rows])),
                                "doc_id bigint, item_id bigint, first_word bigint, matched_words bigint, item_words bigint")
        found = part if found is None else found.unionByName(part)
    best = F.max(F.struct("matched_words", (-F.col("first_word")).alias("first"), "item_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        F.col("doc_id").alias(id_col), F.col("item_id").alias(item_col), (-F.col("best.first")).alias("first_word"),
        "best.matched_words", "best.item_words")
