"""Packs the tokens of documents into as few training sequences as possible."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campuslens.llm.bpe import byte_letters
from campuslens.llm.textblocks import Block, text_blocks, words
from campuslens.operators.joins import broadcast_within
from campuslens.operators.reuse import materialize

REMEMBERED_WORDS = 400_000  # encoded words that a Python worker keeps before it starts anew
BLOCK_BYTES = 1 << 19  # of texts whose words are encoded together

_WORD = np.ones(256, bool)
_WORD[[10, 32]] = False
# Words of these letters and signs are split and merged here, at a sixth of
# the library's time; it encodes all others.
_PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")
_END, _NEXT = "\ue000", 257  # stands for the end of a piece; its token alone, for the end of a word


class _WordEncoder:
    """Encodes each distinct word of a block of texts once, and new ones together."""

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.forget()
        model, letters = json.loads(tokenizer)["model"], byte_letters()
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ranks = {bytes([b]): b for b in range(256)} | {_END.encode()[:2]: 256, _END.encode(): _NEXT}
        self.ids = np.zeros(len(ranks) + 256 + len(merged), np.int32)
        for token in [*letters, *(letter + "</w>" for letter in letters), *merged]:
            stem = token.removesuffix("</w>")
            value = bytes(letters[c] for c in stem) + (b"" if stem == token else _END.encode())
            self.ids[ranks.setdefault(value, len(ranks))] = model["vocab"][token]
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={})

    def forget(self) -> None:
        """Start without known words: their ascending hashes, and where their tokens begin and how many they are."""
        self.hashes, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, hashes: np.ndarray, new: list[str]) -> None:
        """Remember the token ids of words."""
        plain = [k for k, word in enumerate(new) if _PLAIN.fullmatch(word)]
        pieces = _PIECES.sub(rf"\g<0>{_END}", "\n".join([*(new[k] for k in plain), ""]).lower()).replace("\n", _END)
        ranks = self.merge.encode_to_numpy(pieces, disallowed_special=())
        rest = sorted(set(range(len(new))).difference(plain))
        others = [np.array(self.library.encode(new[k], add_special_tokens=False).ids, np.int32) for k in rest]
        sizes = np.concatenate([np.diff(np.flatnonzero(ranks == _NEXT), prepend=-1) - 1, np.array([len(x) for x in others], np.int64)])
        starts = len(self.tokens) + np.cumsum(sizes) - sizes
        self.tokens = np.concatenate([self.tokens, self.ids[ranks[ranks != _NEXT]], *others])
        known = np.concatenate([self.hashes, hashes[plain + rest]])
        order = np.argsort(known, kind="stable")
        self.hashes = known[order]
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the tokens of all."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        found = words(block, _WORD, lower=False)
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        new = first[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(new):
            data = block.data.tobytes()
            self.learn(found.hashes[new], [data[a:b].decode() for a, b in zip(found.begins[new].tolist(), found.ends[new].tolist())])
        place = np.searchsorted(self.hashes, distinct)[which]
        start, n = self.starts[place], self.sizes[place]
        token = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
        return np.bincount(found.rows, n, block.stop - block.start).astype(np.int64), self.tokens[token]


@lru_cache(maxsize=1)
def _word_encoder(tokenizer: str) -> _WordEncoder:
    """A Python worker keeps the tokenizer and the words it knows between tasks."""
    return _WordEncoder(tokenizer)


def encode_words(docs: DataFrame, tokenizer: str, end_id: int, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of every whole text and a closing ``end_id`` in ``ids``.

    ``tokenizer`` is the content of the JSON file of a byte-level BPE tokenizer
    that lower-cases, drops white space and marks the ends of words by
    ``</w>``, so that each word between spaces can be encoded on its own.
    NULL and empty texts have the closing id alone.  An existing column
    ``ids`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        encoder, sizes, parts = _word_encoder(tokenizer), [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        pa.default_memory_pool().release_unused()  # of earlier batches; tasks share an executor's memory
        for block in text_blocks(text, BLOCK_BYTES):
            size, ids = encoder(block)
            closed = np.full(len(ids) + len(size), end_id, np.int32)
            closed[np.arange(len(ids)) + np.repeat(np.arange(len(size)), size)] = ids
            sizes.append(size + 1)
            parts.append(closed)
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))

    return docs.withColumn("ids", encode(F.col(text_col)))


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two remaining lengths with the largest sum within ``room``; zeros if there are none."""
    at = np.arange(room + 1)
    below = np.maximum.accumulate(np.where(left[:room + 1] > 0, at, 0))  # the longest that is no longer than this
    long = np.flatnonzero(left[:room])
    if not len(long):
        return 0, 0
    short = below[np.minimum(long, room - long)]
    alone = (short == long) & (left[long] < 2)
    short[alone] = below[long[alone] - 1]
    total = np.where(short > 0, long + short, 0)
    best = int(np.argmax(total))
    return (int(long[best]), int(short[best])) if total[best] else (0, 0)


def best_two_fit(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given how many there are of each length (the array's index).

    A sequence takes the longest pieces that still fit.  When none does, its
    shortest piece makes way for the two remaining ones that fill the gap
    best, if they fill it better.  Sequences that come out alike are settled
    together, so the work depends on the number of lengths, not of pieces.

    Each row of the result places a run of pieces of one length: length, rank
    of the first piece among those of this length, pieces in each sequence,
    number of sequences, first sequence, and offset.  The pieces are dealt to
    these sequences in turn, each further turn behind the one before.
    """
    left, size = counts.astype(np.int64), len(counts) - 1
    used, rows, n_sequences = np.zeros_like(left), [], 0
    while left.any():
        taken: dict[int, int] = {}
        gap = size
        while len(fitting := np.flatnonzero(left[:gap + 1])):
            length = int(fitting[-1])
            taken[length] = int(min(left[length], gap // length))
            left[length] -= taken[length]
            gap -= taken[length] * length
        shortest = min(taken)
        if gap and sum(taken.values()) > 1:
            pair = _best_pair(left, gap + shortest)
            if sum(pair) > shortest:
                taken[shortest] -= 1
                left[shortest] += 1
                for length in pair:
                    taken[length] = taken.get(length, 0) + 1
                    left[length] -= 1
        taken = {length: n for length, n in taken.items() if n}
        times = 1 + min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            rows.append((length, int(used[length]), n, times, n_sequences, offset))
            left[length] -= n * (times - 1)
            used[length] += n * times
            offset += n * length
        n_sequences += times
    return np.array(rows, np.int64).reshape(-1, 6)


def _numbered(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """How many pieces of the same length came before in this task."""
    seen = np.zeros(0, np.int64)
    for batch in lengths:
        length = batch.to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        seen = np.pad(seen, (0, max(int(length.max(initial=0)) + 1 - len(seen), 0)))
        nth = np.empty_like(length)
        nth[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
        seen += np.bincount(length, minlength=len(seen))
        yield pa.array(nth)


def pack_sequences(encoded: DataFrame, size: int, ids_col: str = "ids") -> DataFrame:
    """Place all token ids of ``encoded`` in sequences of at most ``size`` tokens.

    Only rows with more than ``size`` ids are cut, into pieces of ``size`` and
    a last one that may be shorter.  Returns a row per piece: the columns of
    ``encoded`` with the piece's ids in ``ids_col``, and ``piece`` (from 0),
    ``start`` (ids of the row before it), ``length``, ``sequence_id`` and its
    ``offset`` there; existing columns of these names are replaced.  Every row
    counts on its own, equal ones and those without an id too.  Rows with NULL
    or no ids need no place and aren't returned.

    The driver sees the number of pieces of each length and nothing else.  It
    decides which lengths share a sequence (:func:`best_two_fit`); every piece
    then finds its place by its rank among the pieces of its length.  Tasks
    number their own pieces, so no length is gathered in one place.
    """
    own = [c for c in encoded.columns if c not in ("piece", "start", "length", "sequence_id", "offset", ids_col)]
    last = F.floor((F.size("__ids") - 1) / size).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice("__ids", k * size + 1, size))
    pieces = (encoded.select(*own, F.col(ids_col).alias("__ids")).filter(F.size("__ids") > 0)
              .select(*own, F.posexplode(cut).alias("piece", ids_col))
              .withColumn("start", F.col("piece").cast("bigint") * size).withColumn("length", F.size(ids_col).cast("bigint")))
    number = F.arrow_udf(_numbered, "bigint").asNondeterministic()
    pieces = materialize(pieces.withColumn("__task", F.spark_partition_id()).withColumn("__nth", number("length")))

    tasks = pieces.groupBy("length", "__task").agg(F.count(F.lit(1)).alias("n"))
    counts, n_rows = np.zeros(size + 1, np.int64), 0
    for length, n, rows in tasks.groupBy("length").agg(F.sum("n"), F.count(F.lit(1))).collect():  # at most one row per length
        counts[length] = n
        n_rows += rows
    plan = best_two_fit(counts)  # a few rows for each length, so it can go to every task
    names = ["length", "__first", "__copies", "__times", "__sequence", "__offset"]
    runs = encoded.sparkSession.createDataFrame(pa.table(dict(zip(names, map(pa.array, plan.T)))))
    turn = F.floor((F.col("__rank") - F.col("__first")) / F.col("__times"))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("__task")) - F.col("n")
    tasks = broadcast_within(tasks.select("length", "__task", before.alias("__before")), n_rows)
    ranked = pieces.join(tasks, ["length", "__task"]).withColumn("__rank", F.col("__nth") + F.col("__before"))
    inside = F.col("__rank").between(F.col("__first"), F.col("__last"))
    runs = runs.withColumn("__last", F.col("__first") + F.col("__times") * F.col("__copies") - 1)
    return (ranked.join(F.broadcast(runs), "length").filter(inside)
            .select(*own, "piece", "start", ids_col, "length",
                    (F.col("__sequence") + F.col("__rank") - F.col("__first") - turn * F.col("__times")).alias("sequence_id"),
                    (F.col("__offset") + turn * F.col("length")).alias("offset")))
