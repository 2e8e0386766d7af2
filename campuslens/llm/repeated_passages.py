"""Exact removal of repeated passages by prefix-free parsing of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.textblocks import BASE, BYTE_CODES, INVERSE, Block, known_powers, mix, text_blocks
from campuslens.operators.reuse import materialize

PASSAGE_BYTES = 100
# Length of the byte strings whose rolling hash ends a phrase, in percent of a
# passage.  Shorter ones are everyday wording: the larger the corpus, the more
# phrases would meet under one of them without a common passage.
TRIGGER_PERCENT = 40
# A trigger with more different phrases than this has them compared window by
# window, each under a key of its own, so that no group outgrows a task.
MANY_PHRASES = 2_000
# Bytes of phrases whose suffixes a task sorts at once, and the rows it adds at
# a time: each suffix is copied whole, so they take many times the phrases' size.
SORTED_BYTES = 1 << 18
SORTED_ROWS = 1 << 11
# Phrases whose bytes a task holds as Python objects at once.
LISTED_PHRASES = 1 << 14

# A phrase's spot in its text: first window and number of windows.
_COUNT_BITS = 7


def _phrases(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Trigger, phrase hash, row, first window and number of windows of a block's phrases.

    Every window of ``length`` bytes belongs to the trigger with the smallest
    rolling hash in it, the last of equal ones.  A phrase is the text under
    the consecutive windows of one trigger.  So equal windows have equal
    triggers, wherever they stand, and no window occurs twice in a phrase.
    """
    n, none, size = len(block.data), np.zeros(0, np.int64), max(1, length * TRIGGER_PERCENT // 100)
    if n < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[block.data] * known_powers(BASE, n), out=total[1:])
    back = known_powers(INVERSE, n)
    rolling = mix((total[size:] - total[:-size]) * back[:n - size + 1])
    low = np.uint64(2**32 - 1)
    least = (rolling & ~low) | (low - np.arange(len(rolling), dtype=np.uint64))
    width, span = length - size + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    place = (low - (least & low)).astype(np.int64)
    row = np.searchsorted(block.bounds, np.arange(len(place)), "right") - 1
    whole = np.arange(len(place)) + length <= block.bounds[row + 1]
    first = whole.copy()
    first[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= (place[1:] != place[:-1]) | ~whole[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    phrase = mix((total[end + length - 1] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))
    return rolling[place[begin]], phrase, row[begin], begin - block.bounds[row[begin]], end - begin


_USE = pa.struct([("place", pa.int64()), ("tag", pa.int64()), ("spot", pa.int64())])


def _parse(length: int):
    """The phrases of each block; where one occurs again, its later uses go along with the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy(zero_copy_only=False)
            tags = batch.column("tag").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                trigger, phrase, row, start, count = _phrases(block, length)
                if not len(row):
                    continue
                trigger = trigger >> np.uint64(24)  # a chance agreement of triggers only costs a comparison
                place, tag = places[row + block.start], tags[row + block.start]
                order = np.lexsort((start, place, phrase, trigger))
                trigger, phrase, place, tag, start = trigger[order], phrase[order], place[order], tag[order], start[order]
                spot = (start << _COUNT_BITS) | count[order]
                new = np.ones(len(order), bool)
                new[1:] = (trigger[1:] != trigger[:-1]) | (phrase[1:] != phrase[:-1])
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                own = (place == place[first]) & (start == start[first])
                own_row = np.cumsum(own)
                again = pa.StructArray.from_arrays([pa.array(x[~own]) for x in (place, tag, spot)], fields=list(_USE))
                ends = np.append(0, np.cumsum(np.bincount(own_row[~own] - 1, minlength=own_row[-1]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger[own].view(np.int64)), pa.array(phrase[own].view(np.int64)), pa.array(place[own]),
                     pa.array(tag[own]), pa.array(spot[own]), pa.ListArray.from_arrays(pa.array(ends), again)],
                    ["trigger", "phrase", "place", "tag", "spot", "again"])

    return run


def _unpack(spot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows."""
    return spot >> _COUNT_BITS, spot & ((1 << _COUNT_BITS) - 1)


def _dictionary(length: int):
    """The bytes of the phrases to compare; those of busy triggers one window at a time."""

    def listed(out: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int64()) for x in out[:4]), pa.array(out[4], pa.binary())],
            ["key", "place", "tag", "start", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[list] = [[], [], [], [], []]
        for batch in batches:
            places, tags = batch.column("place"), batch.column("tag")
            for k, text in enumerate(batch.column("text").cast(pa.large_binary())):
                data = text.as_py()
                place, tag = places[k].as_py(), tags[k].as_py()
                found = batch.column("phrases")[k].values
                spots = found.field("spot").to_numpy()
                for trigger, busy, start, count in zip(found.field("trigger").to_pylist(), found.field("busy").to_pylist(),
                                                       *(x.tolist() for x in _unpack(spots))):
                    pieces = [(start, count)] if not busy else [(start + j, 1) for j in range(count)]
                    for at, n in pieces:
                        piece = data[at:at + n + length - 1]
                        out[0].append(int.from_bytes(blake2b(piece, digest_size=8).digest(), "little", signed=True)
                                      if busy else trigger)
                        out[1].append(place)
                        out[2].append(tag)
                        out[3].append(at)
                        out[4].append(piece)
                    if len(out[0]) >= LISTED_PHRASES:
                        yield listed(out)
                        out = [[], [], [], [], []]
        if out[0]:
            yield listed(out)

    return run


def _sorted_suffixes(length: int):
    """Windows of phrases that stand earlier in the corpus too, by sorting the phrases' suffixes.

    Phrases arrive ordered by key, and equal windows have equal keys.
    """

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        place, tag, start = (rows.column(k).to_numpy() for k in ("place", "tag", "start"))
        column = pa.concat_arrays(rows.column("bytes").chunks)
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)
        counts = np.diff(bounds) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        suffixes = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(data, length)[bounds[owner] + inner]).view(f"S{length}").ravel()
        order = np.argsort(suffixes, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = suffixes[order[1:]] != suffixes[order[:-1]]
        run = np.cumsum(new) - 1
        # combine with corpus order: a suffix goes if an equal one has a smaller (document, start)
        at, where = start[owner] + inner, place[owner]
        ranked = np.lexsort((at[order], where[order], run))
        order, run = order[ranked], run[ranked]
        first = np.searchsorted(run, run, "left")
        later = (where[order] != where[order[first]]) | (at[order] != at[order[first]])
        gone = np.sort(order[later])
        edge = np.ones(len(gone), bool)
        edge[1:] = (np.diff(gone) != 1) | (owner[gone[1:]] != owner[gone[:-1]])
        begin = np.flatnonzero(edge)
        size = np.diff(np.append(begin, len(gone)))
        begin = gone[begin]
        return pa.RecordBatch.from_arrays(
            [pa.array(where[begin]), pa.array(tag[owner[begin]]), pa.array(at[begin]), pa.array(size)],
            ["place", "tag", "start", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (b.slice(k, SORTED_ROWS) for b in batches for k in range(0, len(b), SORTED_ROWS)):
            held.append(batch)
            if sum(b.nbytes for b in held) < SORTED_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))  # the last key may go on
            if cut:
                yield repeats(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held:
            yield repeats(pa.Table.from_batches(held))

    return run


def _widened(data: bytes, begin: int, end: int) -> tuple[int, int]:
    """A span of UTF-8 bytes with the whole of the characters at its borders."""
    while 0 < begin < len(data) and data[begin] & 0xC0 == 0x80:
        begin -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return begin, end


def _without(texts: pa.Array, removed: pa.Array, whole_characters: bool = False) -> pa.Array:
    """Texts without the bytes of their repeated windows."""
    kept, sizes, gone, spans = [], [], [], []
    for text, windows in zip(texts.cast(pa.large_binary()), removed):
        data, found = text.as_py() or b"", windows.values
        begin = end = np.zeros(0, np.int64)
        if found is not None and len(found):
            begin, end = found.field("start").to_numpy(), found.field("stop").to_numpy()
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], np.maximum.accumulate(end[order])
            new = np.ones(len(begin), bool)
            new[1:] = begin[1:] > end[:-1]
            begin, end = begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
        sizes.append(len(data))
        spans.append(len(begin))
        cuts = list(zip(begin.tolist(), end.tolist()))
        if whole_characters:
            cuts = [_widened(data, a, b) for a, b in cuts]
        data = b"".join([data[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(data)])])
        kept.append(data)
        gone.append(sizes[-1] - len(data))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, gone, spans))],
                                      ["kept_bytes", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = PASSAGE_BYTES, whole_characters: bool = False) -> DataFrame:
    """Cut from every text the bytes under ``length``-byte strings that stand earlier in the corpus.

    Texts count as UTF-8 bytes in the order of their ids, a string stands
    earlier in a document with a smaller id or further ahead in the same one,
    and strings are judged on the input, not on what is left of it.  Returns
    ``docs`` with ``kept_bytes`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of removed runs; existing
    columns of these names are replaced.  With ``whole_characters`` a character
    that a removed run cuts in half goes with it, so that text remains.

    Method: a rolling hash parses the corpus into phrases such that equal
    windows lie under equal triggers.  Of a phrase that occurs several times
    all but the first occurrence go at once.  Only triggers with different
    phrases need more: the suffixes of those phrases are sorted, and the
    order of the phrases in the corpus tells which of equal ones came first.

    A NULL text is empty, a NULL id comes after all others.  Rows with the
    same id count as one place: neither of two repeated rows removes the
    other.  An empty table gives an empty result.
    """
    place = F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("place")
    content = F.coalesce(F.col(text_col), F.lit(""))
    # texts at one place are told apart by their hashes; where every text has a place of its own, none are carried along
    shared = not docs.groupBy(place).count().filter("count > 1").isEmpty()
    text_tag = (F.xxhash64(content) if shared else F.lit(0).cast("bigint")).alias("tag")
    texts = docs.select(place, text_tag, content.alias("text"))
    parsed = texts.mapInArrow(_parse(length), "trigger bigint, phrase bigint, place bigint, tag bigint, spot bigint, "
                                              "again array<struct<place: bigint, tag: bigint, spot: bigint>>")
    same = Window.partitionBy("trigger")
    order = Window.partitionBy("trigger", "phrase").orderBy("place", F.shiftright("spot", _COUNT_BITS))
    found = (parsed.withColumn("repeated", F.rank().over(order) > 1)
             .withColumn("different", F.min("phrase").over(same) < F.max("phrase").over(same))
             .withColumn("busy", F.sum(F.when(~F.col("repeated"), 1).otherwise(0)).over(same) > MANY_PHRASES)
             .filter("repeated or different or size(again) > 0"))
    trigger = F.when(~F.col("repeated"), F.col("trigger")).alias("trigger")  # only needed to compare bytes
    uses = F.concat(F.array(F.struct("place", "tag", "spot", "repeated", "busy", trigger)), F.transform("again", lambda x: F.struct(
        x["place"].alias("place"), x["tag"].alias("tag"), x["spot"].alias("spot"), F.lit(True).alias("repeated"), F.lit(False).alias("busy"),
        F.lit(None).cast("bigint").alias("trigger"))))
    uses = materialize(found.select("different", F.explode(uses).alias("use")).filter("use.repeated or different")
                       .select("use.*"))

    wanted = uses.filter("not repeated").groupBy("place", "tag").agg(
        F.collect_list(F.struct("trigger", "spot", "busy")).alias("phrases"))
    dictionary = texts.select("place", "tag", "text").join(wanted, ["place", "tag"]).mapInArrow(
        _dictionary(length), "key bigint, place bigint, tag bigint, start bigint, bytes binary")
    inner = dictionary.repartition("key").sortWithinPartitions("key").mapInArrow(
        _sorted_suffixes(length), "place bigint, tag bigint, start bigint, count bigint")

    start = F.shiftright("spot", _COUNT_BITS)
    count = F.col("spot").bitwiseAND((1 << _COUNT_BITS) - 1)
    removed = (uses.filter("repeated").select("place", "tag", start.alias("start"), count.alias("count"))
               .unionByName(inner).groupBy("place", "tag")
               .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("count") + length - 1).alias("stop")))
                    .alias("removed")))
    removed = materialize(removed)
    results = ("kept_bytes", "n_bytes", "n_removed", "n_spans")

    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return _without(texts, removed, whole_characters)

    cut = F.arrow_udf(without, "struct<kept_bytes: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    rows = docs.select(F.struct("*").alias("row"), place, text_tag).join(removed, ["place", "tag"], "left")
    rows = rows.withColumn("cut", cut(F.col(f"row.{text_col}"), F.col("removed")))
    return rows.select(*[F.col(f"row.{c}") for c in docs.columns if c not in results], *[f"cut.{c}" for c in results])
