"""Near duplicates and repeated passages against brute force, on texts made up for the tests."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campuslens.llm.near_duplicates import near_duplicates
from campuslens.llm.repeated_passages import _parse, _sorted_suffixes, remove_repeated_passages

SCHEMA = "doc_id bigint, text string, node string, tag int"  # two columns with names that the operators use inside


def sentence(draw, n):
    return " ".join(draw.choice(["oak", "elm", "ash", "fir", "yew", "bay", "box", "fig", "plum", "Älm"])
                    + str(draw.randrange(40)) for _ in range(n))


def made_up_documents():
    """Copies, near copies of one base, a shared passage, and odd rows."""
    draw = random.Random(4)
    base = sentence(draw, 120).split()
    rows = [(k, sentence(draw, draw.randrange(1, 80))) for k in range(20)]
    for k in range(20, 60):  # near copies: a few words replaced
        words = list(base)
        for _ in range(draw.randrange(0, 14)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(1000)}"
        rows.append((k, " ".join(words)))
    passage = sentence(draw, 30)
    rows += [(k, f"{sentence(draw, 9)} {passage} {sentence(draw, 9)}") for k in range(60, 70)]
    rows += [(70, None), (71, ""), (72, " \t\n"), (73, "one"), (74, "ONE"), (None, rows[3][1]), (75, "ab" * 400),
             (5, rows[5][1]), (76, "x" * 99), (77, "x" * 100), (78, "x" * 101), (79, "é" * 120)]
    return [(i, text, "node", 1) for i, text in rows]


def groups_by_brute_force(rows, size, percent=80):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                part = [part[b] if p == part[a] else p for p in part]
    ids = {}
    for p, (i, *_) in zip(part, rows):
        ids[p] = min([x for x in (ids.get(p), i) if x is not None], default=None)
    return sorted(((i, len(s), ids[p], i == ids[p]) for (i, *_), s, p in zip(rows, sets, part)), key=str)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    rows = made_up_documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=size)
    assert sorted(map(tuple, found.collect()), key=str) == groups_by_brute_force(rows, size)


def test_large_families_of_short_texts_are_compared_in_small_chunks(spark, monkeypatch):
    import campuslens.llm.near_duplicates as module

    def chunk_sizes(percent):
        def run(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).value_lengths().cast(pa.int64()) for k in ("left", "right")], ["a", "b"])

        return run

    monkeypatch.setattr(module, "_chunk_links", chunk_sizes)
    nodes = spark.range(5000).withColumnRenamed("id", "node")
    found = module._remaining_links(
        nodes.select(F.lit(1).alias("token"), "node", F.lit(3).alias("n_shingles")),
        nodes.select("node", F.lit(0).cast("bigint").alias("home")),
        spark.createDataFrame([], "node bigint, component bigint"),
        nodes.select("node", F.array(F.lit(1), F.lit(2), F.col("node") + 3).alias("shingles")), 80).collect()
    assert max(max(r) for r in found) < 1500
    assert len(found) == 15  # five chunks, each with itself and every other


def passages_by_brute_force(rows, length):
    texts = [((i is None, i or 0), (text or "").encode()) for i, text, *_ in rows]
    first = {}
    for i, data in texts:
        for s in range(len(data) - length + 1):
            key = data[s:s + length]
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for (i, data), (doc_id, *_) in zip(texts, rows):
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < (i, s):
                gone[s:s + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((doc_id, bytes(x for x, g in zip(data, gone) if not g), len(data), sum(gone), runs))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(spark):
    rows = made_up_documents()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns[:4] == ["doc_id", "text", "node", "tag"]
    got = [(r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()]
    assert sorted(got, key=str) == passages_by_brute_force(rows, 100)


def test_many_texts_without_an_id_keep_their_own_removals(spark):
    draw = random.Random(6)
    shared = [sentence(draw, 30) for _ in range(40)]
    rows = [(None, f"{sentence(draw, draw.randrange(30))} {draw.choice(shared)}", "node", 1) for _ in range(3000)]
    rows += [(k, text, "node", 1) for k, text in enumerate(shared)]
    got = [(r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans)
           for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == passages_by_brute_force(rows, 100)


def test_only_characters_at_the_borders_of_a_cut_go_with_it(spark):
    import corpus_pipeline

    passage = "".join(chr(0x4E00 + 7 * k) for k in range(40))
    # made up for the test: 一 and 丁 share their first two bytes, and U+FFFD stands in the source
    rows = [(1, f"é{passage}一"), (2, f"a\ufffdb è{passage}丁 c\ufffd")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: "a\ufffdb è c\ufffd"}


def test_busy_triggers_are_compared_window_by_window(spark, monkeypatch):
    import campuslens.llm.repeated_passages as module

    monkeypatch.setattr(module, "MANY_PHRASES", 1)
    rows = made_up_documents()
    got = [(r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans)
           for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == passages_by_brute_force(rows, 100)


def test_everyday_wording_alone_brings_no_phrases_together():
    from campuslens.llm.repeated_passages import _phrases
    from campuslens.llm.textblocks import text_blocks

    draw = random.Random(8)
    wording = ["".join(draw.choices("abcdefgh", k=30)) for _ in range(12)]  # made-up lines that many texts use
    texts = ["".join(x for line in draw.choices(wording, k=4) for x in (line, "".join(draw.choices("rstuvwxyz", k=60)))) for _ in range(500)]
    phrases = {}
    for block in text_blocks(pa.array(texts)):
        trigger, phrase, *_ = _phrases(block, 100)
        for t, p in zip(trigger.tolist(), phrase.tolist()):
            phrases.setdefault(t, set()).add(p)
    assert max(map(len, phrases.values())) == 1


def test_a_task_needs_little_memory_beside_its_batch():
    # made up for the test: texts of 1,000 random words, and phrases of random bytes
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(1000)) for _ in range(400)]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["place", "tag", "text"])
    keys = pa.array(range(10_000), pa.int64())
    phrases = pa.RecordBatch.from_arrays([keys, keys, keys, keys, pa.array([draw.randbytes(160) for _ in keys], pa.binary())],
                                         ["key", "place", "tag", "start", "bytes"])
    for step, rows in ((_parse(100), batch), (_sorted_suffixes(100), phrases)):
        tracemalloc.start()
        for _ in step(iter([rows])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 48 << 20


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
