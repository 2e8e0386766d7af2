"""Ranked search, sequence packing and manifests against plain Python, on rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campuslens.llm import lexical_search
from campuslens.llm.lexical_search import index_documents, search_documents
from campuslens.llm.manifest import build_manifest, fold_proof, row_digest
from campuslens.llm.packing import best_two_fit, encode_words, pack_sequences

SCHEMA = "doc_id bigint, text string, lang string, n_terms int, score int, rank int, piece int, proof int"  # clashing names
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_documents(n=300):
    """Texts of common and rare words, copies, and odd rows."""
    draw = random.Random(7)
    words = [f"{stem}{k}" for k in range(60) for stem in ("oak", "Elm", "été", "x")]
    texts = [" ".join(words[min(int(draw.expovariate(0.02)), 239)] for _ in range(draw.randrange(1, 60))) for _ in range(n)]
    texts[:12] = [None, "", " \n\t", "oak1", "OAK1", "-- !", "oak1 " * 9_000, "été1", "it's <|endoftext|> 12\x1c3", "á ́b", "ß", "东京 oak2"]
    texts[20:60] = [texts[20]] * 40
    return [(k, t, draw.choice(["en", "de", None, ""]), 1, 2, 3, 4, 5) for k, t in enumerate(texts)]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_brute_force(docs, queries, k):
    counts = {i: Counter(terms(t)) for i, t, *_ in docs}
    size = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in queries:
        scores = defaultdict(int)
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
            for i, c in counts.items():
                if c[term]:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * (75 + 25 * size[i] * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_search_finds_the_best_documents(spark, monkeypatch):
    docs = made_up_documents()
    queries = [(1, "oak1 oak1 Elm7 x59"), (2, "été1!"), (3, None), (4, ""), (5, "nowhere"), (6, docs[20][1]), (7, docs[99][1])]
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 60)  # several blocks of queries
    index = index_documents(spark.createDataFrame(docs, SCHEMA).repartition(3)).persist()
    found = search_documents(index, spark.createDataFrame(queries, "item_id int, text string"), 5)
    assert sorted(tuple(r) for r in found.collect()) == ranked_by_brute_force(docs, queries, 5)
    empty = index_documents(spark.createDataFrame([], SCHEMA))
    assert search_documents(empty, spark.createDataFrame(queries, "item_id int, text string"), 5).count() == 0
    assert search_documents(index, spark.createDataFrame([], "item_id int, text string"), 5).count() == 0


def test_index_counts_terms(spark):
    rows = {r.doc_id: r for r in index_documents(spark.createDataFrame(made_up_documents(40), SCHEMA)).collect()}
    for i, text, *_ in made_up_documents(40):
        assert rows[i].n_terms == len(terms(text))
        assert sorted(np.frombuffer(rows[i].uses, np.uint32)) == sorted(Counter(terms(text)).values())
        assert max(rows[i].sketch) == min(255, max(Counter(terms(text)).values(), default=0))


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_the_library_does(spark):
    library = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoded = encode_words(spark.createDataFrame(made_up_documents(), SCHEMA), file.read(), end_id=1)
    for row in encoded.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("lengths", [[], [10], [7, 3, 3, 4, 6, 5, 5, 2], [6] * 30 + [4] * 9, list(range(1, 11)) * 7])
def test_sequences_hold_every_piece_once(lengths):
    size = 10
    rows = best_two_fit(np.bincount(lengths, minlength=size + 1) if lengths else np.zeros(size + 1, int))
    held, seen = defaultdict(list), Counter()
    for length, first, copies, times, sequence, offset in rows.tolist():
        assert first == seen[length]
        seen[length] += copies * times
        for k in range(copies * times):
            held[sequence + k % times].append((offset + k // times * length, length))
    assert seen == Counter(lengths)
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert len(held) <= 11 / 9 * sum(lengths) / size + max(1, sum(n > size // 2 for n in lengths))


def test_two_documents_replace_the_shortest():
    # filled greedily, 6 + 3 leave one token unused and three sequences; 6 + (2 + 2) leave none
    rows = best_two_fit(np.bincount([6, 3, 2, 2, 5, 2], minlength=11))
    first = sorted(r[0] for r in rows.tolist() if r[4] == 0 for _ in range(r[2]))
    assert first == [2, 2, 6] and rows[:, 4].max() == 1


def test_pieces_keep_their_tokens_and_columns(spark):
    draw = random.Random(3)
    docs = [(k, [draw.randrange(99) for _ in range(draw.choice([1, 3, 3, 3, 8, 16, 25]))], "own") for k in range(500)]
    docs += [(None, [1, 2], None), (3, docs[3][1], "own"), (900, [], "own"), (901, None, "own")]
    df = spark.createDataFrame(docs, "doc_id bigint, ids array<int>, start string").repartition(5)
    rows = pack_sequences(df, 8).collect()
    pieces = Counter((i, p, p * 8, tuple(ids[p * 8:p * 8 + 8])) for i, ids, _ in docs if ids for p in range(-(-len(ids) // 8)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in rows) == pieces
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length == len(r.ids) and r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 8 and len(ends) <= 1.05 * sum(ends.values()) / 8
    assert pack_sequences(df.limit(0), 8).count() == 0


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        at = levels[-1]
        levels.append([sha256("".join(at[k:k + 2]).encode()).hexdigest() for k in range(0, len(at), 2)])
    return levels


def test_manifest_equals_a_plain_tree(spark):
    docs = [(k * k * 977 - 5_000, *row[1:]) for k, row in enumerate(made_up_documents(400))]  # ids far apart, some negative
    df = spark.createDataFrame(docs, SCHEMA).repartition(4)
    rows = build_manifest(df.withColumn("leaf", row_digest("doc_id", "lang", "text")), "lang", "doc_id")
    rows = rows.withColumn("ok", fold_proof("leaf", "proof") == F.col("root")).collect()
    groups = defaultdict(list)
    for i, text, lang, *_ in sorted(docs):
        groups[lang].append(sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)).encode()).hexdigest())
    subroots = {lang: tree(leaves)[-1][0] for lang, leaves in groups.items()}
    root = tree([subroots[lang] for lang in (None, "", "de", "en")])[-1][0]
    assert Counter(r.leaf for r in rows) == Counter(leaf for leaves in groups.values() for leaf in leaves)
    assert all(r.ok and r.root == root and r.subroot == subroots[r.lang] for r in rows)


def test_manifest_of_large_groups_and_changed_rows(spark):
    df = spark.range(9_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), row_digest("id").alias("leaf"))
    rows = build_manifest(df, "lang", "doc_id")
    leaves = [sha256(f"{len(str(k))}:{k}".encode()).hexdigest() for k in range(9_000)]
    changed = F.when(F.col("doc_id") % 3 == 0, F.reverse("leaf")).otherwise(F.col("leaf"))
    found = rows.withColumn("now", changed).select("doc_id", "root", (fold_proof("now", "proof") == F.col("root")).alias("ok")).collect()
    assert {r.root for r in found} == {tree(leaves)[-1][0]}
    assert len(found) == 9_000 and all(r.ok == (r.doc_id % 3 > 0) for r in found)


def test_manifest_of_missing_and_repeated_ids(spark):
    rows = [(1, "en", "a"), (1, "en", "b"), (None, "en", "c"), (None, "en", "c"), (2, "en", "d"), (1, "de", "e"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("leaf", row_digest("text"))
    found = build_manifest(df, "lang", "doc_id").withColumn("ok", fold_proof("leaf", "proof") == F.col("root")).collect()
    assert len(found) == len(rows) and all(r.ok for r in found) and len({r.root for r in found}) == 1
    late = sorted(sha256(f"1:{t}".encode()).hexdigest() for t in "abc")
    assert {r.subroot for r in found if r.lang == "en"} == {tree([sha256(b"1:d").hexdigest(), *late])[-1][0]}
    assert build_manifest(df.limit(0), "lang", "doc_id").count() == 0
