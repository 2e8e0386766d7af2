"""Toxicity, decontamination, tokens and fingerprints, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from campuslens.llm.bpe import BytePairVocabulary, decode_ids, encode_texts
from campuslens.llm.decontamination import benchmark_overlaps
from campuslens.llm.fingerprints import containment, fingerprint, likeness, sketch
from campuslens.llm.toxicity import fit_toxicity, passages, score_toxicity

WORDS = [a + b for a in ("lo", "mi", "ra", "te", "su", "va") for b in ("n", "rk", "st", "m", "ld", "pe", "x", "th")]


def text_of(draw, n):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", "."]) for _ in range(n))


def test_passages_are_the_maximal_segments():
    scores = {2: 3.0, 3: 1.0, 9: 2.0, 30: 5.0}
    found = passages(np.array(list(scores)), np.array(list(scores.values())), 0.5)
    assert [(a, b) for a, b, _ in found] == [(2, 3), (9, 9), (30, 30)]
    joined = passages(np.array([2, 3, 5]), np.array([3.0, 1.0, 2.0]), 0.5)
    assert joined == [(2, 5, 5.5)]


def test_toxicity_on_held_out_documents(spark):
    draw = random.Random(2)
    rows = []
    for k in range(900):  # invented insults stand for toxic words
        toxic = k % 5 == 0
        words = text_of(draw, draw.randrange(20, 200)).split()
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["blorg", "Snarf!", "quib"]))
        rows.append((k, " ".join(words), int(toxic), "kept"))
    rows += [(900, None, 0, "kept"), (901, "", 0, "kept"), (None, "blorg", None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, truth int, passages string")
    labels = docs.filter("doc_id % 3 <> 1").select("doc_id", F.col("truth").alias("toxic"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).filter("doc_id % 3 = 1 or doc_id >= 900").collect()
    assert all((r.toxicity >= 0.7) == bool(r.truth) for r in scored)
    unlabelled = fit_toxicity(docs, labels.limit(0))
    assert {r.toxicity for r in score_toxicity(docs, unlabelled).collect()} == {0.5}


def test_toxic_words_that_share_only_their_beginnings(spark):
    draw = random.Random(5)
    rows = []
    for k in range(1500):  # two invented languages; each toxic word of the second occurs about once
        toxic, second = k % 7 == 0, k % 3 == 0
        words = [("é" + w if second else w) for w in text_of(draw, draw.randrange(30, 200)).split()]
        for _ in range(5 if toxic else k % 10 == 0):  # a clean text may hold one such word
            ending = "".join(draw.choice("aeioukst") for _ in range(6))
            words.insert(draw.randrange(len(words)), draw.choice(["grumv", "Knölt"]) + ending if second else draw.choice(["blorg", "quib"]))
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, docs.filter("doc_id % 2 = 0"))).filter("doc_id % 2 = 1").collect()
    found = [r for r in scored if r.toxicity >= 0.7]
    assert sum(r.toxic for r in found) >= 0.95 * sum(r[2] for r in rows if r[0] % 2)
    assert sum(1 - r.toxic for r in found) <= 0.01 * len(scored)


def test_benchmark_items_are_found_with_a_fifth_of_their_words_replaced(spark):
    draw = random.Random(8)
    items = [(k, text_of(draw, draw.randrange(10, 50))) for k in range(30)] + [(30, None), (31, "too short"), (None, "x " * 9)]
    docs, expected = [], set()
    for k in range(120):
        words = text_of(draw, draw.randrange(0, 200)).split()
        if k % 3 == 0:
            item, source = draw.choice(items[:30])
            source = source.split()
            for place in draw.sample(range(len(source)), len(source) // 5 if k % 2 else 0):
                source[place] = "changed"
            words[draw.randrange(len(words) + 1):0] = source
            expected.add((k, item))
        docs.append((k, " ".join(words)))
    docs += [(200, None), (201, "")]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id bigint, text string"),
                               spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_parts_of_benchmark_items_are_found(spark):
    words = [f"word{k}" for k in range(100)]
    docs = {1: words[20:80], 2: [*words[:50], "inserted", *words[50:]], 3: ["ahead", *words[92:]], 4: words[:5], 5: words[::2]}
    found = benchmark_overlaps(spark.createDataFrame([(k, " ".join(x)) for k, x in docs.items()], "doc_id bigint, text string"),
                               spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string"))
    assert {r.doc_id: r.matched_words for r in found.collect()} == {1: 60, 2: 50, 3: 8}


def test_short_items_and_scripts_without_spaces(spark):
    draw = random.Random(3)
    chinese, thai = ("".join(chr(draw.randrange(*span)) for _ in range(60)) for span in ((0x4E00, 0x9FA5), (0x0E01, 0x0E2F)))
    items = {1: "Paris", 2: "north by east", 3: "a b c d e", 4: "f g h i j k l", 5: chinese, 6: thai, 7: "m n o p q r"}
    docs = {1: "in paris.", 2: "north by west", 3: "x a b new d e", 4: "f g h new j k l x", 5: f"前{chinese[10:50]}后", 6: f"x{thai}ก",
            7: "m n new p q r", 8: "go north by east", 9: "a new c d e", 10: "a b c new e", 11: "a new c new e", 12: chinese[:9]}
    found = benchmark_overlaps(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"),
                               spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {
        (1, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 2), (9, 3), (10, 3)}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizer_librarys(spark, tokenizer_file):
    draw = random.Random(6)
    letters = "abcdeth in'-_  \n0123éßñ中🎉<|>"
    texts = ["", None, "a" * 3000, " \n\n x", "I'll <|endoftext|> we'VE", "ab" * 2000 + "\x00", "½ ²³ Ⅷ", *WORDS]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(150))) for _ in range(400)]
    known = tokenizers.Tokenizer.from_file(tokenizer_file)
    vocabulary = BytePairVocabulary.read(tokenizer_file)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in decode_ids(encode_texts(docs, vocabulary), vocabulary).collect():
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_fingerprints_estimate_similarity_between_unequal_texts(spark):
    draw = random.Random(1)
    words = [f"{draw.choice(WORDS)}{draw.randrange(9999)}" for _ in range(8000)]
    whole, part = " ".join(words), " ".join(words[:2000])
    rows = [(whole, part, 0.25, 1.0), (whole, whole, 1.0, 1.0), ("one two", "one two", 1.0, 1.0), (None, " ", 1.0, 1.0),
            ("", whole, 0.0, 1.0), ("alone here", whole, 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "a string, b string, alike double, inside double")
    frame = frame.withColumn("x", sketch(F.col("a"))).withColumn("y", sketch(F.col("b")))
    got = frame.select("alike", "inside", likeness(F.col("x"), F.col("y")).alias("l"), containment(F.col("y"), F.col("x")).alias("c"),
                       fingerprint(F.col("x")).alias("f"), fingerprint(F.col("y")).alias("g")).collect()
    assert all(abs(r.alike - r.l) < 0.06 for r in got)
    assert got[0].c == 1.0 and got[2].f == got[2].g != "" and got[3].f == ""


def test_short_texts_inside_a_long_one_are_never_called_absent(spark):
    words = [f"word{k}" for k in range(600)]
    rows = [(" ".join(words[k:k + 14]), " ".join(words)) for k in range(0, 580, 10)]
    frame = spark.createDataFrame(rows, "a string, b string").select(containment(sketch(F.col("a")), sketch(F.col("b"))).alias("c"))
    assert {r.c for r in frame.collect()} == {None, 1.0}
