"""Archives, main texts, chat perspectives and shards, on rows made up for the tests."""

import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from campuslens.llm.archives import LoserTree, _order, read_index, url_key, write_archives
from campuslens.llm.chat import rotate_perspectives
from campuslens.llm.main_text import extract_main_text, fit_labeller, layout, leaves
from campuslens.llm.sharding import assign_shards, jump_shard


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(0)
    for k in range(12):
        runs = [sorted(({"url_key": str(draw.randrange(20)), "captured": "", "capture_id": draw.choice([None, draw.randrange(9)]),
                         "file": "", "offset": 0} for _ in range(draw.randrange(8))), key=_order) for _ in range(k)]
        assert [_order(x) for x in LoserTree(runs)] == sorted(_order(x) for run in runs for x in run)


def test_url_keys_ignore_scheme_port_and_fragment():
    assert url_key("https://www.Example.com:443/A?b=1#top") == "com,example)/A?b=1" == url_key("http://example.com/A?b=1")


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>" + "é" * 60
    rows = [(3, "http://b.org/", long), (1, "http://a.org/x", long), (2, "http://a.org/", "short"), (4, None, "short"),
            (5, "http://a.org/", None), (None, "http://c.org/", long), (6, "bad\r\nurl", "a\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    folder = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    found = read_index(spark, folder).collect()
    got = {r.capture_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found}
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = page == 3
        assert got[page] == ("revisit" if revisit else "response", 1 if revisit else None, len(data),
                             hashlib.sha256(data).hexdigest())
    keys = [(r.url_key, r.captured) for r in found]
    assert keys == sorted(keys) and len(found) == len(rows)
    for r in found:  # each entry points at its record
        with gzip.open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            assert file.read(r.length).startswith(b"WARC/1.1\r\n")


def test_labeller_on_layouts_that_it_has_not_seen(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choice(["alder", "birch", "cedar", "maple"]) for _ in range(draw.randrange(3, 60))) + "." for _ in range(80)]
    pages = spark.createDataFrame([("<p>".join(texts),)], "html string")
    labeller = fit_labeller(pages)
    made = [layout(texts, random.Random(1000 + k)) for k in range(200)]
    made = [m for m in made if m[0]]
    scores = labeller.scores([page for page, _ in made])
    truth = [label for _, labels in made for label in labels]
    assert sum((p >= 0.5) == bool(t) for p, t in zip(scores, truth)) >= 0.98 * len(truth)
    html = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<article><h1>Cedar &amp; maple</h1><p>A tree  is\n tall.<p>It <b>grows</b>.</article><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r.main_text for r in extract_main_text(rows, labeller).collect()] == ["Cedar & maple\nA tree is tall.\nIt grows.", "", ""]
    deep = "<div>" * 9 + "".join(f"<p>{t}</p>" for t in texts[:6]) + "</div>" * 9
    pages = [f"<body><nav><a>Home</a></nav><{tag}>{deep}</{tag.split()[0]}>" for tag in ("article", "div class=comments")]
    found = extract_main_text(spark.createDataFrame([(p,) for p in pages], "html string"), labeller).collect()
    assert [r.main_text for r in found] == ["\n".join(texts[:6]), ""]


def test_a_head_may_lack_its_end_tag():
    def text(html):
        return [leaf.text for leaf in leaves(html)]

    assert text("<html><head><title>x</title><body><article>One<p>Two</article>") == ["One", "Two"]
    assert text("<head><meta charset=utf-8><title>x</title><p>One") == ["One"]
    assert text("<head><title>x</title>One<p>Two") == ["One", "Two"]
    assert text("<head><noscript><img src=a>no</noscript><style>p {}</style><title>x</title></head><p>One") == ["One"]


def test_every_participant_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be kind.", 0), (1, 1, "ann", "Hi", 0), (1, 2, "bob", None, 0), (1, 3, "cy", "Yo", 0), (1, 3, "cy", "Yo", 0),
             (2, None, None, "lost", 0), (None, 1, "ann", "x", 0), (3, 5, "ann", "a", 0), (3, 2005, "ann", "b", 0)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, part int")).collect()
    seen = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert set(seen) == {(1, "ann", 0), (1, "bob", 0), (1, "cy", 0), (3, "ann", 0), (3, "ann", 2)}
    ann = seen[1, "ann", 0]
    assert ann.text == ("<|system|>Be kind.<|end|>\n<|assistant|>Hi<|end|>\n<|user|>bob: <|end|>\n"
                        "<|user|>cy: Yo<|end|>\n<|user|>cy: Yo<|end|>\n")
    trained, at = [], 0
    for run in ann.mask:
        trained += [ann.text[at:at + run.chars]] * run.train
        at += run.chars
    assert trained == ["Hi<|end|>\n"] and at == len(ann.text)


def test_shards_move_only_into_the_new_one(spark):
    keys = spark.range(50_000).select([jump_shard(F.xxhash64("id"), n).alias(f"s{n}") for n in (1, 7, 8)])
    assert keys.filter("s1 <> 0 or s7 < 0 or s7 > 6").count() == 0
    assert keys.filter("s7 <> s8 and s8 <> 7").count() == 0
    sizes = [r["count"] for r in keys.groupBy("s8").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.1 * 6250


def test_slots_are_gapless_with_odd_rows(spark):
    rows = [(k, "t" * k, 1) for k in range(200)] + [(None, None, 1), (None, "x", 1), (7, "t" * 7, 1)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, key int"), 5).collect()
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len(found) == len(rows)
