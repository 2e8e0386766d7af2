"""The cleaning pipeline from end to end, on documents made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def text_of(draw, n):
    return " ".join(draw.choice("lomirates") + draw.choice("aeiou") + draw.choice(["n", "rk", "st", "ld"]) + str(draw.randrange(60)) for _ in range(n))


def test_every_stage_takes_out_what_it_should(spark, tmp_path):
    draw = random.Random(12)
    texts = {k: text_of(draw, draw.randrange(60, 120)) for k in range(400)}
    toxic = set(range(0, 400, 8))
    for k in toxic:  # invented insults stand for toxic words
        texts[k] = "blorg snarf " + texts[k] + " you quib blorg"
    item, passage = text_of(draw, 20), text_of(draw, 40)
    texts |= {500: texts[1], 501: texts[1].replace(" ", "  ") + " end", 502: f"{text_of(draw, 30)} {item} {text_of(draw, 30)}",
              503: f"{text_of(draw, 50)} {passage}", 504: f"{text_of(draw, 50)} {passage}", 505: None, 506: "",
              **{600 + k: text_of(draw, 60) + " yes indeed" for k in range(20)}}
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    tables = {"documents": docs,
              "labels": docs.select("doc_id", F.lit(1).alias("quality"), F.col("doc_id").isin(list(toxic)).cast("int").alias("toxic")),
              "benchmark": spark.createDataFrame([(1, item), (2, "yes indeed"), (3, None)], "item_id bigint, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    copies = {1, 500, 501}
    assert set(texts) - set(rows) == toxic | {502} | (copies - set(rows)) and len(copies & set(rows)) == 1
    assert rows[505].n_tokens == rows[506].n_tokens == 0
    assert rows[504].n_tokens < 0.75 * rows[503].n_tokens  # the repeated passage stays where it stands first

    empty = tmp_path / "empty"
    for name, table in tables.items():
        table.limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
