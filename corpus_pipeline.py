"""Cleans a document corpus for language-model training, stage by stage.

Every stage reads what its predecessor kept and writes a table of its own:
toxic documents go, one document of each group of near duplicates stays,
passages that stand earlier in the corpus are cut, documents with benchmark
items go, and what is left is encoded as token ids.

Documents without text pass every stage, and so do rows whose id is NULL or
repeated; of rows that equal each other in id and text one stays.  Empty
tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.bpe import BytePairVocabulary, encode_texts
from campuslens.llm.decontamination import LEAST_RUN, benchmark_overlaps
from campuslens.llm.near_duplicates import near_duplicates
from campuslens.llm.repeated_passages import remove_repeated_passages
from campuslens.llm.toxicity import LEAST_SCORE, fit_toxicity, score_toxicity
from campuslens.operators.reuse import materialize

VOCABULARY_FILE = "byte_bpe_50k.json"
# A benchmark item of fewer words than make a leak on their own, such as an
# answer "yes", is a leak only while it stands in no more than this share of
# the documents; beyond, it is everyday wording.
RARE_SHARE = 0.001


def _with_key(docs: DataFrame) -> DataFrame:
    """A key for each row from its id and text, so that rows without an id can be told apart."""
    return docs.withColumn("__key", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose toxicity, learned from the labels, stays below the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < LEAST_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word shingles."""
    keyed = _with_key(docs)
    kept = near_duplicates(keyed, id_col="__key").filter("kept").select("__key").distinct()
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut 100-byte strings that stand earlier in the corpus; a character cut in half goes with them."""
    cut = remove_repeated_passages(docs, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_bytes").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item, whole or in part; short items count only if they are rare."""
    keyed = _with_key(docs)
    leaks = materialize(benchmark_overlaps(keyed, spark.read.parquet(f"{source_dir}/benchmark.parquet"), id_col="__key"))
    few = max(1, int(RARE_SHARE * docs.count()))
    short = F.col("matched_words") < LEAST_RUN
    common = leaks.filter(short).groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > few).select("item_id")
    leaks = leaks.filter(~short).unionByName(leaks.filter(short).join(common, "item_id", "left_anti"))
    return keyed.join(leaks.select("__key").distinct(), "__key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    vocabulary = BytePairVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
