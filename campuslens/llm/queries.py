"""The corpus operators applied to a folder of tables, each over all of its rows."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.archives import read_index, write_archives
from campuslens.llm.bpe import BytePairVocabulary, round_trip
from campuslens.llm.chat import rotate_perspectives
from campuslens.llm.decontamination import benchmark_overlaps
from campuslens.llm.lexical_search import rank_documents
from campuslens.llm.main_text import extract_main_text, fit_labeller
from campuslens.llm.near_duplicates import near_duplicates
from campuslens.llm.packing import encode_words, pack_sequences
from campuslens.llm.repeated_passages import remove_repeated_passages
from campuslens.llm.sharding import assign_shards
from campuslens.llm.toxicity import LEAST_SCORE, fit_toxicity, score_toxicity
from campuslens.operators.reuse import materialize
from campuslens.sources.sinks import run_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the third that is kept for evaluation."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, source_dir, "labels").filter(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LEAST_SCORE).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that stand earlier in the corpus."""
    return remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = BytePairVocabulary.read(os.path.join(folder, VOCABULARY_FILE))
    return round_trip(_table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it stands there."""
    return benchmark_overlaps(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from the point of view of each participant."""
    return rotate_perspectives(_table(spark, source_dir, "conversations"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards by their id, and where they go when one more is added."""
    return assign_shards(_table(spark, source_dir, "documents"), 40).withColumn("law", F.lit("key"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to archives and found again in their index."""
    folder = run_folder(spark, "archives")
    write_archives(_table(spark, source_dir, "pages"), folder)
    return read_index(spark, folder).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured", "file", "offset", "length")


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, source_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def lexical_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), 20)


def _ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in ids])


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), encoding="utf-8") as file:
        encoded = encode_words(_table(spark, source_dir, "documents").select("doc_id", "text"), file.read(), end_id=1)
    encoded = materialize(encoded.drop("text"))  # so that Python workers with the tokenizer need no others beside them
    return pack_sequences(encoded, 4096).select(
        "doc_id", "piece", "start", "length", F.arrow_udf(_ids_checksum, "bigint")("ids").alias("ids_crc32"), "sequence_id", "offset")
