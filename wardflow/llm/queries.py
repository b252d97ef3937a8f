"""Ready-made corpus jobs: each takes a Spark session and the folder of tables.

Fixed folds keep held-out rows out of training: they depend only on crc32 of the doc_id
written as text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_pairs import round_trip
from wardflow.llm.fill_in_middle import fill_in_middle, restored
from wardflow.llm.languages import language_of, language_prototypes
from wardflow.llm.largest_products import largest_products
from wardflow.llm.main_text import main_text, text_extractor
from wardflow.llm.near_duplicates import near_duplicate_groups
from wardflow.llm.neighbours import nearest_neighbours
from wardflow.llm.packing import pack, token_pieces
from wardflow.llm.quality import quality_model, quality_score
from wardflow.llm.samples import key_remainder
from wardflow.llm.toxicity import toxicity_model, toxicity_score
from wardflow.llm.url_rules import judge_urls
from wardflow.sources.tables import load

# Host, start of the path, and what happens to pages they fit.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _in_fold(divisor: int, remainder: int):
    return F.coalesce(key_remainder("doc_id", divisor) == remainder, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = load(spark, base_dir, "documents")
    prototypes = language_prototypes(docs.where(~_in_fold(5, 0)))
    found = docs.select("doc_id", _in_fold(5, 0).alias("held_out"), language_of(prototypes)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether ``URL_RULES`` allow or block every page, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(load(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = load(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of ``docs(doc_id, text)`` goes in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = (token_pieces(docs, tokenizer)
              .select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                      F.crc32("ids").alias("ids_crc32")).checkpoint())
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents tokenized and packed into as few sequences as possible."""
    return packed_pieces(load(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from two of three folds."""
    docs = load(spark, base_dir, "documents")
    score = quality_score(quality_model(docs, load(spark, base_dir, "labels")))
    found = docs.select("doc_id", _in_fold(3, 1).alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and checksums of every document's byte-pair ids and of the text decoded from them."""
    audited = round_trip(tokenizer_file("byte_bpe_50k.json"))
    return load(spark, base_dir, "documents").select("doc_id", audited("text").alias("found")).select("doc_id", "found.*")


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicate_groups(load(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two of three folds."""
    docs = load(spark, base_dir, "documents")
    score = toxicity_score(toxicity_model(docs, load(spark, base_dir, "labels")))
    found = docs.select("doc_id", _in_fold(3, 1).alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    found = load(spark, base_dir, "pages").select("page_id", "url", main_text(text_extractor())("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner products with every fiftieth one."""
    vectors = load(spark, base_dir, "embeddings")
    return largest_products(vectors.where("vec_id % 50 = 0"), vectors)


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document was rearranged for filling gaps, with checksums of the result and of the text rebuilt from it."""
    moved = load(spark, base_dir, "documents").select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("moved"))
    found = moved.select("doc_id", "moved.*")
    back = restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"))
