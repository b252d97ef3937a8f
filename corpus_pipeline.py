"""From raw documents to packed training sequences, one stage after another.

Each stage takes the Spark session, the documents that the stage before kept, and the folder of
tables, where it finds the labels to learn from. All but the last return the documents that
they keep, with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.near_duplicates import MOST_BROADCAST, near_duplicate_groups
from wardflow.llm.quality import quality_model, quality_score
from wardflow.llm.queries import packed_pieces, tokenizer_file
from wardflow.llm.toxicity import toxicity_model, toxicity_score
from wardflow.sources.tables import fresh_dir, load

# Documents are copies when they share this much of their shingles' union.
COPY_PERCENT = 80


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more."""
    return docs.where(toxicity_score(toxicity_model(docs, load(spark, sf_dir, "labels")))("text") < 0.7)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score under 0.5."""
    return docs.where(quality_score(quality_model(docs, load(spark, sf_dir, "labels")))("text") >= 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each set of repeated rows."""
    groups = near_duplicate_groups(docs, COPY_PERCENT).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    special = groups.where("doc_id is not null and (not kept or rows > 1)").checkpoint()
    if special.count() <= MOST_BROADCAST:
        special = F.broadcast(special)
    once = docs.join(special, "doc_id", "left_anti")
    repeated = docs.join(special.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packed_pieces(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near duplicates", without_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = load(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
