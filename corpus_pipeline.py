"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that its predecessor kept. ``run`` writes
each stage's result as Parquet under the shared checkpoint folder and hands the files to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.decontamination import contained_items
from shelfwatch.llm.packing import pack
from shelfwatch.llm.quality import quality_scores
from shelfwatch.llm.simhash import near_duplicates
from shelfwatch.llm.substring_dedup import remove_repeats
from shelfwatch.llm.tables import read, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_scores(docs, read(spark, data_dir, "labels"), keep=("lang", "source", "n_chars")).where("score >= 0.5").select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component.

    Documents without an id count by their text, after those that have one. Rows with the same id and
    text are one document.
    """
    digest = F.xxhash64("text")
    without_id = F.shiftrightunsigned(digest, 2).bitwiseOR(1 << 62)
    keyed = docs.select(F.coalesce("doc_id", without_id).alias("key"), digest.alias("digest"), *COLUMNS)
    first = near_duplicates(keyed, "key").where("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key", "digest"]).select(COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those left without words go."""
    kept = remove_repeats(docs, keep=("lang", "source")).where("n_words > n_removed OR n_words = 0")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    found = contained_items(docs, read(spark, data_dir, "benchmark")).select(F.struct("doc_id").alias("document")).distinct()
    return docs.select(F.struct("doc_id").alias("document"), *COLUMNS).join(found, "document", "left_anti").select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: each piece with its token ids and place."""
    return pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
