"""Runnable jobs over a data folder: ``job(spark, data_dir) -> DataFrame``, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.alignment import align_tokenizers
from shelfwatch.llm.chat_tree import format_conversations, read_conversations
from shelfwatch.llm.decontamination import contained_items
from shelfwatch.llm.language_id import fit, identify
from shelfwatch.llm.language_model import score_texts
from shelfwatch.llm.neighbours import nearest
from shelfwatch.llm.packing import pack
from shelfwatch.llm.quality import quality_scores
from shelfwatch.llm.simhash import near_duplicates
from shelfwatch.llm.substring_dedup import remove_repeats
from shelfwatch.llm.tables import read, remainder
from shelfwatch.llm.toxicity import toxicity_scores

# A word: a run of characters other than ASCII white space.
SPACES = r"[ \t-\r]+"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that stand earlier in the corpus are gone.

    ``kept_sha256`` is the digest of the kept words joined by single spaces.
    """
    kept = remove_repeats(read(spark, data_dir, "documents"))
    joined = F.trim(F.regexp_replace("text", SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    return pack(read(spark, data_dir, "documents"), with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations as they are read back from their formatted prefix tree.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn; the loss columns are over the
    texts under the loss mask.
    """
    talks = read_conversations(format_conversations(turns))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
                        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                        F.aggregate("turns.formatted_chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of four fifths of the corpus."""
    held_out = remainder("doc_id", 5) == 1
    scored = score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    documents = read(spark, data_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    found = identify(documents, fit(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from two thirds of the labels."""
    held_out = remainder("doc_id", 3) == 1
    scored = quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from three quarters of the labels."""
    held_out = remainder("doc_id", 4) == 2
    scored = toxicity_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return align_tokenizers(read(spark, data_dir, "documents")).documents
