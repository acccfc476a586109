"""Finding benchmark items inside documents, with DataFrame functions alone.

An item is inside a document if at least ``threshold`` of the item's word shingles are among the
document's. Items are much shorter than documents, so similarity of whole signatures says nothing;
the search is for containment. Each item is represented by its MinHash values: the shingles that are
smallest under several hash functions. A document that contains the item has each of those with the
share of shingles it contains, so a candidate shares one value at least.

How many values an item needs depends on its size, so items are partitioned by size: of an item with n
shingles, a document at the threshold lacks at most m = n - ceil(threshold * n). Small partitions keep m + 1
different values, of which such a document has at least one for certain; larger ones keep ``probes`` values
at least and miss an item at the threshold with a chance of at most (1 - threshold) ** probes. Candidates
are then verified on the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tables import stored

SHINGLE = 5
THRESHOLD = 0.8
PROBES = 12


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    last = F.size(words) - size
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, size)))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def _words(text: Column) -> Column:
    """Words in lower case; null and blank texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def contained_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                    text_column: str = "text", shingle: int = SHINGLE, threshold: float = THRESHOLD, probes: int = PROBES) -> DataFrame:
    """One row per document and item inside it: both ids, ``shared`` and ``item_shingles`` (numbers of
    different shingles) and ``containment``, their quotient.

    An item with fewer words than a shingle is one shingle of its own length. Items and documents without words (null, empty,
    blank) match nothing. Repeated rows give one result; rows that share an id count as one text. Rows
    with a null id take part. Other columns are not read. Either table may be empty.
    """
    # Ids travel inside structs, which are never null and so join like any other value.
    items = benchmark.select(F.struct(F.col(item_column).alias("id")).alias("item"), _words(F.col(text_column)).alias("words")).where("size(words) > 0")
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < shingle).distinct().collect())
    own = F.coalesce(*[F.when(F.size("words") == n, _shingles(F.col("words"), n)) for n in short], _shingles(F.col("words"), shingle))
    items = items.select("item", F.explode(own).alias("shingle")).groupBy("item").agg(F.collect_set("shingle").alias("all"))
    items = items.withColumn("item_shingles", F.size("all"))

    # Each hash function is the base hash with another seed.
    by_size = F.col("item_shingles") - F.ceil(F.col("item_shingles") * threshold - 1e-9).cast("int") + 1
    smallest = F.slice(F.sort_array("all"), F.lit(1), by_size)
    minima = F.array(*[F.array_min(F.transform("all", lambda s, i=i: F.struct(F.xxhash64(s, F.lit(i)), s.alias("shingle"))))["shingle"] for i in range(probes)])
    signatures = items.select("item", F.explode(F.when(by_size <= probes, smallest).otherwise(F.array_distinct(minima))).alias("shingle"))

    texts = documents.select(F.struct(F.col(id_column).alias("id")).alias("doc"), F.col(text_column).alias("text"))

    def exploded(rows: DataFrame) -> DataFrame:
        rows = rows.select("doc", _words(F.col("text")).alias("words"))
        every = F.concat(*[_shingles(F.col("words"), n) for n in [*short, shingle]])
        return rows.select("doc", F.explode(every).alias("shingle"))

    candidates = stored(exploded(texts).join(signatures, "shingle").select("doc", "item").distinct(), "candidates")
    again = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    # Each candidate looks for its item's shingles in its own document.
    wanted = candidates.join(items.select("item", "item_shingles", F.explode("all").alias("shingle")), "item")
    verified = wanted.join(exploded(again), ["doc", "shingle"], "left_semi").groupBy("doc", "item", "item_shingles").agg(F.count("*").alias("shared"))
    return verified.where(F.col("shared") >= F.col("item_shingles") * threshold - 1e-9).select(
        F.col("doc.id").alias(id_column), F.col("item.id").alias(item_column), "shared", "item_shingles",
        (F.col("shared") / F.col("item_shingles")).alias("containment"))
