"""Fingerprints against the exact share of common shingles."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.fingerprints import KEPT, SHINGLE, likeness, merged, with_fingerprints, written

SCHEMA = "doc_id long, text string, own int, row string, fingerprint string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijé", k=rng.randint(2, 9))) for _ in range(3000)]
    long = " ".join(rng.choices(words, k=6000))
    return {0: long, 1: long[9000:12000], 2: long[:15000] + " ".join(rng.choices(words, k=3000)), 3: " ".join(rng.choices(words, k=400)),
            4: "short", 5: "short", 6: "", 7: None, 8: "exactly 12 b", 9: long, 10: "a text of few words"}


@pytest.fixture(scope="module")
def prints(spark, texts):
    rows = spark.createDataFrame([(i, t, 1, "x", "old") for i, t in texts.items()], SCHEMA)
    return with_fingerprints(rows, fingerprint="text").select("doc_id", "own", "row", "fingerprint").persist()


def shingles(text):
    data = (text or "").encode()
    return {data[i : i + SHINGLE] for i in range(max(1, len(data) - SHINGLE + 1))} if data else set()


def test_likeness_estimates_the_share_of_common_shingles(prints, texts):
    a, b = (prints.select(F.col("doc_id").alias(i), F.col("fingerprint").alias(p)) for i, p in (("i", "a"), ("j", "b")))
    for i, j, near in a.crossJoin(b).select("i", "j", likeness("a", "b")).collect():
        x, y = shingles(texts[i]), shingles(texts[j])
        exact = len(x & y) / min(len(x), len(y)) if x and y else float(x == y)
        assert near == pytest.approx(exact, abs=0.1 if min(len(x), len(y)) > 1000 else 1e-9), (i, j)


def test_other_columns_stay_and_equal_texts_have_equal_fingerprints(prints):
    got = {r.doc_id: r for r in prints.withColumn("as_text", written("fingerprint")).collect()}
    assert all((r.own, r.row) == (1, "x") for r in got.values())
    assert got[0].fingerprint == got[9].fingerprint and got[4].as_text == got[5].as_text and got[6].as_text == got[7].as_text == ""
    for r in got.values():
        assert [int(r.as_text[k : k + 12], 16) for k in range(0, len(r.as_text), 12)] == r.fingerprint == sorted(set(r.fingerprint))
        assert max(r.fingerprint, default=0) < KEPT or len(r.fingerprint) == 1


def test_merging_gives_the_fingerprint_of_all_shingles(spark, prints):
    own = {r.doc_id: r.fingerprint for r in prints.collect()}
    pairs = spark.createDataFrame([(own[i], own[j]) for i in own for j in own], "a array<long>, b array<long>")
    for a, b, both in pairs.select("a", "b", merged("a", "b")).collect():
        every = sorted({*a, *b})
        assert both == ([h for h in every if h < KEPT] or every[:1])
