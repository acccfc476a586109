"""Near duplicates, repeated passages and benchmark items against brute force on small rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwatch.llm.decontamination import contained_items
from shelfwatch.llm.simhash import fingerprints, link_groups, near_duplicates
from shelfwatch.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, lang string, chunk int, score double, fp long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, shared passages, a text of one word, blanks, nulls and wide spaces."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", " x", "Zz"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = make(45)
    rows = [make(rng.randint(1, 200)) for _ in range(30)]
    rows += [f"{make(5)}\n\n{shared}\t {make(9)}" for _ in range(6)] + [shared + " " + shared]
    rows += [rows[3], rows[3], rows[4] + " more", "one", "", None, " \n ", make(3000)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, 0.0, 7) for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_match_brute_force(documents, texts):
    first = {}
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 19):
            first.setdefault(tuple(w[k : k + 20]), (i, k))
    got = {r.doc_id: r for r in remove_repeats(documents, keep=("lang",)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = words(t)
        gone = {p for k in range(len(w) - 19) if first[tuple(w[k : k + 20])] < (i, k) for p in range(k, k + 20)}
        assert words(got[i].text) == [x for p, x in enumerate(w) if p not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].lang) == (len(w), len(gone), "en")
        assert {p for a, b in got[i].removed for p in range(a, b)} == gone


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    long = " ".join(f"a{i}" for i in range(30))
    rows = spark.createDataFrame([(1, long), (1, long), (None, long), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id is not None, r.doc_id or 0, r.n_removed) for r in remove_repeats(rows).collect())
    assert got == [(False, 0, 0), (True, 1, 30), (True, 1, 30), (True, 2, 0)]


def fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_match_brute_force(documents, texts):
    fps = np.array([fingerprint(t) for t in texts], dtype=np.uint64)
    assert fingerprints(pa.array(texts)).tolist() == fps.tolist()
    root = list(range(len(fps)))
    for _ in fps:
        for i in range(len(fps)):
            root[i] = min(root[j] for j in np.flatnonzero(np.bitwise_count(fps ^ fps[i]) <= 4))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents).collect()}
    assert got == {i: (int(f), root[i]) for i, f in enumerate(fps)}


@pytest.mark.parametrize("radius", [1, 3, 4, 6])
def test_bit_slices_find_the_links_of_a_plain_comparison(radius):
    rng = np.random.default_rng(radius)
    centre = rng.integers(0, 2**63, 3, dtype=np.uint64)
    near = [c ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k, dtype=np.uint64)) for c in centre for k in range(1, 9) for _ in range(12)]
    group = np.unique(np.array(near, dtype=np.uint64))
    a, b = link_groups([group, group[:1], group[:70]], radius)
    label = {int(x): int(x) for x in group} | dict(zip(a.tolist(), b.tolist()))
    linked = np.bitwise_count(group[:, None] ^ group) <= radius
    root = np.arange(len(group))
    for _ in group:
        root = np.array([root[row].min() for row in linked])
    by_label, by_root = {}, {}
    for x, r in zip(group.tolist(), root.tolist()):
        by_label.setdefault(label[x], set()).add(x)
        by_root.setdefault(r, set()).add(x)
    assert sorted(map(sorted, by_label.values())) == sorted(map(sorted, by_root.values()))


def test_items_are_found_by_exact_containment(spark):
    rng = random.Random(9)
    make = lambda n: [f"t{rng.randrange(5000)}" for _ in range(n)]
    items = [make(n) for n in (3, 5, 9, 20, 60)] + [[], None]
    texts = [make(400) for _ in range(12)]
    for i, item in enumerate(items[:5]):
        texts[i][100:100] = item
        changed = list(item)
        changed[-1] = "other"
        texts[i + 5][50:50] = changed
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(texts[3])), (3, " ".join(texts[3])), (50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item", F.lit("x")).withColumn("words", F.lit(1))
    bench = spark.createDataFrame([(i, None if w is None else " ".join(w).upper()) for i, w in enumerate(items)], "item_id long, text string")

    def shingles(w, n):
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}

    want = set()
    for j, item in enumerate(items):
        if item:
            n = min(5, len(item))
            want |= {(d, j) for d, t in rows if t and len(shingles(item, n) & shingles(t.split(), n)) >= 0.8 * len(shingles(item, n))}
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, bench).collect()} == want
    assert contained_items(docs.limit(0), bench).count() == 0


def test_empty_tables(documents):
    none = documents.where("doc_id < 0")
    assert remove_repeats(none).count() == 0
    assert near_duplicates(none).count() == 0
