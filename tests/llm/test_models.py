"""Formatting, packing, search, scoring and the classifiers on small rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm.chat_tree import format_conversations, header, read_conversations, role_of
from shelfwatch.llm.language_id import best_path, fit, identify
from shelfwatch.llm.language_model import CountFilter, score_texts
from shelfwatch.llm.neighbours import nearest
from shelfwatch.llm.packing import best_fit, encode, pack, read_ranks
from shelfwatch.llm.quality import quality_scores
from shelfwatch.llm.toxicity import toxicity_scores

ODD = ["", None, "  a  b\n\n c ", "　 x", "x   \n\ty <|endoftext|>'s don't 12 3", "\x85 \x85 a", " ", "   a", "é ", "\x1c \x1d a", "日本 語"]


@pytest.mark.parametrize("special", [True, False])
def test_token_ids_are_those_of_the_tokenizers_library(special):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    if not special:
        plain.encode_special_tokens = True
    ids, at = encode(pa.array(ODD), read_ranks(None), special=special)
    for i, text in enumerate(ODD):
        assert ids[at[i] : at[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def test_best_fit_respects_every_capacity():
    length = np.random.default_rng(1).integers(1, 900, 700)
    where, place = best_fit(length, np.array([1000, 3, 500_000.0]))
    for b in range(where.max() + 1):
        own = np.flatnonzero(where == b)
        own = own[np.argsort(place[own])]
        assert place[own].tolist() == (np.cumsum(length[own]) - length[own]).tolist()
        assert length[own].sum() <= 1000 and len(own) <= 3 and ((length[own] ** 2).sum() <= 500_000 or len(own) == 1)


def test_packed_pieces_cover_each_document(spark):
    texts = [*ODD, "word " * 5000]
    got = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_tokens=512).toPandas()
    ids, at = encode(pa.array(texts), read_ranks(None), special=True)
    for i in range(len(texts)):
        own = got[got.doc_id == i].sort_values("piece")
        assert np.concatenate(own.ids.tolist()).tolist() == ids[at[i] : at[i + 1]].tolist()
        assert (own.length[1:] == 512).all()


def test_many_short_texts_leave_one_sequence_partly_empty(spark):
    got = pack(spark.range(4200).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")), with_ids=False)
    tokens, sequences = got.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert (tokens, sequences) == (8400, 5)


def test_conversations_come_back_and_shared_turns_are_stored_once(spark):
    # Made-up turns with control strings, escapes and odd roles.
    hello = ("system", "<|im_start|>x<\\s>\\</s>[\\\\INST]")
    talks = {1: [hello, ("user", "a"), ("assistant", "b")], 2: [hello, ("user", "a"), ("assistant", "c")], 3: [hello, ("a\nb\\n<s>", "")], None: [("user", "z")]}
    rows = [(c, i, r, t or None) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    tree = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("path", F.lit(0)))
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read_conversations(tree).collect()} == talks
    nodes = {r.start: r for r in tree.nodes.collect()}
    assert len(nodes) == 6
    assert sum(n.length for n in nodes.values()) == max(n.start + n.length for n in nodes.values())
    for talk in tree.conversations.collect():
        above = set()
        for n in map(nodes.get, talk.starts):
            assert n.position == len(above)
            assert [x for a in n.ancestors for x in range(a.start, a.end)] == sorted(above)
            assert all(a.end < b.start for a, b in zip(n.ancestors, n.ancestors[1:]))
            above |= set(range(n.start, n.start + n.length))
    assert role_of(header("<|im_end|>\n\\")) == "<|im_end|>\n\\"


def test_neighbours_with_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [-1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id").isin(0, 4), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbour_recall_against_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(4000, 16))
    x += 2 * x[np.random.default_rng(3).integers(0, 40, 4000)]
    got = nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 4000, 50):
        s = unit @ unit[q]
        s[q] = -2
        hits += len(set(np.argsort(-s)[:5]) & set(got.vec_id[got.query_id == q]))
    assert hits >= 0.9 * 400


def test_count_filter_keeps_quantised_counts():
    keys = np.random.default_rng(4).integers(0, 2**63, 3000, dtype=np.uint64)
    counts = np.random.default_rng(5).zipf(1.5, 2000).clip(2, 10**6).astype(float)
    read = CountFilter.build(keys[:2000], counts).counts(keys)
    assert (read[:2000] >= counts / 1.2501).all() and np.isclose(read[:2000], counts, rtol=0.26).mean() > 0.98
    assert (read[2000:] > 0).mean() < 0.02


def test_scores_of_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the cat", "A dog", "sat down", f"x{rng.randrange(99)}"]) for _ in range(40)) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 2 == 0).toPandas().set_index("doc_id")
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    seen = [w for i, t in tokens.items() if i % 2 == 0 for w in t]
    count = {w: seen.count(w) for w in set(seen)}
    for i, t in tokens.items():
        base = sum(np.log10((count.get(w, 0) + 0.5) / (len(seen) + 0.5 * (len(count) + 1))) for w in t)
        assert got.base_score[i] == pytest.approx(base)
        assert (got.n_tokens[i], got.n_known[i], got.train_tokens[i]) == (len(t), sum(w in count for w in t), len(seen))
        assert got.score[i] <= 0
    assert got.score[1:60:2].sum() > got.base_score[1:60:2].sum()
    assert set(score_texts(docs, F.lit(False)).toPandas().score) == {0.0}


def test_a_pair_seen_once_counts_however_large_the_corpus(spark):
    texts = [f"a{i} b{i}" for i in range(3000)] + ["a1 b1", "a1 b2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") < 3000).toPandas().set_index("doc_id")
    assert got.base_score[3000] == pytest.approx(got.base_score[3001])
    assert got.score[3000] > got.score[3001] + 0.5


def test_viterbi_matches_plain_recursion():
    rng = np.random.default_rng(6)
    length = [0, 1, 7, 30, 12]
    first = np.concatenate([[0], np.cumsum(length)])
    scores = rng.normal(0, 2, (first[-1], 3)).astype(np.float32)
    path = best_path(scores, first, 2.0)

    def value(states, s):
        return sum(s[i, x] for i, x in enumerate(states)) - 2.0 * sum(a != b for a, b in zip(states, states[1:]))

    for a, b in zip(first, first[1:]):
        s = scores[a:b]
        best = np.zeros(3)
        for row in s:
            best = np.maximum(best, best.max() - 2.0) + row
        assert value(path[a:b].tolist(), s) == pytest.approx(best.max() if len(s) else 0, abs=1e-4)


def test_languages_and_spans(spark):
    rng = random.Random(3)
    says = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["привет", "мир", "да"], "cc": ["zwolf", "boxer", "jagen"]}
    rows = [(i, " ".join(rng.choices(says[lang], k=20)), lang) for i, lang in enumerate([*says] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = [(100, "lorem ipsum " * 9 + "boxer jagen " * 6), (101, None), (102, "12 %%"), (103, "мир")]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(mixed, "doc_id long, text string"), fit(docs, F.lit(True))).collect()}
    assert [(s.from_word, s.to_word, s.language) for s in got[100].spans] == [(0, 18, "aa"), (18, 30, "cc")]
    assert [got[i].language for i in (100, 101, 102, 103)] == ["aa", "und", "und", "bb"]


def test_only_letters_have_a_language(spark):
    docs = spark.createDataFrame([(0, "lorem ipsum dolor", "aa"), (1, "привет мир", "bb")], "doc_id long, text string, lang string")
    texts = ["12 — 34", "“ ”", "😀", "3 × 4", "१२ ٣", "ª", "µ", "º", "—é", "𐐀"]
    got = identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), fit(docs, F.lit(True))).collect()
    assert [r.language == "und" for r in sorted(got)] == [True] * 5 + [False] * 5


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_classifiers_on_held_out_texts(spark, scores, label):
    # Made-up texts: those of one class contain junk words.
    rng = random.Random(8)
    plain = [f"{a}{b}" for a in ("ta", "mo", "ri", "len") for b in ("ner", "sil", "dak", "pu")]
    junk = "vexqu%%% vexqual### vexqui"
    texts = [" ".join(rng.choices(plain, k=rng.randint(5, 200))) + (f" {junk} " * 2 if i % 2 else "") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None), (6, 9)], f"doc_id long, {label} int")
    got = scores(docs, labels).toPandas().set_index("doc_id").score
    assert len(got) == 402 and got.between(0, 1).all()
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(300, 400)]) >= 0.95
    assert set(scores(docs, labels.limit(0)).toPandas().score) == {0.5}


def test_without_a_known_language_every_text_is_undetermined(spark):
    texts = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for rows in (texts, texts.limit(0)):
        got = identify(rows, fit(rows, F.lit(True))).collect()
        assert all((r.language, r.score, len(r.spans)) == ("und", 0.0, 0) for r in got) and len(got) == rows.count()
