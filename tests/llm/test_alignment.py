"""Token alignment against the tokenizers' own libraries, pair by pair."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from shelfwatch.llm import alignment
from shelfwatch.llm.packing import read_ranks

SCHEMA = "doc_id long, text string, key string, chunk int, n_a double"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd spaces, other scripts, strings of special tokens, control characters, copies, a long one."""
    rng = random.Random(4)
    words = ["the", "don't", "  ", "\n\n", "x<|endoftext|>", "</s>", "日本語", "é", "🙂🙂", "0123", "　", "<0x0A>", "a\x00b", "\t", "naïve", "...", "  "]
    rows = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return [*rows, rows[0], rows[0], rows[1], "", None, " ", "a ", "▁ is no space", "ab" * 3000, "the " * 9000]


def groups(text, a, b, size_a, size_b):
    ia = ib = pa = pb = 0
    left, right = [], []
    while ia < len(a) or ib < len(b):
        if pa <= pb:
            left.append(a[ia])
            pa, ia = pa + size_a(a[ia]), ia + 1
        else:
            right.append(b[ib])
            pb, ib = pb + size_b(b[ib]), ib + 1
        if pa == pb and right:
            yield left, right
            left, right = [], []


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    size_a = lambda i: len(plain.id_to_token(i))  # one character a byte
    size_b = lambda i: 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
    found, counts = [], Counter()
    for text in texts:
        a, b = (plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        exact = text and ByteLevel().decode([plain.id_to_token(i) for i in a]) == " " + text and "▁" not in text
        own = list(groups(text, a, b, size_a, size_b)) if exact else []
        links = [(i, j) for left, right in own for i in left for j in right]
        counts.update(set(links))
        found.append((own, links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = []
    for own, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        rows.append((sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links), sum(counts[p] == most[p[0]] for p in links),
                     sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if own else ""))
    return rows, {(a, b, n, n == most[a]) for (a, b), n in counts.items()}


def test_measures_and_pairs_match_brute_force(spark, texts):
    documents = spark.createDataFrame([(i or None, t, "x", 3, 0.5) for i, t in enumerate(texts)], SCHEMA)
    got = alignment.align_tokenizers(documents, chunk_bytes=2000)
    rows, pairs = expected(texts)
    assert {r.doc_id or 0: tuple(r)[1:] for r in got.documents.collect()} == dict(enumerate(rows))
    assert {tuple(r) for r in got.pairs.collect()} == pairs


def test_groups_with_many_links_are_counted_the_same_way(texts, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        found, _ = alignment.align_texts(pa.array([t for t in texts if t]), read_ranks(None), f.read())
    usual = found.links()
    monkeypatch.setattr(alignment, "MANY", 1)
    assert all((x == y).all() for x, y in zip(usual, found.links()))


def test_no_documents(spark):
    got = alignment.align_tokenizers(spark.createDataFrame([], SCHEMA))
    assert got.documents.count() == got.pairs.count() == 0
