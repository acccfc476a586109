"""How the tokens of two tokenizers correspond: a byte-level one (A) and one of word pieces (B).

Both cut the same bytes. Wherever tokens of both end together, a group ends; the tokens inside a group are linked, each of A with each
of B. Over a corpus, the number of documents that link a pair of tokens tells which token of B stands for a token of A.

Copies of a text are brought together by their full text, and each different text is tokenised and aligned once. Texts
are handled in chunks of bounded size. A chunk sends each pair it has to the corpus-wide counts once, with the number of documents, and gets the
totals of those pairs back, so what is exchanged grows as the corpus does, and no task needs the counts of all pairs.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.packing import by_stretch, encode, read_ranks
from shelfwatch.llm.tables import prepare, stored

# Text of a chunk, in bytes.
CHUNK = 16 << 20
# Groups with more links than this are counted by distinct tokens.
MANY = 1 << 16
SPACE = "▁"
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Alignment(NamedTuple):
    """``documents``: one row per document with its measures. ``pairs``: ``a``, ``b``, the number of ``documents`` that link them, and
    whether that is the ``best`` of token a."""

    documents: DataFrame
    pairs: DataFrame


class Vocabulary:
    """The bytes of each token id, and the digits of the ids themselves."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        numbers = [str(i).encode() for i in range(len(tokens))]
        self.n_digits = np.fromiter(map(len, numbers), dtype=np.int64, count=len(tokens))
        width = len(numbers[-1]) + 1
        self.digits = np.frombuffer(b"".join(n.ljust(width) for n in numbers), dtype=np.uint8).reshape(-1, width)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of tokens."""
        size = self.size[ids]
        return self.data[np.repeat(self.start[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())]


@lru_cache(maxsize=2)
def byte_vocabulary(ranks: bytes) -> Vocabulary:
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return Vocabulary([tokens[i] for i in range(len(tokens))])


class Pieces:
    """A model of word pieces. It puts a space before each text, and no piece goes on from another character to a space."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces with a space after another character")
        self.space = self.model.piece_to_id(SPACE)
        self.vocabulary = Vocabulary([bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.known: dict[int, bytes] = {}

    def _encode_all(self, words: list[str]) -> Iterator[list[int]]:
        """Words with their leading spaces, of which the model adds one itself; it has nothing for an empty text."""
        return (ids or [self.space] for ids in self.model.encode([w[1:] for w in words], num_threads=1))

    def encode(self, w: text.Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that begin with a space, and the texts' offsets in them."""
        space = w.data == 32
        begin = np.union1d(np.flatnonzero(space[1:] & ~space[:-1]) + 1, w.offsets[:-1])
        ids, sizes = by_stretch(w.data.tobytes(), w.byte_prefix(), begin, np.append(begin[1:], len(space)), self.known, self._encode_all)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(begin, w.offsets)]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class Aligned:
    """The groups and links of texts whose tokens ``a`` and ``b`` spell the same bytes; ``at_a`` and ``at_b`` are the texts' offsets in them."""

    def __init__(self, a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, va: Vocabulary, vb: Vocabulary):
        self.a, self.b, self.va, self.vb = a.astype(np.int64), b.astype(np.int64), va, vb
        end_a, end_b = np.cumsum(va.size[a]), np.cumsum(vb.size[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        self.na, self.nb = np.bincount(self.group_a, minlength=len(ends)), np.bincount(self.group_b, minlength=len(ends))
        self.from_a, self.from_b = _offsets(self.na), _offsets(self.nb)
        # Texts end where groups end.
        self.groups = np.searchsorted(self.from_a, at_a)
        self.sizes = {"n_a": np.diff(at_a), "n_b": np.diff(at_b), "n_groups": np.diff(self.groups), "n_links": np.diff(_offsets(self.na * self.nb)[self.groups])}

    def written(self) -> list[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = self.from_a[1:] - 1, self.from_b[1:] - 1
        place_a, place_b = np.arange(len(self.a)) + self.from_b[self.group_a], np.arange(len(self.b)) + self.from_a[self.group_b + 1]
        width = max(self.va.digits.shape[1], self.vb.digits.shape[1])
        out, size = np.zeros((len(self.a) + len(self.b), width), dtype=np.uint8), np.zeros(len(self.a) + len(self.b), dtype=np.int64)
        for ids, place, last, mark, v in ((self.a, place_a, last_a, b"|", self.va), (self.b, place_b, last_b, b";", self.vb)):
            out[place, : v.digits.shape[1]] = v.digits[ids]
            size[place] = v.n_digits[ids]
            sign = np.full(len(ids), ord(","), dtype=np.uint8)
            sign[last] = mark[0]
            out[place, v.n_digits[ids]] = sign
        chars = out[np.arange(width) <= size[:, None]]
        at = _offsets(size + 1)[(self.from_a + self.from_b)[self.groups]]
        view = memoryview(chars.tobytes())
        return [view[i : j - 1] for i, j in zip(at[:-1].tolist(), at[1:].tolist())]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs of each text, as a * (number of b) + b in order, how often each is linked, and the texts' offsets in them."""
        wide = len(self.vb.size)
        text_of = np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))
        large = np.flatnonzero(self.na * self.nb > MANY)
        others = np.where(np.isin(self.group_a, large), 0, self.nb[self.group_a])
        which = np.arange(others.sum()) + np.repeat(self.from_b[self.group_a] - np.cumsum(others) + others, others)
        pair = np.repeat(text_of[self.group_a] << 32 | self.a * wide, others) + self.b[which]
        pair, times = np.unique(pair, return_counts=True)
        if len(large):
            parts = [(pair, times)]
            for g in large:
                (a, n), (b, m) = (np.unique(ids[at[g] : at[g + 1]], return_counts=True) for ids, at in ((self.a, self.from_a), (self.b, self.from_b)))
                parts.append(((text_of[g] << 32 | a * wide)[:, None].repeat(len(b), 1).ravel() + np.tile(b, len(a)), np.outer(n, m).ravel()))
            pair, times = map(np.concatenate, zip(*parts))
            pair, which = np.unique(pair, return_inverse=True)
            times = np.bincount(which, weights=times).astype(np.int64)
        return pair & 0xFFFFFFFF, times, np.searchsorted(pair >> 32, np.arange(len(self.groups)))


def align_texts(texts: pa.Array | pa.ChunkedArray, ranks: bytes, model: bytes) -> tuple[Aligned, np.ndarray]:
    """Align all texts that both tokenizers spell exactly; returns which those are, too. No text is null or empty."""
    texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
    va, pieces = byte_vocabulary(ranks), _pieces(model)
    w = text.words(texts)
    (a, at_a), (b, at_b) = encode(texts, ranks, end_id=None), pieces.encode(w)
    good = np.ones(len(w.offsets) - 1, dtype=bool)
    for ids, at, v in ((a, at_a, va), (b, at_b, pieces.vocabulary)):
        data, to = v.spell(ids), _offsets(v.size[ids])[at]
        good &= [np.array_equal(data[i:j], w.data[k:m]) for i, j, k, m in zip(to[:-1], to[1:], w.offsets[:-1], w.offsets[1:])]
    if not good.all():
        (a, at_a), (b, at_b) = ((ids[np.repeat(good, np.diff(at))], _offsets(np.diff(at)[good])) for ids, at in ((a, at_a), (b, at_b)))
    return Aligned(a, at_a, b, at_b, va, pieces.vocabulary), good


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, byte by byte: first the lowest of each. Small numbers then compress to little more than a byte."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


_TEXTS = "chunk long, key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary, counts array<struct<pair: int, documents: bigint>>"
_COUNTS = pa.list_(pa.struct([("pair", pa.int32()), ("documents", pa.int64())]))


def _chunk_rows(chunk: int, done: list[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """A chunk's texts, each pair as a number in the chunk's own list of pairs, and a row with that list."""
    pairs, own = np.unique(np.concatenate([d[1] for d in done]), return_inverse=True)
    documents = np.zeros(len(pairs), dtype=np.int64)
    at = 0
    for rows, found, times, offsets, copies in done:
        here = own[at : at + len(found)]
        at += len(found)
        np.add.at(documents, here, np.repeat(copies, np.diff(offsets)))
        ends = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        rows = rows.append_column("pairs", pa.array([_planes(np.diff(here[i:j], prepend=0)) for i, j in ends], pa.binary()))
        rows = rows.append_column("times", pa.array([_planes(times[i:j] - 1) for i, j in ends], pa.binary()))
        rows = rows.append_column("counts", pa.nulls(len(rows), _COUNTS)).add_column(0, "chunk", pa.array(np.full(len(rows), chunk)))
        yield from rows.combine_chunks().to_batches()
    counts = pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.StructArray.from_arrays([pa.array(pairs, pa.int32()), pa.array(documents)], ["pair", "documents"]))
    names = rows.schema.names
    yield pa.record_batch([pa.array([chunk]), *[pa.nulls(1, rows.schema.field(n).type) for n in names[1:-1]], counts.cast(_COUNTS)], names)


def _weigh(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Each text's links that are the best of their token, and the sum of the links' document counts."""
    totals = totals.sort_by("pair")
    documents, best = totals["documents"].to_numpy(), totals["best"].to_numpy(zero_copy_only=False)
    n_best, count_sum = [], []
    for pairs, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist()):
        own, times = np.cumsum(_numbers(pairs)), _numbers(times) + 1
        n_best.append(int(times[best[own]].sum()))
        count_sum.append(int((times * documents[own]).sum()))
    return texts.select(["key", *MEASURES, "groups_sha256"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_tokenizers(documents: DataFrame, ranks_file: str | None = None, pieces_file: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text", chunk_bytes: int = CHUNK) -> Alignment:
    """Align two tokenizers over all ``documents``; see :class:`Alignment`.

    A is a byte-level vocabulary in ranks, B a model of word pieces; by default byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder
    TOKENIZER_DIR. A gets each text with a space before it, as B makes its own. Strings of special tokens in a text are ordinary text.

    A document's measures: tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the best of its token of A, ties
    included), ``count_sum`` (over all links, the number of documents that have the pair) and ``groups_sha256`` (of all groups, written as
    ``a1,a2|b1;a3|b2,b3``). Null and empty texts and those that a tokenizer doesn't spell exactly have zeros and an empty ``groups_sha256``.
    Every row is a document, also if it repeats another or has a null id. Other columns are not read.
    """
    spark = documents.sparkSession
    prepare(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
    with open(pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    wide = _pieces(model.value).model.get_piece_size()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, done = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for part in text.slices(batch, "text"):
                found, good = align_texts(part["text"], ranks.value, model.value)
                if not good.any():
                    continue
                part = part.filter(pa.array(good))
                rows = {"key": part["key"], **{n: pa.array(found.sizes[n]) for n in MEASURES}, "groups_sha256": [hashlib.sha256(g).hexdigest() for g in found.written()]}
                done.append((pa.table(rows), *found.links(), part["copies"].to_numpy()))
                size += part["text"].nbytes
                if size >= chunk_bytes:
                    yield from _chunk_rows(chunk, done)
                    chunk, size, done = chunk + 1, 0, []
        if done:
            yield from _chunk_rows(chunk, done)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = F.sha2("text", 256).alias("key")
    different = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", key)
    texts = stored(different.mapInArrow(align, _TEXTS), "aligned_texts")

    sent = texts.where("counts IS NOT NULL").select(F.col("chunk").alias("of"), F.inline("counts"))
    a = F.floor(F.col("pair") / wide)
    totals = sent.groupBy("pair").agg(F.sum("documents").alias("documents"))
    totals = stored(totals.withColumn("a", a), "token_pairs")
    totals = totals.join(totals.groupBy("a").agg(F.max("documents").alias("most")), "a").select(
        "a", (F.col("pair") % wide).alias("b"), "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    got = sent.select("of", "pair").join(totals.select("pair", "documents", "best"), "pair")
    weighed = texts.where("key IS NOT NULL").drop("counts").groupBy("chunk").cogroup(got.groupBy("of")).applyInArrow(
        _weigh, "key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    numbers = [*MEASURES, "n_best", "count_sum"]
    out = rows.select("id", key).join(weighed, "key", "left").select(
        F.col("id").alias(id_column), *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    return Alignment(out, totals.select("a", "b", "documents", "best"))
