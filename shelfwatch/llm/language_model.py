"""Scoring texts with a word bigram model whose pair counts live in log-frequency Bloom filters.

A pair of words with count c enters a filter once for each level up to its quantised logarithm. To read
a count, a worker probes level 1, 2, 3, ... until a probe misses (Talbot and Osborne, "Randomised
Language Modelling for Statistical Machine Translation", 2007).

The model holds every word and every pair of the training texts. It is cut into segments by hash, and the number
of segments grows with the texts, so each stays small. Texts are dealt into chunks. A chunk sends a segment each
word and pair it has once, with their counts, and gets the counts in all training texts back by a join.
A very common word or pair is thus one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import chunk_count, dealt, prepare

LEVEL_BASE = 1.25
PROBES = 4
BITS_PER_ENTRY = 12
DISCOUNT = 0.75
# A first word seen n times has a weight of n against this weight of single words.
PRIOR = 50.0
# Bytes of a pair's hash that are sent. Two pairs of a segment rarely share them, far less often than the filter errs.
PAIR_BYTES = 5
# Stands for the end of a text; also what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x2545F4914F6CDD1D)


def _pairs(before: np.ndarray, word: np.ndarray | np.uint64) -> np.ndarray:
    return text.mix(before * _PAIR + word)


@dataclass
class CountFilter:
    """A Bloom filter of (key, level) entries; level 1 is a count of 1."""

    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        levels = 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)
        size = 1 << max(10, int(levels.sum() * BITS_PER_ENTRY).bit_length())
        out = cls(np.zeros(size // 8, dtype=np.uint8))
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in out._places(keys[levels >= level], level):
                np.bitwise_or.at(out.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return out

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        one = text.mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        two = text.mix(one) | np.uint64(1)
        for i in range(PROBES):
            yield (one + np.uint64(i) * two) & np.uint64(len(self.bits) * 8 - 1)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Quantised logarithms by probing level after level; 0 for keys that aren't there."""
        levels, left, level = np.zeros(len(keys), dtype=np.uint8), np.arange(len(keys)), 1
        while len(left):
            there = np.ones(len(left), dtype=bool)
            for at in self._places(keys[left], level):
                there &= self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
            left = left[there]
            levels[left] = level
            level += 1
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate counts, rounded down; 0 for keys that aren't there."""
        return _COUNTS[self.levels(keys)]


# The count that each level stands for.
_COUNTS = np.append(0.0, LEVEL_BASE ** np.arange(255.0))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and the texts' offsets in them."""
    w = text.words(texts, lower=True)
    return np.insert(w.hashes(), w.first[1:], END), w.first + np.arange(len(w.first))


def _before(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[at[:-1]] = END
    return before


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's counts."""
    key, which = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64)


def _distinct(table: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A chunk's different words and pairs by hash, each with its count in the chunk's training texts."""
    words, pairs = [], []
    for part in text.slices(table, "text"):
        tokens, at = _tokens(part["text"])
        learned = np.repeat(part["trains"].to_numpy(), np.diff(at))
        words.append(_summed([tokens], [learned]))
        pairs.append(_summed([_pairs(_before(tokens, at), tokens)], [learned]))
    return _summed(*zip(*words)), _summed(*zip(*pairs))


def _packed(numbers: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(numbers: bytes, n: int) -> np.ndarray:
    return np.frombuffer(numbers, dtype=f"u{len(numbers) // n}" if n else "u1").astype(np.int64)


def _short(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES].tobytes()


def _long(keys: bytes) -> np.ndarray:
    out = np.zeros((len(keys) // PAIR_BYTES, 8), dtype=np.uint8)
    out[:, :PAIR_BYTES] = np.frombuffer(keys, dtype=np.uint8).reshape(-1, PAIR_BYTES)
    return out.view("<u8").ravel()


def _learn(table: pa.Table) -> pa.Table:
    """A segment of the model from what all chunks sent it: exact counts of words, and a filter of pair counts."""
    def total(keys: list[np.ndarray], counts: str) -> tuple[np.ndarray, np.ndarray]:
        key, count = _summed(keys, [_unpacked(c, len(k)) for k, c in zip(keys, table[counts].to_pylist())])
        return key[count > 0], count[count > 0]

    word, count = total([np.frombuffer(x, dtype=np.uint64) for x in table["words"].to_pylist()], "word_counts")
    pairs = CountFilter.build(*total([_long(x) for x in table["pairs"].to_pylist()], "pair_counts"))
    return pa.table({"segment": table["segment"][:1], "words": pa.array([word.tobytes()], pa.binary()), "counts": pa.array([_packed(count)], pa.binary()),
                     "filter": pa.array([pairs.bits.tobytes()], pa.binary())})


def _look_up(table: pa.Table, model: pa.Table) -> pa.Table:
    """A segment's answers to all chunks, in the order of what they sent."""
    word = np.frombuffer(model["words"][0].as_py(), dtype=np.uint64)
    count = _unpacked(model["counts"][0].as_py(), len(word))
    pairs = CountFilter(np.frombuffer(model["filter"][0].as_py(), dtype=np.uint8))
    total, word, known = int(count.sum()), np.append(word, np.uint64(2**64 - 1)), np.append(count, 0)
    out = []
    for asked, together in zip(table["words"].to_pylist(), table["pairs"].to_pylist()):
        asked = np.frombuffer(asked, dtype=np.uint64)
        at = np.searchsorted(word, asked)
        out.append((len(asked), _packed(np.where(word[at] == asked, known[at], 0)), pairs.levels(_long(together)).tobytes()))
    n, counts, levels = zip(*out)
    return pa.table({"chunk": table["chunk"], "segment": table["segment"], "n": pa.array(n, pa.int32()), "counts": pa.array(counts, pa.binary()), "levels": pa.array(levels, pa.binary()),
                     "tokens": np.full(len(n), total), "vocabulary": np.full(len(n), len(count))})


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    (word, _), (pair, _) = _distinct(table)
    answers = answers.sort_by("segment")
    count = np.concatenate([_unpacked(c, n) for c, n in zip(answers["counts"].to_pylist(), answers["n"].to_pylist())])
    together = _COUNTS[np.frombuffer(b"".join(answers["levels"].to_pylist()), dtype=np.uint8)]
    # Each segment has answered, so the sums are those of the whole model.
    total, vocabulary = (int(np.sum(answers[c].to_numpy())) for c in ("tokens", "vocabulary"))
    out = []
    for part in text.slices(table, "text"):
        tokens, at = _tokens(part["text"])
        before, size = _before(tokens, at), np.diff(at)
        c, n = count[np.searchsorted(word, tokens)], count[np.searchsorted(word, before)]
        single = np.where(c > 0, c - DISCOUNT, DISCOUNT * vocabulary) / total if total else np.ones(len(c))
        p = (together[np.searchsorted(pair, _pairs(before, tokens))] + PRIOR * single) / (n + PRIOR)
        known, base, score = (np.add.reduceat(x, at[:-1]) for x in ((c > 0).astype(np.int64), np.log10(c + 0.5), np.log10(np.minimum(p, 1.0))))
        out.append(pa.table({"id": part["id"], "trained": part["trains"], "n_tokens": size, "n_known": known, "train_tokens": np.full(len(size), total),
                             "base_score": base - size * np.log10(total + 0.5 * (vocabulary + 1)), "score": score}))
    return pa.concat_tables(out)


def score_texts(documents: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows where ``trains`` holds and score every row.

    Tokens are the words, A-Z in lower case, and one end. Per row: ``id_column``, ``trained``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability with 0.5 added to each word's count, all unseen words being
    one more word) and ``score``: log10 probability by the bigram model over the same words. That model mixes a pair's share of
    its first word's count with the single word's probability, which weighs less the more often the first word was seen
    (a Dirichlet prior). Single words are discounted in favour of the unseen.

    A null or empty text is the end alone. Repeated rows count each time. A null condition means that a row isn't learned from. With nothing to
    learn from, every token is unseen: the base score is 0 and so is the score. Other columns are not read.
    """
    prepare(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    segments = chunk_count(rows, "text")
    rows = dealt(rows, "id", "text", segments)
    # Segments are equal ranges of hashes.
    bounds = np.array([i * 2**64 // segments for i in range(1, segments)], dtype=np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        sent = {"chunk": pa.array([table["chunk"][0].as_py()] * segments, pa.int32()), "segment": pa.array(range(segments), pa.int32())}
        for name, (keys, counts), form in zip(("word", "pair"), _distinct(table), (np.ndarray.tobytes, _short)):
            cuts = np.searchsorted(keys, bounds)
            sent[f"{name}s"] = pa.array([form(x) for x in np.split(keys, cuts)], pa.binary())
            sent[f"{name}_counts"] = pa.array([_packed(x) for x in np.split(counts, cuts)], pa.binary())
        return pa.table(sent)

    asked = rows.groupBy("chunk").applyInArrow(ask, "chunk int, segment int, words binary, word_counts binary, pairs binary, pair_counts binary")
    model = asked.groupBy("segment").applyInArrow(_learn, "segment int, words binary, counts binary, filter binary")
    answers = asked.groupBy("segment").cogroup(model.groupBy("segment")).applyInArrow(
        _look_up, "chunk int, segment int, n int, counts binary, levels binary, tokens long, vocabulary long")
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score, f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
