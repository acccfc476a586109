"""Languages of texts, word by word.

The script of a word's first letter narrows the languages it may be in. Each remaining language scores the
word by how often the word, its beginning and its ending occur in that language. The Viterbi algorithm then labels a
text's words with the most probable sequence of languages, where each switch costs a penalty. Runs of
one language are the text's spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import prepare

BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
SMOOTHING = 0.5

# First code points of script ranges, in order.
SCRIPTS = {
    0x41: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic", 0x700: "Syriac",
    0x750: "Arabic", 0x780: "Thaana", 0x900: "Devanagari", 0x980: "Bengali", 0xA00: "Gurmukhi", 0xA80: "Gujarati", 0xB00: "Oriya",
    0xB80: "Tamil", 0xC00: "Telugu", 0xC80: "Kannada", 0xD00: "Malayalam", 0xD80: "Sinhala", 0xE00: "Thai", 0xE80: "Lao",
    0xF00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1780: "Khmer",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul",
    0xD7B0: "other", 0xF900: "Han", 0xFB00: "other",
}
_RANGES = np.array(list(SCRIPTS))
_NAMES = sorted(set(SCRIPTS.values()))
_SCRIPT = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
FEATURES = 3 * BUCKETS + len(_NAMES)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter (Unicode category L)."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters that begin at these bytes; ``data`` has three more bytes after the last."""
    b = [data[at + i].astype(np.int32) for i in range(4)]
    tail = [x & 63 for x in b]
    return np.select([b[0] < 0x80, b[0] < 0xE0, b[0] < 0xF0], [b[0], (b[0] & 31) << 6 | tail[1], (b[0] & 15) << 12 | tail[1] << 6 | tail[2]],
                     (b[0] & 7) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3])


def features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: numbers of its whole, beginning, ending and script features; whether it has a letter;
    and the texts' offsets in the words."""
    w = text.words(texts, lower=True)
    padded = np.append(w.data, np.zeros(5, dtype=np.uint8))
    letter = _letters()[:128][w.data & 127] & (w.data < 128)
    wide = np.flatnonzero(w.data >= 0xC2)
    letter[wide] = _letters()[_code_points(padded, wide)]
    letters = np.append(np.flatnonzero(letter), len(w.data))
    at = letters[np.searchsorted(letters, w.start)]
    lettered = at < w.end
    code = _code_points(padded, at)
    script = _SCRIPT[np.maximum(np.searchsorted(_RANGES, code, side="right") - 1, 0)]
    prefix = w.byte_prefix()
    cuts = [(w.start, w.end), (w.start, np.minimum(w.start + 4, w.end)), (np.maximum(w.end - 4, w.start), w.end)]
    hashed = [(text.spans(prefix, a, b) % np.uint64(BUCKETS)).astype(np.int64) + i * BUCKETS for i, (a, b) in enumerate(cuts)]
    return np.stack([*hashed, script + 3 * BUCKETS], axis=1), lettered, w.first


class Model:
    """Log probabilities of features by language, and the scripts that each language uses."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        families = counts[:, : 3 * BUCKETS].reshape(len(languages), 3, BUCKETS)
        logs = np.log((families + SMOOTHING) / (families.sum(axis=2, keepdims=True) + SMOOTHING * BUCKETS))
        self.logs = logs.reshape(len(languages), 3 * BUCKETS).T.astype(np.float32).copy()
        script = counts[:, 3 * BUCKETS :]
        uses = script >= SCRIPT_SHARE * np.maximum(script.sum(axis=1, keepdims=True), 1)
        self.allowed = (uses | ~uses.any(axis=0)).T  # a script that no language uses rules none out

    def scores(self, found: np.ndarray, lettered: np.ndarray) -> np.ndarray:
        out = (self.logs[found[:, 0]] + self.logs[found[:, 1]] + self.logs[found[:, 2]]) / 3
        out[~self.allowed[found[:, 3] - 3 * BUCKETS]] = -50
        out[~lettered] = 0
        return out


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The most probable language of each word, for many texts side by side; text d has the words
    ``first[d]`` to ``first[d + 1]``. Ties go to the earlier language, and to staying."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    # How many texts are still running at each step.
    running = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float64)
    came_from = np.empty(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(running):
        at, now = begin[:n] + t, total[:n]
        best = now.argmax(axis=1)
        switch = now[np.arange(n), best][:, None] - penalty
        stays = now >= switch
        came_from[at] = np.where(stays, own, best[:, None])
        total[:n] = np.where(stays, now, switch) + scores[at]
    state, path = total.argmax(axis=1), np.empty(len(scores), dtype=np.int64)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        # Texts that end here start from their best final state, which the others have left behind.
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def fit(documents: DataFrame, trains: Column, text_column: str = "text", language_column: str = "lang") -> Model:
    """Count features by language over all rows where ``trains`` holds and the language is known."""
    prepare(documents.sparkSession)
    rows = documents.where(trains & F.col(language_column).isNotNull()).select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    languages = sorted(r[0] for r in rows.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * FEATURES, dtype=np.int64)
        number = {x: i for i, x in enumerate(languages)}
        for batch in batches:
            for part in text.slices(batch, "text"):
                found, lettered, first = features(part["text"])
                language = np.repeat([number[x] for x in part["lang"].to_pylist()], np.diff(first))
                total += np.bincount((found + language[:, None] * FEATURES)[lettered].ravel(), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"feature": seen, "n": total[seen]})

    # At most FEATURES sums for each language reach the driver.
    sums = rows.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * FEATURES)
    counts[sums["feature"].to_numpy()] = sums["n"].to_numpy()
    return Model(languages, counts.reshape(len(languages), FEATURES))


def identify(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``id_column``, ``language`` (of most words), ``score`` (its share of the words with letters) and ``spans``,
    an array of (from_word, to_word, language) that covers the text.

    Null and empty texts and those without a letter are ``und`` with score 0 and no spans, as are all texts if the model has no
    language. Ties go to the language first in order. Repeated rows get equal results. Other columns are not read.
    """
    prepare(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("from_word", pa.int64()), ("to_word", pa.int64()), ("language", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = pa.array([*model.languages, "und"], pa.string())
        for batch in batches:
            scores, letters, firsts, words = [np.zeros((0, len(model.languages)), dtype=np.float32)], [np.zeros(0, dtype=bool)], [np.zeros(1, dtype=np.int64)], 0
            for part in text.slices(batch, "text"):
                found, lettered, first = features(part["text"])
                scores.append(model.scores(found, lettered) if model.languages else np.zeros((len(found), 0), dtype=np.float32))
                letters.append(lettered)
                firsts.append(first[1:] + words)
                words += len(found)
            lettered, first, n = np.concatenate(letters), np.concatenate(firsts), batch.num_rows
            doc = np.repeat(np.arange(n), np.diff(first))
            if model.languages:
                path = best_path(np.concatenate(scores), first)
                share = np.bincount(doc[lettered] * len(model.languages) + path[lettered], minlength=n * len(model.languages)).reshape(n, -1)
                best, total = share.argmax(axis=1), share.sum(axis=1)
                score = share.max(axis=1) / np.maximum(total, 1)
            else:
                path, best, total, score = np.zeros(len(doc), dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n), np.zeros(n)
            best = np.where(total > 0, best, len(model.languages))
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (doc[1:] != doc[:-1]) | (path[1:] != path[:-1])
            new &= total[doc] > 0
            at = np.flatnonzero(new)
            end = np.minimum(np.append(at[1:], len(doc)), first[doc[at] + 1])
            start = first[doc[at]]
            spans = pa.StructArray.from_arrays([pa.array(at - start), pa.array(end - start), names.take(pa.array(path[at]))], fields=list(span))
            offsets = np.searchsorted(doc[at], np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch({"id": batch["id"], "language": names.take(pa.array(best)), "score": pa.array(score, pa.float64()),
                                   "spans": pa.ListArray.from_arrays(pa.array(offsets), spans)})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(label, f"id {kind}, language string, score double, spans array<struct<from_word:bigint,to_word:bigint,language:string>>")
    return found.withColumnRenamed("id", id_column)
