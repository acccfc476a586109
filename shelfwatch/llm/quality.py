"""A byte-level convolutional network for text quality, in numpy.

Learned filters slide over all bytes of a text. Their strongest responses are taken in overlapping
chunks that cover the whole text, and the largest, smallest and mean response of each filter over
the chunks are combined into one probability. So a text counts as a whole, whatever its length.

The network is trained on a bounded sample of labelled texts; everything else reads all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import labelled_sample, prepare

FILTERS = 16
WIDTH = 5
HALF = 256  # chunks are two halves long and overlap by one
SAMPLE = 3000
EPOCHS = 12
BATCH = 50


def _responses(data: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Filter responses at each byte; ``data`` has WIDTH - 1 bytes more than there are positions."""
    n = len(data) - WIDTH + 1
    out = filters[0].take(data[:n], axis=0)
    for j in range(1, WIDTH):
        out += filters[j].take(data[j : j + n], axis=0)
    return out


def _halves(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the half chunks of each text begin, and each text's first half; an empty text has one too."""
    count = np.maximum(-(-np.diff(offsets) // HALF), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], count)
    return np.repeat(offsets[:-1], count) + inside * HALF, first


def pooled(data: np.ndarray, offsets: np.ndarray, filters: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The strongest responses, at least 0, in every half chunk; each text's first half; and, if asked
    for, the places of those responses (-1 for none). No window reaches into another text."""
    start, first = _halves(offsets)
    end = np.append(start[1:], len(data))
    best = np.zeros((len(start), filters.shape[2]), dtype=np.float32)
    place = np.full(best.shape, -1) if where else None
    # A window belongs to the half it begins in and must end inside the text.
    text_end = np.repeat(offsets[1:], np.diff(first))
    stop = np.minimum(end, text_end - WIDTH + 1)
    padded = np.append(data, np.zeros(HALF + WIDTH, dtype=np.uint8))
    lanes = np.arange(HALF + WIDTH - 1)
    for at in range(0, len(start), 32):
        a = start[at : at + 32]
        r = _responses(padded[np.minimum(a[:, None] + lanes, len(padded) - 1)].ravel(), filters)
        r = np.concatenate([r, np.zeros((WIDTH - 1, r.shape[1]), dtype=np.float32)]).reshape(len(a), len(lanes), -1)[:, :HALF]
        short = np.flatnonzero(stop[at : at + 32] - a < HALF)
        for i in short:
            r[i, max(stop[at + i] - a[i], 0) :] = 0
        np.maximum(r.max(axis=1), 0, out=best[at : at + 32])
        if where:
            p = r.argmax(axis=1)
            place[at : at + 32] = np.where(best[at : at + 32] > 0, p + a[:, None], -1)
    return best, first, place


def _chunks(best: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each half with the next one of its text: which halves make up the chunks, and where each text's chunks begin."""
    left = np.arange(len(best))
    right = np.minimum(left + 1, np.repeat(first[1:], np.diff(first)) - 1)
    return np.where(best[left] >= best[right], left[:, None], right[:, None]), first[:-1]


def summary(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Largest, smallest and mean response over the chunks of each text."""
    pick, start = _chunks(best, first)
    chunk = np.take_along_axis(best, pick, axis=0)
    mean = np.add.reduceat(chunk, start, axis=0) / np.diff(first)[:, None]
    return np.hstack([np.maximum.reduceat(chunk, start, axis=0), np.minimum.reduceat(chunk, start, axis=0), mean])


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: pa.Array | pa.ChunkedArray, label: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Fit filters (WIDTH, 256, FILTERS) and output weights by Adam on the logistic loss, both classes weighing the same."""
    rng = np.random.default_rng(seed)
    data, offsets = text.raw(texts)
    weights = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.append(rng.normal(0, 0.1, 3 * FILTERS), 0.0)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    share = np.array([max((label == 0).mean(), 1e-9), max((label == 1).mean(), 1e-9)])
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(label))
        rate = 0.02 * (1 - epoch / epochs)
        for some in np.array_split(order, max(1, len(order) // BATCH)):
            part = [data[offsets[i] : offsets[i + 1]] for i in some]
            at = np.concatenate([[0], np.cumsum([len(p) for p in part])])
            joined = np.concatenate(part)
            best, first, place = pooled(joined, at, weights[0], where=True)
            x = summary(best, first)
            error = (_probability(x @ weights[1][:-1] + weights[1][-1]) - label[some]) / share[label[some]] / 2 / len(some)
            out = np.append(x.T @ error, error.sum()) + 1e-4 * weights[1]
            # Only the bytes under the pooled responses get a gradient.
            pick, start = _chunks(best, first)
            chunk, doc = np.take_along_axis(best, pick, axis=0), np.repeat(np.arange(len(some)), np.diff(first))
            top, low, mean = (error[:, None] * w for w in weights[1][:-1].reshape(3, -1))
            grad = mean[doc] / np.diff(first)[doc, None]
            for value, back in ((x[:, :FILTERS], top), (x[:, FILTERS : 2 * FILTERS], low)):
                same = chunk == value[doc]
                grad += back[doc] * same / np.maximum(np.add.reduceat(same, start, axis=0, dtype=np.int64), 1)[doc]
            spot = np.take_along_axis(place, pick, axis=0)
            row, f = np.nonzero(spot >= 0)
            g = np.zeros_like(weights[0])
            for j in range(WIDTH):
                np.add.at(g[j], (joined[spot[row, f] + j], f), grad[row, f])
            step += 1
            for w, (m, v), d in zip(weights, moments, (g, out)):
                m += 0.1 * (d - m)
                v += 0.01 * (d * d - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights[0], weights[1]


def quality_scores(documents: DataFrame, labels: DataFrame, trains: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", sample: int = SAMPLE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: ``id_column``, ``text_column``, the columns named in ``keep`` and ``score``, the probability of label 1.

    The network learns from at most ``sample`` labelled texts, half of each class as far as there are
    enough, for which the condition ``trains`` on ``labels`` holds. Rows of ``labels`` with a null id or label, or with a label other than 0 and 1, are
    not used; of repeated ids the smallest label counts. Null and empty texts get the score of an empty text. Without labelled texts every score is
    0.5. Repeated rows get equal scores. Other columns are not read.
    """
    prepare(documents.sparkSession)
    texts, label, odds = labelled_sample(documents, labels, trains, id_column, text_column, label_column, sample)
    filters, out = train(texts, label) if len(label) else (np.zeros((WIDTH, 256, FILTERS), dtype=np.float32), np.zeros(3 * FILTERS + 1))
    out[-1] += np.log(odds)  # training weighs both classes alike
    sent = documents.sparkSession.sparkContext.broadcast((filters, out))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, out = sent.value
        for batch in batches:
            for part in text.slices(batch, "text"):
                best, first, _ = pooled(*text.raw(part["text"]), filters)
                p = _probability(summary(best, first) @ out[:-1] + out[-1])
                yield from part.append_column("score", pa.array(p, pa.float64())).to_batches()

    kept = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    scored = kept.mapInArrow(score, f"{fields}, score double")
    return scored.select(F.col("id").alias(id_column), F.col("text").alias(text_column), *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], "score")
