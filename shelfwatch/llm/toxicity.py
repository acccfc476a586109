"""Toxicity by weak supervision.

Voters are lexicon entries (whole words) and patterns (word beginnings) that are much more frequent in toxic texts
than in others. Each votes for toxic where it occurs. None is reliable and many overlap, so a generative model of
their votes estimates how often each fires in toxic and in other texts, and how strongly votes go
together within a class; a vote that mostly repeats others counts for less. The model's posterior
labels then train a linear classifier over the words and word beginnings that go with them, which scores every text.

Voters and models are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import labelled_sample, prepare

SAMPLE = 8000
VOTERS = 256
DEVIATION = 4
BUCKETS = 1 << 18
BEGINNINGS = (4, 5)
FEATURES = BUCKETS * (1 + len(BEGINNINGS))


def features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs of a text's number and a hashed feature of its words; the number of texts. Pairs may repeat.

    ASCII punctuation and digits around and inside words do not count.
    """
    data, offsets = text.raw(texts)
    w = text.words(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data])), lower=True)
    prefix, doc = w.byte_prefix(), w.text_of()
    found = [text.spans(prefix, w.start, w.end) % np.uint64(BUCKETS)]
    docs = [doc]
    for i, size in enumerate(BEGINNINGS, 1):
        longer = w.end - w.start > size
        found.append(text.spans(prefix, w.start[longer], w.start[longer] + size) % np.uint64(BUCKETS) + np.uint64(i * BUCKETS))
        docs.append(doc[longer])
    return np.concatenate(docs), np.concatenate(found).astype(np.int64), len(offsets) - 1


# Everything in ASCII but letters becomes a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


def choose_voters(doc: np.ndarray, feature: np.ndarray, label: np.ndarray, most: int = VOTERS) -> np.ndarray:
    """Features that at least four toxic texts have and whose odds are at least e^1.5 times higher there; the strongest first."""
    toxic = np.bincount(feature[label[doc] == 1], minlength=FEATURES)
    other = np.bincount(feature[label[doc] == 0], minlength=FEATURES)
    n = np.bincount(label, minlength=2)
    odds = np.log((toxic + 0.5) / (n[1] + 1)) - np.log((other + 0.5) / (n[0] + 1))
    strength = np.where((toxic >= 4) & (odds >= 1.5), odds * np.sqrt(toxic), 0)
    best = np.argsort(-strength, kind="stable")[:most]
    return best[strength[best] > 0]


def _calibrated(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """``x`` with the slope and intercept that fit the labels best, by Newton's method with a weak prior."""
    x = (x - x.mean()) / (x.std() + 1e-9)
    basis, w = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(basis @ w, -30, 30)))
        w -= np.linalg.solve((basis * (p * (1 - p))[:, None]).T @ basis + 0.1 * np.eye(2), basis.T @ (p - label) + 0.1 * w)
    return basis @ w


def posterior_labels(votes: np.ndarray, label: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of toxic for each text from its votes alone.

    EM over a two-class model: firing rates of each voter by class, starting from the known labels, and
    correlations of votes inside the classes, by which a voter's weight is divided. The known labels set
    the scale and the zero point of the weighted votes.
    """
    votes, belief = votes.astype(float), 0.1 + 0.8 * label
    for _ in range(rounds):
        rate = [(votes.T @ b + 0.5) / (b.sum() + 1) for b in (1 - belief, belief)]
        centred = votes - np.outer(1 - belief, rate[0]) - np.outer(belief, rate[1])
        spread = np.sqrt((centred**2).mean(axis=0)) + 1e-9
        together = np.clip((centred.T @ centred) / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        weight = 1 / together.sum(axis=0)
        fired, quiet = np.log(rate[1] / rate[0]) * weight, np.log((1 - rate[1]) / (1 - rate[0])) * weight
        x = _calibrated(votes @ fired + (1 - votes) @ quiet, label)
        # The known labels keep half a say, so that the classes can't drift apart from them.
        new = 0.5 * label + 0.5 / (1 + np.exp(-np.clip(x, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            break
        belief = new
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(doc: np.ndarray, feature: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression of soft labels on the presence of features; Adam on all texts at once.

    Only features that go with the labels take part: their texts' mean label is ``DEVIATION`` standard errors or more from the
    overall mean. The last weight is the bias.
    """
    n, mean = len(target), target.mean()
    count, hits = np.bincount(feature, minlength=FEATURES), np.bincount(feature, target[doc], minlength=FEATURES)
    error = np.sqrt(count * mean * (1 - mean) * (1 - count / n)) + 1e-9
    kept = ((count >= 4) & (np.abs(hits - count * mean) >= DEVIATION * error))[feature]
    used, column = np.unique(feature[kept], return_inverse=True)
    row = doc[kept]
    w, m, v = (np.zeros(len(used) + 1) for _ in range(3))
    for t in range(1, steps + 1):
        x = np.bincount(row, w[column], n) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(x, -30, 30))) - target
        g = np.append(np.bincount(column, error[row], len(used)), error.sum()) / n + np.append(2e-4 * w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
    out = np.zeros(FEATURES + 1)
    out[used], out[-1] = w[:-1], w[-1]
    return out


def fit(texts: pa.ChunkedArray, label: np.ndarray) -> np.ndarray:
    """Voters, label model and classifier in turn."""
    docs, found, done = [], [], 0
    for part in text.slices(pa.table({"text": texts}), "text"):
        doc, feature, n = features(part["text"])
        pair = np.unique(doc * FEATURES + feature)
        docs.append(pair // FEATURES + done)
        found.append(pair % FEATURES)
        done += n
    doc, feature = np.concatenate(docs), np.concatenate(found)
    voters = choose_voters(doc, feature, label)
    votes = np.zeros((len(label), len(voters)), dtype=bool)
    column = np.full(FEATURES, -1)
    column[voters] = np.arange(len(voters))
    cast = column[feature] >= 0
    votes[doc[cast], column[feature[cast]]] = True
    return train(doc, feature, posterior_labels(votes, label) if len(voters) else label.astype(float))


def toxicity_scores(documents: DataFrame, labels: DataFrame, trains: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """One row per input row: ``id_column`` and ``score``, the probability that the text is toxic.

    At most ``sample`` labelled texts are learned from, for which ``trains`` holds on ``labels``. Null and empty texts, and
    those without letters, get the score of a text without features. Without labelled texts of both classes every score is the
    share of toxic labels (a half if there are none). Repeated rows get equal scores. Other columns are not read.
    """
    prepare(documents.sparkSession)
    texts, label, odds = labelled_sample(documents, labels, trains, id_column, text_column, label_column, sample)
    weights = fit(texts, label) if len(np.unique(label)) == 2 else np.zeros(FEATURES + 1)
    in_sample = (label.sum() + 0.5) / ((label == 0).sum() + 0.5) if weights.any() else 1.0
    weights[-1] += np.log(odds / in_sample)
    sent = documents.sparkSession.sparkContext.broadcast(weights)
    kind = documents.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            for part in text.slices(batch, "text"):
                doc, feature, n = features(part["text"])
                counts = weights[feature] != 0
                pair = np.unique(doc[counts] * FEATURES + feature[counts])
                x = np.bincount(pair // FEATURES, weights[pair % FEATURES], n) + weights[-1]
                yield pa.record_batch({"id": part["id"].combine_chunks(), "score": 1 / (1 + np.exp(-np.clip(x, -30, 30)))})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
