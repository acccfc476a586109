"""Removing passages that already stand earlier in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. A window repeats if its word
sequence also starts earlier: in a text with a smaller id, or further up in the same text. Words under
a repeated window go; overlapping windows merge into maximal intervals.

Texts are dealt into chunks by id range. A chunk sends each hash it holds once to the hash's bucket;
the bucket answers with one bit for each: whether an earlier chunk holds it too. A passage that a
third of all texts share is thus one hash per chunk, never a group of its own. Inside its chunk, a
window is compared with the first place of its hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import chunk_count, dealt, prepare

WINDOW = 20


def _windows(table: pa.Table, window: int) -> tuple[pa.Table, list[text.Words], np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's rows by id, their words, and of each window: its hash, text and place in the text."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")], null_placement="at_start")
    pieces, hashes, docs, places, done = [], [], [], [], 0
    for part in text.slices(table, "text"):
        w = text.words(part["text"])
        pieces.append(w)
        prefix = text.rolling(w.hashes())
        count = np.maximum(w.counts() - window + 1, 0)
        doc = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        start = w.first[doc] + place
        hashes.append(text.spans(prefix, start, start + window))
        docs.append(doc + done)
        places.append(place)
        done += len(count)
    empty = np.zeros(0, dtype=np.int64)
    return table, pieces, np.concatenate([*hashes, empty.astype(np.uint64)]), np.concatenate([*docs, empty]), np.concatenate([*places, empty])


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes; buckets are equal ranges of hashes."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1).astype(np.uint64))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: ``id_column``, ``text_column`` without the repeated passages (white space
    between kept words stays), ``n_words``, ``n_removed``, ``removed`` (array of [from, to) word
    intervals), and the columns named in ``keep`` unchanged. Other columns are not read.

    Ids are integers. A null text has no words and gives an empty text. Rows that share an id count as
    one text whose windows start at the same places, so an exactly repeated row loses nothing to its
    twin. Rows with a null id count as one text before all others. Texts shorter than ``window`` words
    stay whole. An empty table gives an empty result.
    """
    prepare(documents.sparkSession)
    kinds = {f.name: f.dataType for f in documents.schema}
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    chunks = chunk_count(rows)
    rows = dealt(rows, "id", "text", chunks)
    # With as many buckets of hashes as chunks of text, no bucket outgrows a task.
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16, chunks)

    def ask(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        keys = np.unique(_windows(table.select(["id", "text"]), window)[2])
        edges = _bucket_edges(keys, buckets)
        return pa.table({"chunk": pa.array([chunk] * buckets, pa.int32()), "bucket": pa.array(range(buckets), pa.int32()),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        sent = [np.frombuffer(x, dtype=np.uint64) for x in table["keys"].to_pylist()]
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        earlier = np.zeros(len(keys), dtype=bool)
        earlier[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        bits = [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum([len(x) for x in sent])[:-1])]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "n": pa.array([len(x) for x in sent], pa.int32()),
                         "earlier": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        rest = [c for c in table.column_names if c.startswith("keep_")]
        table, pieces, hashes, docs, places = _windows(table.select(["id", "text", *rest]), window)
        ids = table["id"].fill_null(-(2**63)).to_numpy()
        if len(ids) and (ids[1:] == ids[:-1]).any():  # rows of one id are one text
            docs_by_id = np.concatenate([[0], np.cumsum(ids[1:] != ids[:-1])])[docs]
        else:
            docs_by_id = docs
        order = np.lexsort((places, docs_by_id)) if docs_by_id is not docs else slice(None)
        keys, first, which = np.unique(hashes[order], return_index=True, return_inverse=True)
        answers = answers.sort_by("bucket")
        elsewhere = np.concatenate([np.zeros(0, dtype=bool), *(np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n).astype(bool)
                                                              for b, n in zip(answers["earlier"].to_pylist(), answers["n"].to_pylist()))])
        own_doc, own_place = docs_by_id[order], places[order]
        later = (own_doc != own_doc[first][which]) | (own_place != own_place[first][which])
        gone = np.zeros(len(hashes), dtype=bool)
        gone[order] = later | elsewhere[which]

        texts, n_words, n_removed, removed = [], [], [], []
        edges = np.searchsorted(docs, np.arange(table.num_rows + 1))
        at = 0
        for w in pieces:
            for d in range(len(w.first) - 1):
                lo, hi = w.first[d], w.first[d + 1]
                raw = w.data[w.offsets[d] : w.offsets[d + 1]]
                starts = places[edges[at] : edges[at + 1]][gone[edges[at] : edges[at + 1]]]
                at += 1
                n_words.append(hi - lo)
                if not len(starts):
                    texts.append(raw.tobytes())
                    n_removed.append(0)
                    removed.append([])
                    continue
                new = np.flatnonzero(np.diff(starts) > window) + 1
                begin, end = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]] + window
                drop = np.zeros(len(raw) + 1, dtype=np.int8)
                # A removed interval goes with the white space after it.
                stop = np.where(lo + end < hi, w.start[np.minimum(lo + end, hi - 1)], w.offsets[d + 1])
                drop[w.start[lo + begin] - w.offsets[d]] += 1
                drop[stop - w.offsets[d]] -= 1
                texts.append(raw[np.cumsum(drop[:-1]) == 0].tobytes())
                n_removed.append(int((end - begin).sum()))
                removed.append([[int(a), int(b)] for a, b in zip(begin, end)])
        out = {"id": table["id"], "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()),
               "n_removed": pa.array(n_removed, pa.int64()), "removed": pa.array(removed, pa.list_(pa.list_(pa.int64())))}
        return pa.table(out | {c: table[c] for c in rest})

    carried = "".join(f", keep_{i} {kinds[c].simpleString()}" for i, c in enumerate(keep))
    asked = rows.groupBy("chunk").applyInArrow(ask, "chunk int, bucket int, keys binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "chunk int, bucket int, n int, earlier binary")
    out = rows.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        cut, f"id long, text string, n_words long, n_removed long, removed array<array<long>>{carried}")
    names = [F.col("id").alias(id_column), F.col("text").alias(text_column)]
    return out.select(*names, "n_words", "n_removed", "removed", *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)])
