"""SimHash near-duplicates, compared in bit slices.

A text's fingerprint has 64 bits; texts whose fingerprints differ in ``radius`` bits or fewer are
linked, and linked texts form components.

With radius r, the 64 bits are cut into r + 2 bands. Two linked fingerprints agree in two bands at
least, so only fingerprints that share the values of two bands are compared. Equal fingerprints count once
there, however many texts have them. A value that many different fingerprints share is cut into tiles,
and each pair of tiles is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.components import connected, merge_labels
from shelfwatch.llm.tables import prepare, stored

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 2048
_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[9:14] = 32
_ALL = np.uint64(2**64 - 1)


def fingerprints(texts: pa.Array | pa.ChunkedArray, shingle: int = SHINGLE) -> np.ndarray:
    """One unsigned 64-bit SimHash per text, over XXH64 of all its word shingles, repeats included."""
    w = text.words(texts, lower=True)
    data, start, end = _TO_SPACE[w.data], w.start, w.end
    inside = np.ones(len(start), dtype=bool)
    inside[w.first[:-1][w.first[:-1] < len(start)]] = False
    if (inside[1:] & (start[1:] - end[:-1] != 1)).any():  # keep one space of each run
        kept = data != 32
        kept[1:] |= kept[:-1]
        place = np.concatenate([[0], np.cumsum(kept)])
        data, start, end = data[kept], place[start], place[end]
    words = w.counts()
    count = np.where(words >= shingle, words - shingle + 1, np.minimum(words, 1))
    offset = np.concatenate([[0], np.cumsum(count)])
    lo = np.repeat(w.first[:-1], count) + np.arange(offset[-1]) - np.repeat(offset[:-1], count)
    hi = np.minimum(lo + shingle, np.repeat(w.first[1:], count)) - 1
    view = memoryview(data.tobytes())
    cut = map(view.__getitem__, map(slice, start[lo].tolist(), end[hi].tolist()))
    h = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(SEED)), dtype=np.uint64, count=len(lo))
    out = np.zeros(len(words), dtype=np.uint64)
    if full := np.flatnonzero(count).tolist():
        bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, offset[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(ones * 2 > count[full][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def _planes(lanes: np.ndarray) -> np.ndarray:
    """Store blocks of 64 fingerprints vertically: word b of a block has bit b of each of them."""
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def near(queries: np.ndarray, planes: np.ndarray, block: np.ndarray, valid: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For query i against the 64 fingerprints of ``block[i]``: which are within ``radius`` bits.

    Each lane's distance is kept in carry-save bit counters that start so high that they overflow at
    radius + 1. Rows whose lanes have all overflowed are given up. Returns row numbers and lane masks.
    """
    size = radius.bit_length()
    row = np.arange(len(queries))
    start = 2**size - 1 - radius
    counter = [np.full(len(queries), _ALL if start >> i & 1 else 0, dtype=np.uint64) for i in range(size)]
    over = ~valid[block]
    for b in range(64):
        carry = planes[block, b] ^ (np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))
        for i in range(size):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        over |= carry
        if b % 8 == 7:
            alive = over != _ALL
            if not alive.all():
                row, queries, block, over = row[alive], queries[alive], block[alive], over[alive]
                counter = [c[alive] for c in counter]
    return row, ~over


def link_groups(groups: list[np.ndarray], radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints inside each group; return pairs that connect those which are linked,
    one at most for each fingerprint."""
    sizes = np.array([len(g) for g in groups])
    blocks = -(-sizes // 64)
    first = np.concatenate([[0], np.cumsum(blocks)])
    lanes = np.zeros(first[-1] * 64, dtype=np.uint64)
    used = np.zeros(len(lanes), dtype=bool)
    for g, at in zip(groups, first * 64):
        lanes[at : at + len(g)] = g
        used[at : at + len(g)] = True
    planes = _planes(lanes)
    valid = np.packbits(used.reshape(-1, 64), axis=1, bitorder="little").view(np.uint64)[:, 0]
    left, right = [], []
    for n in np.unique(blocks):
        i, j = np.triu_indices(n)
        at = first[:-1][blocks == n][:, None]
        left.append((at + i).ravel())
        right.append((at + j).ravel())
    left, right = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(lanes))
    for at in range(0, len(left), 4096):
        one, other = left[at : at + 4096], right[at : at + 4096]
        query = (one[:, None] * 64 + np.arange(64)).ravel()
        against = np.repeat(other, 64)
        real = used[query]
        query, against = query[real], against[real]
        row, mask = near(lanes[query], planes, against, valid, radius)
        hit = np.unpackbits(mask.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        r, lane = np.nonzero(hit)
        label = merge_labels(label, query[row[r]], against[row[r]] * 64 + lane)
    moved = np.flatnonzero(label != np.arange(len(label)))
    return lanes[moved], lanes[label[moved]]


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """One row per input row: ``id_column``, ``fingerprint`` (long) and ``component_id``, the smallest id
    that links lead to, the row's own included.

    Texts with fewer words than a shingle have one shingle of all their words. Null and empty texts, and
    those of white space, have fingerprint zero and are linked like any other. Repeated rows get equal
    results. Null ids get a component but never name one, unless no row of it has an id. Other columns are not read.
    """
    prepare(documents.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                fp = fingerprints(part["text"], shingle).view(np.int64)
                yield from pa.table({"id": part["id"], "fp": fp}).to_batches()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["fps"]
            at, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            for begin in range(0, len(lists), 1000):
                edges = at[begin : begin + 1001]
                a, b = link_groups([values[x:y] for x, y in zip(edges, edges[1:])], radius)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    hashes = stored(rows.mapInArrow(hashed, "id long, fp long"), "fingerprints")
    distinct = hashes.groupBy("fp").agg(F.min("id").alias("least"))

    # Fingerprints that differ in at most ``radius`` of 64 bits agree in two of radius + 2 bands, whose bits together say much more than one band's.
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    bands = [F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(signed)]
    banded = distinct.select("fp", F.inline(F.array(*bands)))
    shared = banded.groupBy("band", "value").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tiled = (banded.join(shared, ["band", "value"])
             .select("band", "value", "fp", F.pmod(F.hash("fp"), tiles).alias("tile"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other")))
    groups = (tiled.groupBy("band", "value", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
              .agg(F.collect_list("fp").alias("fps")))
    links = groups.select("fps").mapInArrow(linked, "a long, b long")

    roots = connected(links)
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    component = placed.select("fp", "root").join(named, "root").select("fp", "component_id")
    return hashes.join(component, "fp").select(F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id")
