"""Document fingerprints that tell how much of one text is in another, whatever their lengths.

A text's shingles are its runs of 12 bytes, one from each byte on. Its fingerprint holds every shingle's hash below a fixed share of
the hash range, so a long text has a long fingerprint, and a shingle that two texts have is either in both fingerprints or in neither. The
share of common hashes thus estimates the share of common shingles, and fingerprints can be merged into that of all texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import prepare

SHINGLE = 12
# Hashes have 48 bits; one in 16 is kept.
BITS, KEPT = 48, 1 << 44


def fingerprint_texts(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """The fingerprint of each text: different hashes in order.

    If no hash lies below the limit, the smallest one stands in, so only an empty (or null) text has an empty fingerprint. A text
    shorter than a shingle is a shingle itself.
    """
    data, offsets = text.raw(texts)
    size = np.diff(offsets)
    count = np.where(size, np.maximum(size - SHINGLE + 1, 1), 0)
    of = np.repeat(np.arange(len(size)), count)
    at = np.cumsum(count) - count
    start = np.arange(len(of)) + np.repeat(offsets[:-1] - at, count)
    hashes = text.byte_spans(data, start, np.minimum(start + SHINGLE, offsets[1:][of])) >> np.uint64(64 - BITS)
    kept = hashes < KEPT
    some = np.flatnonzero(count)
    if len(some):
        smallest = np.zeros(len(size), dtype=np.uint64)
        smallest[some] = np.minimum.reduceat(hashes, at[some])
        kept |= (hashes == smallest[of]) & (smallest >= KEPT)[of]
    of, hashes = of[kept], hashes[kept].astype(np.int64)
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.ListArray.from_arrays(np.searchsorted(of[new], np.arange(len(size) + 1)).astype(np.int32), hashes[new])


def with_fingerprints(documents: DataFrame, keep: list[str] | None = None, **texts: str | Column) -> DataFrame:
    """The columns ``keep`` (all, if not given) and the fingerprint of each of ``texts``, as an array of numbers under its name.

    A fingerprint replaces a column of the same name.
    """
    prepare(documents.sparkSession)
    kept = [F.col(f"`{c}`") for c in keep or documents.columns if c not in texts]
    rows = documents.select(F.struct(*kept).alias("row"), *[(F.col(c) if isinstance(c, str) else c).alias(f"text{i}") for i, c in enumerate(texts.values())])
    names = rows.columns[1:]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [pa.chunked_array([fingerprint_texts(part[n]) for part in text.slices(batch, n)]) for n in names]
                yield from pa.table([pa.chunked_array([batch["row"]]), *found], ["row", *names]).to_batches()

    found = rows.mapInArrow(add, f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{n} array<bigint>" for n in names))
    return found.select("row.*", *[F.col(n).alias(own) for n, own in zip(names, texts)])


def likeness(a: str, b: str) -> Column:
    """How much of the smaller fingerprint is in the other, from 0 to 1. Empty fingerprints are like each other and like nothing else."""
    shared = F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(shared)


def merged(a: str, b: str) -> Column:
    """The fingerprint of two texts' shingles together."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < KEPT)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def written(fingerprint: str) -> Column:
    """A fingerprint as text: 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), BITS // 4, "0"))), "")
