"""Packing tokenised documents into training sequences by vector best-fit.

Texts are tokenised whole. Documents longer than a sequence are cut; all other pieces stay whole. Each
sequence has capacities for tokens, documents and attention cost (the sum of squared piece lengths), and
a piece goes to the open sequence that it leaves with the least weighted residual.

Pieces are packed in parallel, in shards that fill about a thousand sequences each; a shard wastes one sequence at most.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import text
from shelfwatch.llm.tables import prepare, stored

MAX_TOKENS = 2048
# Sequences that a shard's tokens fill.
SHARD = 1000
KNOWN = 400_000
# White space beyond ASCII, as the last bytes of its UTF-8 form.
_WIDE_SPACES = [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]


END_OF_TEXT = "<|endoftext|>"

# How this vocabulary's texts are split before its merges apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None) -> bytes:
    """A byte-level BPE vocabulary as ranks; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """Knows the vocabulary's special token, but reads it only where it is asked to."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


@lru_cache(maxsize=4)
def _known(ranks: bytes, special: bool) -> dict[int, bytes]:
    return {}


def by_stretch(view: bytes, prefix: np.ndarray, begin: np.ndarray, stop: np.ndarray, known: dict[int, bytes],
               encode_all: Callable[[list[str]], Iterable[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the stretches ``[begin, stop)`` of ``view``, one after the other, and how many each has.

    Each different stretch is tokenised once; ``known`` keeps their ids for later calls. ``prefix`` holds the running hashes of ``view``.
    """
    key, first, which = np.unique(text.spans(prefix, begin, stop), return_index=True, return_inverse=True)
    keys = key.tolist()
    new = [i for i, k in enumerate(keys) if k not in known]
    if len(known) + len(new) > KNOWN:
        known.clear()
        new = range(len(keys))
    words = [view[a:b].decode() for a, b in zip(begin[first[new]].tolist(), stop[first[new]].tolist())]
    for i, ids in zip(new, encode_all(words)):
        known[keys[i]] = array("I", ids).tobytes()
    found = [*map(known.__getitem__, keys)]
    ids = np.frombuffer(b"".join(found), dtype=np.uint32)
    size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
    sizes = size[which]
    total = np.cumsum(sizes)
    return ids[np.repeat((np.cumsum(size) - size)[which] - (total - sizes), sizes) + np.arange(sizes.sum())], sizes


def encode(texts: pa.Array | pa.ChunkedArray, ranks: bytes, end_id: int | None = 0, special: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end_id`` if there is one, and the texts' offsets in them.

    With ``special``, the string of the special token in a text stands for that token; otherwise it is ordinary text.

    A byte-level BPE tokenizer never joins a word to the white space after it. So texts are cut where
    white space begins, and each different stretch (white space and word) is tokenised once.
    """
    own = tokenizer(ranks)

    def ids_of(words: list[str]) -> Iterator[list[int]]:
        return (own.encode(t, allowed_special="all") if special and END_OF_TEXT in t else own.encode_ordinary(t) for t in words)

    w = text.words(texts)
    data, end = w.data, w.end.astype(np.int64)
    padded = np.concatenate([np.zeros(2, dtype=np.uint32), data.astype(np.uint32)])
    two = padded[end] << 8 | padded[end + 1]
    three = padded[end - 1] << 16 | two
    cuts = end[~(np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES))]
    begin = np.union1d(cuts[cuts < len(data)], w.offsets[:-1][w.offsets[:-1] < w.offsets[1:]])
    stop = np.append(begin[1:], len(data))[: len(begin)]
    ids, sizes = by_stretch(data.tobytes(), w.byte_prefix(), begin, stop, _known(ranks, special), ids_of)
    at = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(begin, w.offsets)]
    if end_id is None:
        return ids, at
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


def best_fit(lengths: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put pieces into bins by decreasing length; return each piece's bin and place in it.

    ``capacity`` is (tokens, documents, attention cost). Among the open bins with room for the piece on
    every count, it goes to the one with the smallest residual norm, weighted by how scarce each
    capacity is; ties go to the oldest bin.
    """
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / capacity
    weight = (need.sum(axis=0) / need.sum(axis=0).max()) ** 8
    where, place = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    used, bins, order = np.zeros(len(lengths), dtype=np.int64), 0, np.argsort(-lengths, kind="stable")
    room, number, opened = np.zeros((1024, 3)), np.zeros(1024, dtype=np.int64), 0
    least = need[order[-1]] if len(order) else None
    for step, i in enumerate(order):
        if step % 256 == 0 and opened:  # bins without room for even the smallest piece are full
            alive = np.flatnonzero((room[:opened] >= least - 1e-12).all(axis=1))
            room[: len(alive)], number[: len(alive)], opened = room[alive], number[alive], len(alive)
        left = room[:opened] - need[i]
        fits = np.flatnonzero(left.min(axis=1) >= -1e-12) if opened else ()
        if len(fits):
            b = fits[np.argmin((left[fits] ** 2) @ weight)]
        else:
            if opened == len(room):
                room, number = np.concatenate([room, np.zeros_like(room)]), np.concatenate([number, np.zeros_like(number)])
            b, opened = opened, opened + 1
            room[b], number[b], bins = 1.0, bins, bins + 1
        room[b] -= need[i]
        where[i], place[i] = number[b], used[number[b]]
        used[number[b]] += lengths[i]
    return where, place


def pack(documents: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = MAX_TOKENS,
         max_documents: int | None = None, max_cost: int | None = None, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``id_column``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` in that sequence, and with ``with_ids`` the ``ids`` themselves.

    A document is its text's ids and id 0; "<|endoftext|>" in a text is the special token. Longer ones are cut into pieces of ``max_tokens``, of which the first may be
    shorter. A null or empty text is the single id 0. Repeated rows and rows with null ids are documents
    like any other. Without other limits a sequence may hold ``max_tokens`` documents and cost
    ``max_tokens`` squared. A piece that exceeds ``max_cost`` alone gets a sequence of its own.
    """
    prepare(documents.sparkSession)
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_file))
    capacity = np.array([max_tokens, max_documents or max_tokens, max_cost or max_tokens**2], dtype=float)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                ids, at = encode(part["text"], ranks.value, special=True)
                size = np.diff(at)
                count = -(-size // max_tokens)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                over = np.repeat(count * max_tokens - size, count)
                start = np.maximum(piece * max_tokens - over, 0)
                length = (piece + 1) * max_tokens - over - start
                begin = np.repeat(at[:-1], count) + start
                view = memoryview(ids.astype("<u4").tobytes())
                out = {"id": part["id"].take(pa.array(np.repeat(np.arange(len(size)), count))), "piece": piece.astype(np.int32), "start": start, "length": length,
                       "ids_crc32": np.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin, begin + length)], dtype=np.int64)}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(np.append(begin, at[-1]).astype(np.int32), ids.astype(np.int32))
                yield from pa.table(out).to_batches()

    def place(table: pa.Table) -> pa.Table:
        where, offset = best_fit(table["length"].to_numpy(), capacity)
        shard = table["shard"].to_numpy()
        return table.drop_columns(["shard"]).append_column("sequence_id", pa.array((shard << 32) + where)).append_column("offset", pa.array(offset))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ids = ", ids array<int>" if with_ids else ""
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long{ids}"
    pieces = stored(rows.mapInArrow(cut, columns), "pieces")
    shards = -(-(pieces.agg(F.sum("length")).first()[0] or 0) // (SHARD * max_tokens)) or 1
    sharded = pieces.withColumn("shard", F.monotonically_increasing_id() % shards)
    packed = sharded.groupBy("shard").applyInArrow(place, f"{columns}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)
