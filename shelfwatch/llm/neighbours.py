"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced parts that few edges cross. A
linear classifier then learns to tell from a vector in which parts its neighbours are. Every row of the
table is indexed under its most probable part; a query is compared with all rows of several most
probable parts, by exact cosine. How many parts that takes is measured on sample rows that the
classifier hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.llm.tables import prepare, stored

SAMPLE = 8192
PART_ROWS = 600
MAX_PARTS = 128
BLOCK = 4096
RECALL = 0.97
GRAPH_DEGREE = 10


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def balanced_parts(x: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into parts of nearly equal size.

    Starts from the nearest of randomly chosen rows and then lets rows move to the part that most of
    their neighbours are in, strongest wish first, as long as that part has room.
    """
    rng = np.random.default_rng(7)
    room = int(np.ceil(len(x) / parts * 1.1))
    centres = x[rng.choice(len(x), parts, replace=False)]
    part = np.full(len(x), -1)
    for step in range(rounds):
        if step < rounds // 2:
            wish = x @ centres.T
        else:
            wish = np.zeros((len(x), parts))
            np.add.at(wish, (np.repeat(np.arange(len(x)), neighbours.shape[1]), part[neighbours].ravel()), 1.0)
            wish += 1e-3 * (x @ centres.T)
        ranked = np.argsort(-wish, axis=1)
        size = np.zeros(parts, dtype=int)
        for i in np.argsort(-(wish.max(axis=1) - wish.mean(axis=1))):
            for p in ranked[i]:
                if size[p] < room:
                    part[i], size[p] = p, size[p] + 1
                    break
        centres = np.stack([x[part == p].sum(axis=0) if (part == p).any() else centres[p] for p in range(parts)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return part


def fit_router(x: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Softmax regression from vectors to the shares of parts among their neighbours; Adam, all rows at once."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, m, v = (np.zeros((x.shape[1], target.shape[1])) for _ in range(3))
    for t in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        g = x.T @ (p - target) / len(x) + 1e-6 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def fit_index(sample: np.ndarray, parts: int, k: int, recall: float = RECALL) -> tuple[np.ndarray, int]:
    """Router weights, and the number of parts to search for ``recall`` on held-out sample rows."""
    if parts < 2:
        return np.zeros((sample.shape[1] + 1, 1)), 1
    x = _unit(sample)
    near = np.empty((len(x), GRAPH_DEGREE), dtype=np.int64)
    for at in range(0, len(x), 1024):
        cosine = x[at : at + 1024] @ x.T
        cosine[np.arange(len(cosine)), at + np.arange(len(cosine))] = -2
        near[at : at + 1024] = np.argpartition(-cosine, GRAPH_DEGREE - 1, axis=1)[:, :GRAPH_DEGREE]
    part = balanced_parts(x, near, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), GRAPH_DEGREE), part[near].ravel()), 1 / (GRAPH_DEGREE + 1))
    target[np.arange(len(x)), part] += 1 / (GRAPH_DEGREE + 1)
    unseen = np.arange(len(x)) % 5 == 0
    w = fit_router(x[~unseen], target[~unseen])
    score = np.hstack([x, np.ones((len(x), 1))]) @ w
    home, order = score.argmax(axis=1), np.argsort(-score[unseen], axis=1)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(parts)[None, :].repeat(len(order), 0), axis=1)
    needed = np.sort(np.take_along_axis(rank, home[near[unseen]], axis=1).ravel())
    return w, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows of each query row by cosine: ``query_id``, ``rank`` (from 1), the
    neighbour's ``id_column`` and ``score``; ties go to the smaller id.

    ``is_query`` is a condition on the columns of ``vectors``. The partition is learned from at most ``sample`` rows;
    all rows are indexed. Vectors that are null, empty or zero, hold null or non-finite components, or
    differ from the most frequent length take no part. Equal vectors are neighbours like any other. Rows that share an id are
    never each other's neighbours, and repeated rows count once. Rows without an id take no part.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v"))).dropDuplicates(["id", "v"])
    size, total = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first() or (0, 0)
    rows = rows.where(F.size("v") == size)
    learn = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["v"]
    parts = int(min(MAX_PARTS, max(1, total // PART_ROWS), max(1, len(learn) // 32)))
    weights, probes = fit_index(_matrix(learn), parts, k, recall) if len(learn) else (np.zeros((1, 1)), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch["v"]))
                score = np.hstack([x, np.ones((len(x), 1))]) @ weights
                order = np.argsort(-score, axis=1, kind="stable")[:, :probes].astype(np.int32)
                yield batch.append_column("parts", pa.array(list(order), pa.list_(pa.int32())))

    kind = rows.schema["id"].dataType.simpleString()
    routed = stored(rows.mapInArrow(route, f"id {kind}, v array<double>, asks boolean, parts array<int>"), "vectors")
    indexed = routed.select("id", "v", F.col("parts")[0].alias("part"))
    asking = routed.where("asks").select("id", "v", F.explode("parts").alias("part"))
    # Both sides of a part are cut into blocks, and each pair of blocks is a group: there are at most MAX_PARTS parts.
    blocks = {r["part"]: int(-(-r["count"] // BLOCK)) for r in indexed.groupBy("part").count().collect()}
    query_blocks = {r["part"]: int(-(-r["count"] // BLOCK)) for r in asking.groupBy("part").count().collect()}

    def of(counts: dict[int, int]) -> Column:
        return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("part")), F.lit(1)) if counts else F.lit(1)

    def every(counts: dict[int, int]) -> Column:
        return F.explode(F.sequence(F.lit(0), of(counts) - 1))

    own = F.pmod(F.hash("id", "v"), of(blocks)).alias("block")
    left = indexed.select("*", own, every(query_blocks).alias("query_block"))
    right = asking.select("*", every(blocks).alias("block"), F.pmod(F.hash("id", "v"), of(query_blocks)).alias("query_block"))

    def compare(table: pa.Table, queries: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        out: list[tuple] = []
        if table.num_rows and queries.num_rows:
            # einsum adds in the same order for each pair, so equal vectors get equal scores.
            x, ids = _matrix(table["v"]), table["id"].to_numpy()
            q, asked = _matrix(queries["v"]), queries["id"].to_numpy()
            length = np.sqrt(np.einsum("ij,ij->i", x, x))
            for i in range(len(q)):
                score = np.einsum("ij,j->i", x, q[i]) / (length * np.sqrt(np.einsum("j,j->", q[i], q[i])))
                score[ids == asked[i]] = -np.inf
                least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                best = np.flatnonzero((score >= least) & (score > -np.inf))
                best = best[np.argsort(-score[best], kind="stable")][:k]
                out += zip([asked[i]] * len(best), ids[best], score[best])
        a, b, c = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(a, table["id"].type), "id": pa.array(b, table["id"].type), "score": pa.array(c, pa.float64())})

    keys = ["part", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
