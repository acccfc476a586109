"""What conversations share: the trie of their prefixes, with totals for every subtree.

A node stands for a sequence of turns that some conversations begin with. The totals come from an Euler tour: a walk
around the tree that enters and leaves each node once. Each of these steps knows only the next one, so the tour is a linked list; ranking
it gives every step a position, and all of a subtree's nodes are entered between the two steps of its top. A running sum along
the tour thus holds the total of any subtree as a difference. Depth doesn't matter: a conversation of a million turns costs no more rounds than a short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.llm.list_ranking import SHORT, positions
from shelfwatch.llm.running import with_running
from shelfwatch.llm.tables import prepare, stored

# Conversations whose ids lie in the same run of so many numbers are handled together; larger groups are joined run by run.
RUN = 4096
_NODE = ["depth", "a", "b"]
_ABOVE = ["above", "up_a", "up_b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` in its conversation (from 1), two hashes ``a`` and ``b`` of all turns up to it, the same for all turns before
    it (``up_a``, ``up_b``) and the text's ``size`` in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.floor(F.col("turn") / RUN), F.lit(-(1 << 62))).alias("run"), "turn",
        F.xxhash64(F.lit(1), role, text).alias("first"), F.xxhash64(F.lit(2), text, role).alias("second"), F.octet_length(text).alias("size"))
    said = with_running(stored(said, "turns"), ["conv_id"], "run", ["turn", "first", "second"], depth=F.lit(1))
    # The hash of a sequence is the exclusive or of hashes of its turns with their depths.
    said = said.withColumns({"own_a": F.xxhash64("depth", "first", "second"), "own_b": F.xxhash64("second", "first", "depth")})
    said = with_running(stored(said, "numbered_turns"), ["conv_id"], "run", ["depth"], xor=("a", "b"), a="own_a", b="own_b")
    return said.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "size")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the joined ``ids`` of each node; its rows follow one another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch[c].to_pylist() for c in (*_NODE, "ids")]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*_NODE, "ends_sha256"])


def _tree(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The nodes, numbered, without their relations."""
    prefixes = stored(_prefixes(turns), "prefixes")
    zero = F.lit(0).cast("long")
    ends = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in _NODE]))
    ends = stored(ends, "ends")

    roots = ends.select("conv_id", *[zero.alias(c) for c in (*_NODE, "up_a", "up_b", "size")])
    nodes = prefixes.unionByName(roots).groupBy(*_NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("size").alias("size"))

    runs = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / RUN).alias("run")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    runs = runs.withColumn("ids", F.array_join(F.transform("ids", lambda i: i.cast("string")), ","))
    digests = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")
    nodes = nodes.join(digests, _NODE, "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    return stored(nodes.withColumns({"node": F.monotonically_increasing_id(), "above": F.col("depth") - 1, "run": F.floor(F.col("conv_id") / RUN)}), "nodes")


def _family(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent``, ``parent_conv_id``, ``n_children``, first ``child`` and next ``sibling`` (all null or 0 where there is none).

    Siblings go by ``conv_id``. Those of one run of ids meet in a window; runs are linked through one row each.
    """
    below = nodes.where("depth > 0")
    runs = below.groupBy(*_ABOVE, "run").agg(F.min_by("node", "conv_id").alias("child"), F.count("*").alias("n_children"))
    runs = runs.withColumn("later", F.lead("child").over(Window.partitionBy(*_ABOVE).orderBy("run")))
    runs = stored(runs.toDF(*_NODE, *runs.columns[3:]), "siblings")
    heads = runs.groupBy(*_NODE).agg(F.min_by("child", "run").alias("child"), F.sum("n_children").alias("n_children"))
    parents = runs.join(nodes.select(*_NODE, F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), _NODE)
    parents = parents.select(*[F.col(c).alias(u) for c, u in zip(_NODE, _ABOVE)], "run", "later", "parent", "parent_conv_id")
    following = F.lead("node").over(Window.partitionBy(*_ABOVE, "run").orderBy("conv_id"))
    out = nodes.withColumn("sibling", following).join(parents, [*_ABOVE, "run"], "left").join(heads, _NODE, "left")
    return out.select("node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                      "child", F.coalesce("sibling", "later").alias("sibling"), "size", "ends_sha256")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """The trie of conversations given by rows of ``conv_id`` (an integer), ``turn``, ``role`` and ``text``: one row per node.

    ``conv_id`` (the smallest conversation that begins with the node's turns) and ``depth`` (how many turns those are) name a node, and
    ``parent_conv_id`` its parent, one turn above; the root has depth 0 and no parent. ``n_convs`` counts the conversations that begin
    so, ``n_children`` the nodes below, ``n_leaves`` the childless nodes in the subtree, itself included. ``saved_bytes`` says how much
    text the subtree saves by being stored once: for each of its nodes the last turn's UTF-8 bytes times the conversations but one.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, of the conversations that end here.
    ``entered`` and ``left`` are the node's positions in the tour: subtrees are ranges of ``entered``.

    Turns are ordered by number, null first; turns with the same number in a fixed order that depends on what they say. Repeated
    rows are turns of their own. Null roles and texts count as empty. Rows without ``conv_id`` take no part. ``conversations`` may name ids
    that have no turns: they count at the root. Without any conversation there is no node. Other columns are not read.
    """
    prepare(turns.sparkSession)
    family = stored(_family(_tree(turns, conversations)), "family")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    down = F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next"))
    on = F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"))
    tour = positions(family.select(F.inline(F.array(down, on))), short)

    leaves, saved = F.when(F.col("n_children") == 0, 1).otherwise(0), (F.col("n_convs") - 1) * F.col("size")
    weights = family.select("node", leaves.alias("leaves"), saved.alias("saved"))
    # A node's weight counts where the tour enters it.
    first = F.col("id") % 2 == 0
    steps = tour.withColumn("node", F.floor(F.col("id") / 2)).join(weights, "node").select(
        "node", "position", first.alias("first"), F.floor(F.col("position") / SHORT).alias("stretch"),
        *[F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("leaves", "saved")])
    steps = with_running(stored(steps, "tour"), [], "stretch", ["position"], leaves_here="leaves", saved_here="saved")

    def inside(own: str, running: str):
        return F.sum(F.when(F.col("first"), F.col(own) - F.col(running)).otherwise(F.col(running)))

    totals = steps.groupBy("node").agg(inside("leaves", "leaves_here").alias("n_leaves"), inside("saved", "saved_here").alias("saved_bytes"),
                                       F.min("position").alias("entered"), F.max("position").alias("left"))
    return family.join(totals, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256", "entered", "left")
