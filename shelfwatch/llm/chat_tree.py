"""Chat formatting as prefix trees.

Conversations that begin with the same turns share a path from a root, so each distinct prefix is one
node whose tokens are emitted once. Nodes are laid out depth-first in one stream of tokens. A node knows the
position of its first token in its own conversation and the intervals that its ancestors take up in the stream:
the tokens it may attend to besides its own. Ancestors that lie side by side share an interval, so long
conversations don't need one for each turn. Any cut of the stream between roots gives whole trees.

A turn reads ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed. Control strings inside roles
and texts get a backslash after their first character, one more if there are some already, so they
can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwatch.llm.packing import encode, read_ranks, tokenizer
from shelfwatch.llm.tables import prepare, stored

# Control strings of common chat templates; only the first character may be < or [.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_CONTROL = re.compile(rf"([<\[])(\\*)({_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def header(role: str) -> str:
    """The opening of a turn; the role's own line feeds are written as backslash n."""
    return START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def role_of(opening: str) -> str:
    """The role behind :func:`header`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(opening[len(START) : -1]))


class ChatTree(NamedTuple):
    """``nodes``: ``start`` (place in the stream), ``length``, ``position`` (of the first token in its conversation), ``ancestors``
    (the fewest intervals of the stream that hold all ancestors, outermost first), ``ids``, ``text_from`` and ``text_to`` (the turn's
    text among the ids) and ``trained`` (whether that text is under the loss mask).
    ``conversations``: the conversation's id and ``starts``, the starts of its nodes in order.
    """

    nodes: DataFrame
    conversations: DataFrame


def _prefix_digests(roles: list[str], texts: list[str]) -> list[bytes]:
    """For each turn, a digest of it and all turns before it."""
    out, above = [], b""
    for role, text in zip(roles, texts):
        above = hashlib.md5(above + f"{len(role)}:{role}{text}".encode()).digest()
        out.append(above)
    return out


def _joined(spans: Column) -> Column:
    """Sorted intervals with those merged that follow each other without a gap."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), span["end"].alias("end"))
        return F.when(last["end"] == span["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None, trained_role: str = "assistant", id_column: str = "conv_id") -> ChatTree:
    """Build the prefix tree of conversations given by rows of ``id_column``, ``turn``, ``role`` and ``text``.

    Turns are ordered by turn number, then role and text; repeated rows are turns of their own. Null roles
    and texts count as empty. Rows with a null id form one conversation. Other columns are not read.
    """
    prepare(turns.sparkSession)
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_file))
    kind = turns.schema[id_column].dataType.simpleString()
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    talks = turns.groupBy(F.struct(F.col(id_column).alias("id")).alias("talk")).agg(F.sort_array(F.collect_list(said)).alias("said"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch["roles"].to_pylist(), batch["texts"].to_pylist()
            path = pa.array(map(_prefix_digests, roles, texts), pa.list_(pa.binary()))
            yield pa.record_batch({"talk": batch["talk"], "roles": batch["roles"], "texts": batch["texts"], "path": path})

    talks = talks.select("talk", F.col("said.role").alias("roles"), F.col("said.text").alias("texts")).mapInArrow(
        digested, f"talk struct<id:{kind}>, roles array<string>, texts array<string>, path array<binary>")
    talks = stored(talks.withColumn("leaf", F.element_at("path", -1)), "conversations")

    # Different conversations in the order of their paths. A node belongs to the first that has it, so the nodes of one
    # conversation lie side by side, and going through the conversations is going through the tree depth-first.
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    different = talks.select("leaf", "path").dropDuplicates(["leaf"]).repartitionByRange(ranges, "path").sortWithinPartitions("path")
    different = stored(different.withColumn("talk_order", F.monotonically_increasing_id()), "paths")
    steps = different.select("talk_order", F.posexplode("path").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("talk_order").alias("talk_order"), F.min("depth").alias("depth"))

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
            pieces = pa.array([x for r, t in zip(roles, texts) for x in (header(r), escape(t), END)], pa.string())
            ids, edge = encode(pieces, ranks.value)
            ids = np.delete(ids, edge[1:] - 1)  # the tokenizer's end id belongs to whole documents
            edge = edge - np.arange(len(edge))
            first, body, tail = edge[:-1:3], edge[1::3], edge[2::3]
            yield pa.record_batch({
                "node": batch["node"], "ids": pa.ListArray.from_arrays(pa.array(edge[::3].astype(np.int32)), pa.array(ids.astype(np.int32))),
                "text_from": (body - first).astype(np.int32), "text_to": (tail - first).astype(np.int32), "trained": [r == trained_role for r in roles]})

    texts = talks.select(F.inline(F.arrays_zip(F.col("path").alias("node"), F.col("roles").alias("role"), F.col("texts").alias("text"))))
    texts = texts.toDF("node", "role", "text").dropDuplicates(["node"])
    nodes = texts.mapInArrow(tokenised, "node binary, ids array<int>, text_from int, text_to int, trained boolean")

    # Running sums within ranges of nodes and over the ranges' totals give each node its place.
    nodes = nodes.join(owners, "node").repartitionByRange(ranges, "talk_order", "depth")
    nodes = stored(nodes.withColumn("range", F.spark_partition_id()).withColumn("length", F.size("ids").cast("long")), "nodes")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = nodes.groupBy("range").agg(F.sum("length").alias("total")).select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("range").orderBy("talk_order", "depth").rowsBetween(Window.unboundedPreceding, -1)
    places = nodes.select("range", "node", "length", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("within"))
    places = stored(places.join(ahead, "range").select("node", (F.col("ahead") + F.col("within")).alias("start"), "length"), "places")

    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    covered = steps.select("talk_order", "node").join(places, "node").groupBy("talk_order").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    covered = stored(covered.select("talk_order", F.col("spans.start").alias("starts"), _joined(F.col("spans")).alias("covered")), "covered")

    # What a conversation covers before a node of its own are the node's ancestors.
    above = F.transform(F.filter("covered", lambda x: x["start"] < F.col("start")),
                        lambda x: F.struct(x["start"].alias("start"), F.least(x["end"], F.col("start")).alias("end")))
    laid = nodes.drop("range", "depth", "length").join(places, "node").join(covered.select("talk_order", "covered"), "talk_order")
    laid = laid.select("start", "length", above.alias("ancestors"), "ids", "text_from", "text_to", "trained")
    laid = laid.withColumn("position", F.aggregate("ancestors", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]))
    starts = different.select("leaf", "talk_order").join(covered.select("talk_order", "starts"), "talk_order").drop("talk_order")
    return ChatTree(stored(laid, "tree"), talks.select(F.col("talk.id").alias(id_column), "leaf").join(starts, "leaf").drop("leaf"))


def read_conversations(tree: ChatTree, tokenizer_file: str | None = None, id_column: str = "conv_id") -> DataFrame:
    """Read conversations back from a tree's tokens: the id, ``turns`` (array of role, text, whether the text is trained, and
    ``formatted_chars``), in order. Each node is decoded once."""
    prepare(tree.nodes.sparkSession)
    ranks = tree.nodes.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_file))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = tokenizer(ranks.value).decode
        for batch in batches:
            ids, a, b = batch["ids"].to_pylist(), batch["text_from"].to_pylist(), batch["text_to"].to_pylist()
            pieces = [text_of(x) for i, f, t in zip(ids, a, b) for x in (i[:f], i[f:t], i[t:])]
            yield pa.record_batch({"start": batch["start"], "role": pa.array(map(role_of, pieces[::3]), pa.string()), "text": pa.array(map(unescape, pieces[1::3]), pa.string()),
                                   "trained": batch["trained"], "formatted_chars": pa.array([len(x) + len(y) + len(z) for x, y, z in zip(pieces[::3], pieces[1::3], pieces[2::3])], pa.int64())})

    turns = tree.nodes.select("start", "ids", "text_from", "text_to", "trained").mapInArrow(
        decoded, "start long, role string, text string, trained boolean, formatted_chars long")
    steps = tree.conversations.select(F.struct(id_column).alias("talk"), F.explode("starts").alias("start"))
    said = steps.join(turns, "start").groupBy("talk").agg(
        F.sort_array(F.collect_list(F.struct("start", "role", "text", "trained", "formatted_chars"))).alias("turns"))
    return said.select(f"talk.{id_column}", "turns")
