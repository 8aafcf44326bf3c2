"""Arrange conversations that begin alike as a tree of shared turns.

A node stands for a sequence of turns that some conversation starts with, and is known by a chained
SHA-256 digest of them. Most turns are in one conversation only, and such turns need no grouping. A
count-min sketch finds them: it never counts too few, so a digest that it counts once is unique. The
rest of such a conversation is a single branch, whose nodes are written where the turns are. Only
turns that may be shared, and the first one after them, are shuffled and grouped exactly.

What a node says of its whole subtree is added up over its member conversations. Each node of the
tree is counted by one of its members, the one with the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnstally.llm.groups import join_groups
from dnstally.session import snapshot

ROOT = hashlib.sha256(b"").digest()
NO_IDS = hashlib.sha256(b"").hexdigest()

# Cells of a row of the sketch: so many for each turn, as a power of two, within these bounds. In a
# larger table more turns look shared and are shuffled; the result stays the same. The table that
# tasks get has a bit for each cell of both rows, so 32 MB at most.
CELLS_PER_TURN = 8
LEAST_CELL_BITS = 16
MOST_CELL_BITS = 27

# Ids that are joined to one text at once.
CHUNK_IDS = 256

_STEPS = "conv_id bigint, depth bigint, node binary, parent binary, n_bytes bigint, before bigint, last boolean"
_STEP_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]


def _step_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_STEP_TYPES)
    names = [field.split()[0] for field in _STEPS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _STEP_TYPES)], names)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings of conversations, from their turns in order.

    A row waits for the next one, which tells whether it is its conversation's last. It makes no
    difference to memory how long a conversation is.
    """
    waiting = None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if waiting is None or waiting[0] != conv_id:
                if waiting:
                    rows.append((*waiting, True))
                waiting = (conv_id, 0, ROOT, None, 0, 0)
            _, depth, node, _, n_bytes, before = waiting
            rows.append((*waiting, False))
            role, text = role.encode(), text.encode()
            digest = hashlib.sha256(b"%s%d:%s%s" % (node, len(role), role, text)).digest()
            waiting = (conv_id, depth + 1, digest, node, len(text), before + n_bytes)
        yield _step_batch(rows)
    if waiting:
        yield _step_batch([(*waiting, True)])


def conversation_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and each number of first turns of it, from none to all.

    Columns: conv_id; depth, the number of turns; node and parent, digests of those turns and of all
    but the last; n_bytes, the last one's text in UTF-8; before, that of the turns before it; last.
    """
    filled = turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    steps = ordered.select("conv_id", "role", "text").mapInArrow(_chain, _STEPS)
    silent = conversations.select("conv_id").dropna().distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    nothing = [F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent")]
    return steps.unionByName(silent.select("conv_id", *nothing, F.lit(0).alias("n_bytes"), F.lit(0).alias("before"), F.lit(True).alias("last")))


def _cells(node: str, bits: int) -> list[Column]:
    """The node's cell in either row of the sketch; the second row follows the first."""
    return [F.shiftrightunsigned(F.xxhash64(node, F.lit(i)), 64 - bits) + (i << bits) for i in range(2)]


def repeated_cells(steps: DataFrame, bits: int) -> np.ndarray:
    """A bit for each cell of the sketch, set if its count is over one."""
    cells = steps.select(F.explode(F.array(*_cells("node", bits))).alias("cell")).groupBy("cell").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(cell & 63 AS int))")
    found = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(max(1, (2 << bits) >> 6), np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table


def _screened(steps: DataFrame, table: np.ndarray, bits: int) -> DataFrame:
    """Add `shared` and `after_shared`: false only if the node, or its parent, is in one conversation."""

    @F.arrow_udf("struct<node:boolean,parent:boolean>")
    def repeated(*cells: pa.Array) -> pa.Array:
        counted = [(table[c >> 6] >> (c & 63)) & 1 == 1 for c in (a.to_numpy(zero_copy_only=False) for a in cells)]
        return pa.StructArray.from_arrays([pa.array(counted[i] & counted[i + 1]) for i in (0, 2)], ["node", "parent"])

    found = steps.withColumn("found", repeated(*_cells("node", bits), *_cells("parent", bits)))
    # All conversations share the root.
    shared = {"shared": F.col("found.node") | (F.col("depth") == 0), "after_shared": F.col("found.parent") | (F.col("depth") < 2)}
    return found.withColumns(shared).drop("found")


def _end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the digest of the ids that end at each node, ascending and comma-joined.

    A digest needs its ids in order. They come as texts of up to CHUNK_IDS ids, one after the other,
    so a node where very many conversations end is never held at once.
    """
    numbers = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")))
    chunks = ends.groupBy("node", F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk")).agg(numbers.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if own == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            done = [d for d in done if d[0] is not None]
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ordered = chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, one row per node.

    `turns` has conv_id (a whole number), turn, role and text. Turns are taken by number, null first,
    then by role and text; a null role or text is empty. Turns without conv_id belong to no
    conversation. `conversations` (conv_id) may name conversations without turns. Without any
    conversation there is no node. Other columns are ignored.

    Columns: conv_id, the smallest id of the conversations that begin with the node's turns; depth,
    the number of turns; parent_conv_id, the same id of the node with one turn less; n_convs, those
    conversations; n_children; n_leaves, the nodes of the subtree without children; saved_tokens,
    the bytes that need no second processing: over the subtree, the last turn's text times all its
    conversations but one; ends_sha256, of the ids of conversations that end here, ascending and
    comma-joined.
    """
    steps = snapshot(conversation_steps(turns, turns if conversations is None else conversations))
    bits = min(max((steps.count() * CELLS_PER_TURN).bit_length(), LEAST_CELL_BITS), MOST_CELL_BITS)
    table = repeated_cells(steps, bits)
    screened = snapshot(_screened(steps, table, bits))

    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS)
    tails = screened.where("NOT shared AND NOT after_shared").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        own_end.alias("ends_sha256"),
    )
    return tails.unionByName(_shared_nodes(screened.where("shared OR after_shared").drop("shared", "after_shared")))


def _shared_nodes(steps: DataFrame) -> DataFrame:
    """The nodes of the given steps, grouped exactly. Each conversation's steps start at the root."""
    groups = steps.groupBy("node").agg(
        F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.count_if(~F.col("last")).alias("n_longer")
    )
    members = join_groups(steps, groups, "node", "n_convs")

    conversation = Window.partitionBy("conv_id")
    is_first = F.col("first_id") == F.col("conv_id")
    one_up = F.lag(F.struct("depth", "first_id")).over(conversation.orderBy("depth"))
    members = members.withColumns(
        {
            "parent_id": F.when(one_up["depth"] == F.col("depth") - 1, one_up["first_id"]).otherwise(F.col("conv_id")),
            # The conversation stands for its nodes from this depth on; the text before it is saved.
            "own_from": F.min(F.when(is_first, F.col("depth"))).over(conversation),
            "saved_upto": F.coalesce(
                F.min(F.when(is_first, F.col("before"))).over(conversation), F.max(F.col("before") + F.col("n_bytes")).over(conversation)
            ),
            "has_leaf": F.max(is_first & ((F.col("n_convs") == 1) | (F.col("n_longer") == 0))).over(conversation),
        }
    )
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min(F.when(F.col("depth") > 0, F.col("parent_id"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(~F.col("last") & (F.col("own_from") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("has_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("saved_upto") - F.col("before"), F.lit(0))).alias("saved_tokens"),
    )
    ends = _end_digests(steps.where("last").select("node", "conv_id"))
    return nodes.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))).drop("node")
