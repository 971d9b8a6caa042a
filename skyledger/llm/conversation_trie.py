"""Prefix trie of conversations: which turns they share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.work import stored

WIDTH = 8  # turns of a conversation that one row holds in columns t1 to t8

_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]

# One row per node.  A row of `blocks` holds up to WIDTH turns of a conversation
# and the node that its earlier turns lead to.  Rolling up over the turn columns
# counts every prefix; grouping_id tells how many of the columns a prefix uses.
_NODES_SQL = f"""
SELECT block * {WIDTH} + used AS depth, node_before AS block_node, {', '.join(_TURNS)},
       bytes_before, n_convs, conv_id, all_turns, first_bytes, n_leaves
FROM (SELECT block, node_before, bytes_before, {', '.join(_TURNS)},
             {WIDTH} - bit_count(grouping_id()) AS used, count(*) AS n_convs, min(conv_id) AS conv_id,
             sum(turns) AS all_turns, sum(first_bytes) AS first_bytes, sum(leaf) AS n_leaves
      FROM {{blocks}}
      GROUP BY block, node_before, bytes_before, ROLLUP ({', '.join(_TURNS)}))
WHERE CASE WHEN used = 0 THEN block = 0 ELSE element_at(array({', '.join(_TURNS)}), used) IS NOT NULL END
"""


class Trie(NamedTuple):
    nodes: DataFrame  # one row per distinct prefix
    ends: DataFrame  # conv_id and the node (by its conv_id and depth) of the whole conversation


def _step(place, turn):
    """What a turn at a place adds to the key of a prefix: 128 random bits, joined by xor."""
    return [F.xxhash64(F.lit(seed), place, turn) for seed in (1, 2)]


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns in order, each with the key and the bytes of the turns up to it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.struct(
            F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
            F.octet_length(text).cast("long").alias("bytes")).alias("said"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("place", F.row_number().over(order) - 1)
    a, b = _step(F.col("place"), F.col("said.id"))
    return placed.withColumns({"a": a, "b": b}).select(
        "conv_id", "place", "said", "a", "b", F.bit_xor("a").over(so_far).alias("key_a"),
        F.bit_xor("b").over(so_far).alias("key_b"), F.sum("said.bytes").over(so_far).alias("bytes"))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations in rows of WIDTH turns; one without turns has a row without any."""
    slot = F.col("place") % WIDTH
    opens = slot == 0
    blocks = _numbered(turns).groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        F.struct(F.max(F.when(opens, F.col("key_a").bitwiseXOR(F.col("a")))).alias("a"),
                 F.max(F.when(opens, F.col("key_b").bitwiseXOR(F.col("b")))).alias("b")).alias("node_before"),
        F.max(F.when(opens, F.col("bytes") - F.col("said.bytes"))).alias("bytes_before"),
        *[F.max(F.when(slot == i, F.col("said"))).alias(t) for i, t in enumerate(_TURNS)],
        (F.max("place") + 1).alias("last"), F.max("bytes").alias("last_bytes"))
    if conversations is not None:
        silent = (conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
                  .join(turns.select("conv_id").distinct(), "conv_id", "left_anti"))
        none = F.lit(0).cast("long")
        blocks = blocks.unionByName(silent.select(
            "conv_id", none.alias("block"), F.struct(none.alias("a"), none.alias("b")).alias("node_before"),
            none.alias("bytes_before"), F.lit(0).alias("last"), none.alias("last_bytes")),
            allowMissingColumns=True)
    whole = Window.partitionBy("conv_id")
    return blocks.select("*", F.max("last").over(whole).alias("turns"),
                         F.max("last_bytes").over(whole).alias("total_bytes")).drop("last", "last_bytes")


def _keyed_nodes(blocks: DataFrame) -> DataFrame:
    """Nodes with their own key, their parent's key and the bytes on the way to them."""
    nodes = blocks.sparkSession.sql(_NODES_SQL, blocks=blocks)
    used = (F.col("depth") - 1) % WIDTH + 1
    first = F.col("depth") - used
    key, parent = [], []
    for side, seed in (("a", 0), ("b", 1)):
        steps = [F.when(F.col(t).isNotNull(), _step((first + i).cast("int"), F.col(f"{t}.id"))[seed])
                 .otherwise(F.lit(0)) for i, t in enumerate(_TURNS)]
        for keys, last in ((key, 0), (parent, 1)):
            value = F.col(f"block_node.{side}")
            for i, step in enumerate(steps):
                value = value.bitwiseXOR(F.when(used - last > i, step).otherwise(F.lit(0)))
            keys.append(value.alias(side))
    turn_bytes = [F.coalesce(F.col(f"{t}.bytes"), F.lit(0)) for t in _TURNS]
    before = F.col("bytes_before")
    for i, size in enumerate(turn_bytes):
        before = before + F.when(used - 1 > i, size).otherwise(F.lit(0))
    return nodes.select(
        "depth", "conv_id", "n_convs", F.struct(*key).alias("node"),
        F.when(F.col("depth") > 0, F.struct(*parent)).alias("parent"), before.alias("bytes_above"),
        (F.col("all_turns") == F.col("n_convs") * F.col("depth")).alias("childless"),
        "first_bytes", "n_leaves")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Trie of all conversation prefixes, from turns (conv_id, turn, role, text).

    Turns are ordered by `turn`, NULL first, and equal ones by their content; a
    NULL role or text counts as empty, and turns without a conv_id are left out.
    `conversations` may name conversations without turns.  An empty table has no
    nodes, not even the root.

    Nodes hold conv_id (their smallest member), depth, parent_conv_id (NULL at
    the root), n_convs, n_children, n_leaves (childless nodes below, or the node
    itself) and saved_bytes: text bytes below that need not be stored again for
    members that share them.

    Sums over subtrees need no walk from node to node.  In ascending order each
    conversation follows known turns for a while, whose bytes it saves, and then
    opens new nodes down to its end; so both sums are sums over the members.
    """
    blocks = stored(_blocks(turns, conversations), "turn-blocks")
    none = F.lit(0).cast("long")
    first = _keyed_nodes(blocks.withColumns({"first_bytes": none, "leaf": none}))
    opened = stored(first.groupBy("conv_id").agg(
        F.min("bytes_above").alias("first_bytes"), F.max(F.col("childless").cast("long")).alias("leaf"),
        F.min(F.struct("depth", "parent"))["parent"].alias("turn_off")), "opened")
    member = (blocks.join(opened.drop("turn_off"), "conv_id", "left")
              .withColumns({"first_bytes": F.coalesce("first_bytes", "total_bytes"),
                            "leaf": F.coalesce("leaf", none)}))
    nodes = stored(_keyed_nodes(member), "trie-nodes")

    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    turn_offs = (opened.select("conv_id", F.col("first_bytes").alias("own_first"), F.col("turn_off").alias("node"))
                 .join(nodes.select("node", F.col("conv_id").alias("other")), "node", "left")
                 .select("conv_id", "own_first", F.col("node").alias("turn_off"), "other"))
    shared = F.col("first_bytes") - F.col("own_first") - (F.col("n_convs") - 1) * F.col("bytes_above")
    result = (nodes.join(children, "node", "left").join(turn_offs, "conv_id").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == 0, None).when(F.col("parent") == F.col("turn_off"), F.col("other"))
        .otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves",
        shared.alias("saved_bytes")))
    return Trie(result, _ends(blocks, nodes))


def _ends(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each conversation with the node that all its turns lead to."""
    last = blocks.where(F.col("block") == F.floor(F.greatest(F.col("turns") - 1, F.lit(0)) / WIDTH))
    key = []
    for side, seed in (("a", 0), ("b", 1)):
        value = F.col(f"node_before.{side}")
        for i, t in enumerate(_TURNS):
            step = _step((F.col("block") * WIDTH + i).cast("int"), F.col(f"{t}.id"))[seed]
            value = value.bitwiseXOR(F.when(F.col(t).isNotNull(), step).otherwise(F.lit(0)))
        key.append(value.alias(side))
    return (last.select("conv_id", F.struct(*key).alias("node"))
            .join(nodes.select("node", "depth", F.col("conv_id").alias("node_conv_id")), "node")
            .select("conv_id", "node_conv_id", F.col("depth").cast("long").alias("depth")))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (`ends_sha256`, lowercase hex) of the conv_ids that end at each node, ascending, with commas.

    With it two tries can be compared without their members.  A node may hold
    any share of the conversations: their ids are joined in slices of a sorted
    range first, and the slices then pass through the hash one by one.
    """
    node = ["node_conv_id", "depth"]

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new = (batch[node] != batch[node].shift()).any(axis=1).to_numpy()
            text, starts = batch["conv_id"].astype(str).tolist(), np.flatnonzero(new).tolist()
            yield batch[new].rename(columns={"conv_id": "low"}).assign(
                ids=[",".join(text[i:j]) for i, j in pairwise([*starts, len(text)])])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, so_far = None, None
        for batch in batches:
            done = []
            for first, depth, ids in zip(batch["node_conv_id"], batch["depth"], batch["ids"]):
                if (first, depth) == current:
                    so_far.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, so_far.hexdigest()))
                current, so_far = (first, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*node, "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, so_far.hexdigest())], columns=[*node, "ends_sha256"])

    slices = (stored(ends, "trie-ends").repartitionByRange(*node, "conv_id")
              .sortWithinPartitions(*node, "conv_id")
              .mapInPandas(join_ids, "node_conv_id long, depth long, low long, ids string"))
    return (slices.repartition(*node).sortWithinPartitions(*node, "low")
            .mapInPandas(digest, "node_conv_id long, depth long, ends_sha256 string"))
