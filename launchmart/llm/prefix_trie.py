"""The trie of conversation openings: which turns many conversations share, and what sharing them saves.

A node is a distinct sequence of first turns (role and text), from the root without
turns down to whole conversations. Training or serving that works through each node
once, not once per conversation, saves the repeated text; the totals say how much of it
lies below each node.

A sequence is known by the exclusive or of 128-bit hashes of its turns, each hashed
with its place. Running totals of these are taken in blocks, so a conversation may have
any number of turns. Node statistics are plain grouped sums; totals over whole subtrees
come from tree contraction (``tree_sums``).

Turns are in the order of ``turn``, null first, then of role and text, so repeated rows
are turns that repeat. A null role or text counts as empty. Rows without a conversation
id are left out. Texts are hashed whole, whatever their length, and other columns are
not read. An empty table gives no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchmart.llm.tables import stored
from launchmart.llm.tree_sums import subtree_sums
from launchmart.operators.sequence import number_within

#: Turns of a conversation, and ids of a list, that are handled together.
BLOCK = 4096
KEYS = ["key_a", "key_b"]


class Trie(NamedTuple):
    """``nodes``: one row per distinct opening; ``ends``: for each conversation the ``node`` that is all of it."""

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(messages: DataFrame) -> DataFrame:
    """conv_id, depth (1 for the first turn), role and text of all turns; null roles and texts become empty."""
    rows = messages.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Null turns come first and so have the lowest bucket.
    bucket = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    return number_within(rows, "conv_id", [F.col("turn").asc_nulls_first(), "role", "text"], bucket, "depth").select("conv_id", "depth", "role", "text")


def openings(turns: DataFrame) -> DataFrame:
    """For every turn the key of the opening that ends with it, the key ``before`` it, and the text's size."""
    own = [F.xxhash64(F.lit(i), "depth", "role", "text").alias(f"own_{k}") for i, k in enumerate(KEYS)]
    hashed = turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"), F.floor((F.col("depth") - 1) / BLOCK).alias("block"), *own)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = hashed.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{k}").alias(k) for k in KEYS])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"start_{k}") for k in KEYS])
    within = hashed.withColumns({k: F.bit_xor(f"own_{k}").over(inside) for k in KEYS}).join(blocks, ["conv_id", "block"])
    key = {k: F.col(k).bitwiseXOR(F.col(f"start_{k}")) for k in KEYS}
    return within.select("conv_id", "depth", "n_bytes", *[key[k].alias(k) for k in KEYS], *[key[k].bitwiseXOR(F.col(f"own_{k}")).alias(f"before_{k}") for k in KEYS])


def build_trie(messages: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``messages`` (conv_id, turn, role, text).

    ``conversations`` may name further conv_ids, which have no turns. Each node is
    named by ``conv_id``, the smallest conversation that starts with it, and its
    ``depth``. It has the ``parent_conv_id``, the number of conversations
    (``n_convs``), of children and, over its whole subtree, of childless nodes
    (``n_leaves``) and of saved bytes (``saved_tokens``): all but one use of every
    node's last text.
    """
    turns = stored(openings(ordered_turns(messages)), "openings")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.where("conv_id is not null").select("conv_id"))
    members = named.groupBy("conv_id").agg(F.lit(0).alias("_"))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nothing = [F.lit(0).cast("long").alias(c) for c in KEYS], [F.lit(None).cast("long").alias(f"before_{k}") for k in KEYS]
    root = root.select(*nothing[0], F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("n_bytes"), *nothing[1])
    same = [F.min(c).alias(c) for c in ("n_bytes", *[f"before_{k}" for k in KEYS])]
    deeper = turns.groupBy(*KEYS, "depth").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same)
    nodes = stored(root.union(deeper).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")

    parents = nodes.select(*[F.col(k).alias(f"before_{k}") for k in KEYS], F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(parents, [f"before_{k}" for k in KEYS], "left")
    placed = stored(placed.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), "trie-parents")
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    placed = stored(placed.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "trie-children")
    totals = subtree_sums(placed.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), ["n_leaves", "saved_tokens"])

    last = turns.groupBy("conv_id").agg(F.max(F.struct("depth", *KEYS)).alias("last"))
    last = members.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{k}", F.lit(0)).alias(k) for k in KEYS])
    return Trie(placed.drop("parent", "saved_tokens").join(totals, "node"), last.join(nodes.select(*KEYS, "node"), KEYS).select("conv_id", "node"))


def list_digests(lists: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and the SHA-256 of all its integer ``value``s, ascending and joined by commas, as ``sha256``.

    A digest can only be taken from front to back. So that one key may have any number
    of values, blocks of them are sorted and joined side by side, and only then does one
    task read the key's blocks in order, holding one at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, sha256()
        for batch in batches:
            keys, found = [], []
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k != now:
                    if now is not None:
                        keys.append(now), found.append(state.hexdigest())
                    now, state = k, sha256(part.encode())
                else:
                    state.update(b"," + part.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string())], [key, "sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([state.hexdigest()])], [key, "sha256"])

    joined = F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",")
    blocks = lists.groupBy(key, F.floor(F.col(value) / BLOCK).alias("block")).agg(joined.alias("part"))
    return blocks.repartition(key).sortWithinPartitions(key, "block").select(key, "part").mapInArrow(digest, f"{key} long, sha256 string")
