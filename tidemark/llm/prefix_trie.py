"""Prefix trie of conversations: how many share each opening, and how many tokens caching it would save.

A node stands for a distinct sequence of first turns. Conversations are read turn by turn; every
turn extends the digest of the turns before it, so a node is known by one digest, and its turns are
counted by grouping without any text being compared or moved. Totals over subtrees come from
:mod:`tidemark.llm.forest`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.forest import BLOCK, subtree_totals
from tidemark.llm.tables import stored
from tidemark.session import run_folder

ROOT = bytes(16)
#: Ids joined to one text before a node's ids are hashed in order.
_IDS_JOINED = 4096
#: Depth down to which a node's place in the trie is spelled out, with two bytes a turn.
_PLACED = 16
_WORD = r"[^\x20\x09-\x0D]+"


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes passed by each conversation, from rows sorted by conversation, each starting with an opening row."""
    node, depth, place = ROOT, 0, b""
    for batch in batches:
        nodes, parents, depths, places = [], [], [], []
        for turn in batch.column("turn_digest").to_pylist():
            if turn is None:
                parent, node, depth, place = None, ROOT, 0, b""
            else:
                parent, node, depth = node, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
                place = place + node[:2] if depth <= _PLACED else place
            nodes.append(node)
            parents.append(parent)
            depths.append(depth)
            places.append(place)
        columns = [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int64()), pa.array(places, pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, *(batch.column(c) for c in ("conv_id", "words", "ends"))], ["node", "parent", "depth", "place", "conv_id", "words", "ends"])


def _hash_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its texts, joined by commas, from rows sorted by node."""
    current, digest = None, None
    for batch in batches:
        nodes, found = [], []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    nodes.append(current)
                    found.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            digest.update(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(found, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(passed: DataFrame) -> DataFrame:
    """Per node where conversations end, a digest of their ids in numeric order.

    Ids are first joined in short ranges, so that one task never holds all of a node's.
    """
    ids = passed.where("ends").groupBy("node", F.expr(f"conv_id div {_IDS_JOINED}").alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    joined = ids.select("node", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text"))
    return joined.repartition("node").sortWithinPartitions("node", "range").mapInArrow(_hash_joined, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one at the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in the order of
    ``turn``, NULL first. ``conversations`` may name further ``conv_id`` without any turn. Columns:

    * ``conv_id``, ``depth``: the smallest conversation that starts this way, and the number of turns;
      together they identify the node. ``parent_conv_id`` is that of the node one turn shorter.
    * ``n_convs``: conversations that start this way. ``n_children``: different next turns.
    * ``n_leaves``: different conversations as a whole below and at this node, which nothing continues.
    * ``saved_tokens``: words that caching the last turn of every node in the subtree once would save.
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending, joined by commas.

    A NULL role or text counts as empty. Turns with equal ``turn`` are ordered by a digest of their
    content, and each counts. Rows without a ``conv_id`` are left out; no rows give no nodes.
    """
    folder = run_folder(turns.sparkSession, "trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words")
    )
    ids = said.select("conv_id") if conversations is None else said.select("conv_id").unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    opening = ids.distinct().select("conv_id", F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("turn_digest"), F.lit(0).cast("long").alias("words"))
    backwards = Window.partitionBy("conv_id").orderBy(F.col("turn_digest").isNull(), F.desc_nulls_last("turn"), F.desc("turn_digest"))
    ordered = said.unionByName(opening).repartition("conv_id").withColumn("left", F.row_number().over(backwards)).sortWithinPartitions("conv_id", F.desc("left"))
    passed = stored(ordered.select("conv_id", "turn_digest", "words", (F.col("left") == 1).alias("ends")).mapInArrow(_follow, "node binary, parent binary, depth long, place binary, conv_id long, words long, ends boolean"), f"{folder}/passed")

    nodes = passed.groupBy("node", "parent", "depth", "place", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = stored(nodes.join(_ends(passed), "node", "left"), f"{folder}/described")
    own = nodes.select("node", "parent", "depth", "place", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"], f"{folder}/totals", block)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
