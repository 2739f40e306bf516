"""Trie of the turns that conversations begin with, and what sharing them saves.

Each distinct beginning is a node. An Euler tour walks the trie along one arc
into and one out of every node. The tour is a linked list; once its arcs are
ranked, a subtree is a run of positions, and its totals are differences of
running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import SPAN, in_spans, running_totals, spread_join, word_count
from menucast.session import cut_lineage

#: Links that one task ranks by itself; longer lists are shortened first.
SHORT_LIST = 50_000
#: Arcs whose running totals one task adds up.
SPAN_ARCS = 20_000


def turn_positions(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) with positions from 0, ordered by turn (null first), then role and text.

    Null roles and texts are empty. The stored rows keep their SPAN.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = ["turn", "role", "text"]
    placed = running_totals(in_spans(rows, "conv_id", *order), "conv_id", order, {"position": F.lit(1)})
    return cut_lineage(placed.select("conv_id", F.col("position").cast("long").alias("position"), "role", "text", SPAN), "turns")


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words): the node that each turn leads to.

    A node is named by 128 bits: the hashes of its turns, each with its place, in exclusive or.
    """
    hashes = {n: F.xxhash64(F.lit(salt), "position", "role", "text") for n, salt in (("h1", 1), ("h2", 2))}
    rows = running_totals(turns, "conv_id", ["position"], hashes, F.bit_xor, Column.bitwiseXOR)
    return rows.select(
        "conv_id", (F.col("position") + 1).alias("depth"), F.struct(*(F.col(n).bitwiseXOR(h).alias(n) for n, h in hashes.items())).alias("node"),
        F.struct("h1", "h2").alias("parent"), word_count("text").alias("words"))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): SHA-256 of the comma-joined ascending ids of each node.

    The ids of a node are joined range by range, then its few long texts pass one hash in order, never held together.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes = batch.column("conv_id"), batch.column("node")
            h1, h2 = (nodes.field(n).to_numpy() for n in ("h1", "h2"))
            starts = np.flatnonzero(np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])) if len(ids) else np.array([], int)
            text, stops = ids.to_pylist(), [*starts[1:].tolist(), len(ids)]
            parts = [",".join(map(str, text[a:b])) for a, b in zip(starts.tolist(), stops)]
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(starts)), ids.take(pa.array(starts)), pa.array(parts, pa.string())], ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if now == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = now, hashlib.sha256()
                state.update(ids.encode())
            yield _digest_batch(done, batch.column("node").type)
            kind = batch.column("node").type
        if state:
            yield _digest_batch([(node, state.hexdigest())], kind)

    names = "node struct<h1: long, h2: long>"
    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(joined, f"{names}, first long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, f"{names}, ends_sha256 string")


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def list_rank(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """(id, to_end) from the links (id, next) of one list: how many links lead from ``id`` to the end, whose next is null.

    While the list is long, links that a coin chooses, but not the one behind
    them, are taken out and bridged: a quarter each round. What is left is
    followed in one task. Then the links come back, the last ones first, each
    from the one behind it.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = {b: (a, n) for batch in batches for a, b, n in zip(*(batch.column(c).to_pylist() for c in ("id", "next", "step")))}
        ids, steps, total, at = [], [], 0, None
        while at in before:
            at, n = before[at]
            total += n if ids else 0
            ids.append(at)
            steps.append(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(steps, pa.int64())], ["id", "to_end"])

    rest, out = cut_lineage(links.select("id", "next", F.lit(1).cast("long").alias("step")), "links"), []
    while rest.count() > short:
        coin = lambda c: F.xxhash64(F.lit(len(out)), c) % 2 == 0
        leaves = coin("id") & ~coin("next") & F.col("next").isNotNull()
        out.append(cut_lineage(rest.where(leaves), "links"))
        bridge = out[-1].select(F.col("id").alias("next"), F.col("next").alias("beyond"), F.col("step").alias("more"))
        rest = cut_lineage(rest.where(~leaves).join(bridge, "next", "left").select(
            "id", F.coalesce("beyond", "next").alias("next"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "links")
    found = cut_lineage(rest.repartition(1).mapInArrow(follow, "id long, to_end long"), "ranks")
    for links in reversed(out):
        back = links.join(found.select(F.col("id").alias("next"), "to_end"), "next").select("id", (F.col("to_end") + F.col("step")).alias("to_end"))
        found = cut_lineage(found.unionByName(back), "ranks")
    return found


def _tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """Links of the Euler tour. Node n is entered by arc 2n and left by arc 2n + 1.

    Siblings have consecutive numbers, so only a first child, a last child and a
    leaf need to be looked up; ``families`` has number, first and last child of each parent.
    """
    arc = lambda a, b: F.struct(a.cast("long").alias("id"), b.cast("long").alias("next"))
    n, up = F.col("number"), F.col("up")
    rows = (nodes.select("number", "depth").join(families.select("number", "first"), "number", "left")
            .join(families.select(F.col("last").alias("number"), F.col("number").alias("up")), "number", "left"))
    into = arc(2 * n, F.coalesce(2 * F.col("first"), 2 * n + 1))
    out = arc(2 * n + 1, F.when(F.col("depth") > 0, F.coalesce(2 * up + 1, 2 * n + 2)))
    return rows.select(F.explode(F.array(into, out)).alias("arc")).select("arc.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from none of its turns to all of them.

    ``turns`` has conv_id, turn, role and text and is ordered as ``turn_positions``
    says; equal rows are turns of their own. ``conversations`` (conv_id) may add
    conversations without turns. Columns, counts as long:

    conv_id, the smallest that begins so; depth, its turns; parent_conv_id;
    n_convs, conversations that begin so; n_children; n_leaves and saved_tokens
    of its subtree, where a node saves the words of its last text for every
    conversation but one; ends_sha256, the SHA-256 of the comma-joined ids that
    end here. No conversations give no rows.
    """
    begun = cut_lineage(_beginnings(turn_positions(turns)), "beginnings")
    everyone = (turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))).select("conv_id").distinct()
    root = F.struct(F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"))
    ends = cut_lineage(everyone.join(begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "conv_id", "left")
                       .select("conv_id", F.coalesce("node", root).alias("node")), "ends")
    top = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("struct<h1: long, h2: long>").alias("parent"), F.lit(0).cast("long").alias("words"))
    nodes = begun.unionByName(top).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("depth", "parent", "words")))
    order = ["depth", "parent", "conv_id", "node"]
    nodes = cut_lineage(running_totals(in_spans(nodes, *order), None, order, {"number": F.lit(1)}), "nodes")

    families = nodes.where("depth > 0").groupBy("parent").agg(F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").alias("n_children"))
    families = cut_lineage(families.join(nodes.select(F.col("node").alias("parent"), "number", F.col("conv_id").alias("parent_conv_id")), "parent"), "families")

    links = cut_lineage(_tour(nodes, families), "tour")
    length = links.count()
    arcs = list_rank(links).select(((F.col("id") - F.col("id") % 2) / 2).cast("long").alias("number"), (F.col("id") % 2).alias("leaves"), (length - 1 - F.col("to_end")).alias("place"))
    own = nodes.join(families.select("number", "n_children"), "number", "left").select(
        "number", F.coalesce("n_children", F.lit(0)).alias("n_children"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    arcs = cut_lineage(arcs.join(own, "number").withColumn(SPAN, F.floor(F.col("place") / SPAN_ARCS)), "arcs")
    enters = F.col("leaves") == 0
    sums = running_totals(arcs, None, ["place"], {
        "leaf_sum": F.when(enters & (F.col("n_children") == 0), 1).otherwise(0), "saved_sum": F.when(enters, F.col("saved")).otherwise(0)})
    below = sums.groupBy("number").agg(  # the totals before the arc out less those before the arc in
        F.max("n_children").alias("n_children"), *((F.max(f"{c}_sum") - F.min(f"{c}_sum")).cast("long").alias(n) for c, n in (("leaf", "n_leaves"), ("saved", "saved_tokens"))))

    inner = spread_join(nodes.where("depth > 0"), families.select("parent", "parent_conv_id", F.col("n_children").alias("siblings")), "parent", "siblings")
    named = inner.select("number", "node", "conv_id", "depth", "parent_conv_id", "n_convs").unionByName(
        nodes.where("depth = 0").select("number", "node", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs"))
    return named.join(below, "number").join(_ends_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
