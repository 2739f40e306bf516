"""Merkle manifest of a dataset, with proofs that a copy of a document is unchanged.

Each group of documents (a language) is a tree whose leaves are their digests;
the roots of these trees, in the order of their groups, are the leaves of one
more tree. A node is the hash of up to FAN consecutive nodes below it.

Trees are built in aligned runs of RUN leaves. The builder of a run appends
every node to a log as soon as it is complete, children before parents. As runs
are aligned, the sizes of the subtrees before a node give its place in the log,
so proofs read the siblings they need without any pointers. The roots of the
runs are the leaves of the next tier, until each tree has one root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.llm.common import in_spans, running_totals
from menucast.session import cut_lineage

FAN = 8
HEIGHT = 3
#: Leaves of a full run.
RUN = FAN ** HEIGHT
#: Characters of a digest in hexadecimal.
HEX = 64

ITEM = "struct<place: int, digest: string, received: string, doc_id: bigint>"


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of a row: SHA-256 over each value as its length in bytes, a colon and its text; a null is a hyphen."""
    text = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def join_digests(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(run: int, leaves: int) -> int:
    """Levels above the leaves of a run. Only a first run can be a whole tree, which ends at its root: a lone leaf has none."""
    levels = 0 if run == 0 else HEIGHT
    while FAN ** levels < leaves:
        levels += 1
    return levels


def log_place(level: int, index: int, leaves: int) -> int:
    """Place of a node in the log of its run of ``leaves``: the nodes complete before its subtree, and those in it."""
    before = index * FAN ** level
    own = min(FAN ** level, leaves - before)
    return sum(before // FAN ** i for i in range(HEIGHT + 1)) + sum(-(-own // FAN ** i) for i in range(level + 1)) - 1


def build_log(leaves: list[str], levels: int) -> str:
    """The digests of all nodes over ``leaves`` in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(digest: str, level: int) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        below, waiting[level] = waiting[level], []
        add(join_digests(*below), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return "".join(log)


def siblings(log: str, place: int, leaves: int, levels: int) -> list[list[str]]:
    """For each level of a run, the digests before and after the node on the way from leaf ``place``, joined."""
    steps = []
    for level in range(levels):
        node, count = place // FAN ** level, -(-leaves // FAN ** level)
        first = node - node % FAN
        at = [HEX * log_place(level, i, leaves) for i in range(first, min(first + FAN, count))]
        found = [log[a:a + HEX] for a in at]
        steps.append(["".join(found[:node - first]), "".join(found[node - first + 1:])])
    return steps


def fold(digest: str, steps: list[list[str]]) -> str:
    """The root that a leaf's digest and its siblings lead to."""
    for before, after in steps:
        digest = join_digests(before, digest, after)
    return digest


@dataclass
class Trees:
    """``tiers`` are tables (tree, run, items, log), lowest first; ``roots`` has (tree, digest)."""

    tiers: list[DataFrame]
    roots: DataFrame


def grow_trees(leaves: DataFrame) -> Trees:
    """Build the tree of every group from rows (tree, index, digest, received, doc_id) with dense indexes from 0.

    A builder holds one run, RUN rows at most, however large its tree is.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = zip(batch.column("run").to_pylist(), batch.column("items").to_pylist())
            logs = [build_log([i["digest"] for i in items], height(run, len(items))) for run, items in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.string())], [*batch.schema.names, "log"])

    kind, tiers = leaves.schema["tree"].dataType.simpleString(), []
    while True:
        run = F.floor(F.col("index") / RUN).cast("long")
        item = F.struct((F.col("index") % RUN).cast("int").alias("place"), "digest", "received", "doc_id")
        runs = leaves.groupBy("tree", run.alias("run")).agg(F.sort_array(F.collect_list(item)).alias("items"))
        tiers.append(cut_lineage(runs.mapInArrow(build, f"tree {kind}, run long, items array<{ITEM}>, log string"), "merkle"))
        roots = tiers[-1].select("tree", F.col("run").alias("index"), F.right("log", F.lit(HEX)).alias("digest"), F.lit(None).cast("string").alias("received"), F.lit(None).cast("long").alias("doc_id"))
        if tiers[-1].where("run > 0").isEmpty():
            return Trees(tiers, roots.select("tree", "digest"))
        leaves = roots


STEPS = "array<array<string>>"


def _with_siblings(tier: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, index, subroot, steps): the siblings of each leaf of ``tier`` up to the root, from those of its run in ``above`` (same columns)."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, r in enumerate(batch.select(["run", "log", "leaves", "above"]).to_pylist()):
                places, levels = range(r["leaves"]), height(r["run"], r["leaves"])
                steps = [siblings(r["log"], p, r["leaves"], levels) + r["above"] for p in places]
                same = pa.array([i] * len(places))
                yield pa.RecordBatch.from_arrays([
                    batch.column("tree").take(same), pa.array([r["run"] * RUN + p for p in places], pa.int64()),
                    batch.column("subroot").take(same), pa.array(steps, pa.list_(pa.list_(pa.string())))], ["tree", "index", "subroot", "steps"])

    rows = tier.select("tree", "run", "log", F.size("items").alias("leaves")).join(_of_runs(above), ["tree", "run"])
    return cut_lineage(rows.mapInArrow(extend, f"tree {tier.schema['tree'].dataType.simpleString()}, index long, subroot string, steps {STEPS}"), "proofs")


def _of_runs(above: DataFrame) -> DataFrame:
    return above.select("tree", F.col("index").alias("run"), "subroot", F.col("steps").alias("above"))


def _proofs(trees: Trees, roots: DataFrame) -> DataFrame:
    """Siblings of the runs of the lowest tier, given those of each tree's root (tree, subroot, steps)."""
    steps = roots.select("tree", F.lit(0).cast("long").alias("index"), "subroot", "steps")
    for tier in reversed(trees.tiers[1:]):
        steps = _with_siblings(tier, steps)
    return steps


def audit(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check a received copy of each row against it.

    ``leaves`` has doc_id, lang (the group, which may be null), digest and
    received, the digest of the row as it was received (null: it was not). Returns, one row per
    input row: doc_id, leaf, subroot, root, proof_sha256 (hash of all siblings on
    the way up), folded_root (from the received digest and the siblings) and
    verified. Rows of equal doc_id are ordered by their digests. An empty table
    has no root and gives no rows.
    """
    order = ["doc_id", "digest", "received"]
    rows = in_spans(leaves.select(F.struct("lang").alias("tree"), *order), "tree", *order)
    trees = grow_trees(cut_lineage(running_totals(rows, "tree", order, {"index": F.lit(1)}).withColumn("index", F.col("index").cast("long")), "leaves"))

    # the roots are the leaves of a tree of their own
    groups = running_totals(in_spans(trees.roots, "tree"), None, ["tree"], {"index": F.lit(1)})
    groups = cut_lineage(groups.select("tree", F.col("index").cast("long").alias("index"), "digest"), "roots")
    top = grow_trees(groups.select(F.lit(0).alias("tree"), "index", "digest", F.lit(None).cast("string").alias("received"), F.lit(None).cast("long").alias("doc_id")))
    root = top.roots.select("digest").first()
    none = top.roots.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(STEPS).alias("steps"))
    tops = _with_siblings(top.tiers[0], _proofs(top, none)).select("index", "steps")
    above = _proofs(trees, groups.join(tops, "index").select("tree", F.col("digest").alias("subroot"), "steps"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                items, found = run["items"], []
                levels = height(run["run"], len(items))
                for item in items:
                    steps = siblings(run["log"], item["place"], len(items), levels) + run["above"]
                    found.append((item["doc_id"], item["digest"], run["subroot"], join_digests(*(d for s in steps for d in s)), fold(item["received"] or "", steps)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] + [pa.string()] * 4)], CHECKED)

    runs = trees.tiers[0].join(_of_runs(above), ["tree", "run"])
    found = runs.select("run", "items", "log", "above", "subroot").mapInArrow(check, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(root.digest if root else None).cast("string")
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


CHECKED = ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]
