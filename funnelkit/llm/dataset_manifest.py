"""A Merkle manifest of a dataset: one root for all rows, and for every row the proof that it belongs there.

Rows are leaves, in order within their language; two neighbours at a time become one node until a
language has one node, and the languages' nodes are joined in the same way. The tree is cut into superblocks of
2**steps nodes. Their roots are computed first, level by level; then every superblock receives the nodes that its rows
need from outside, finishes the paths of its rows by itself, and folds them up to the root again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 12


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of some values: each as the number of its bytes, a colon and its text, or as - if it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], n: int, steps: int) -> list[list[str]]:
    """A superblock's nodes and all levels above them, up to its root; n nodes are on its lowest level in the whole tree."""
    levels = [digests]
    for _ in range(min(steps, (n - 1).bit_length())):
        levels.append([_joined(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _path(levels: list[list[str]], place: int) -> list[str]:
    """What joins a node on each level: L or R and the node on that side, or nothing where it is alone."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append("" if other >= len(level) else "RL"[place & 1] + level[other])
        place >>= 1
    return path


def fold(digest: str, path: list[str]) -> str:
    """The root that a leaf and its path lead to."""
    for step in path:
        digest = _joined(step[1:], digest) if step[:1] == "L" else _joined(digest, step[1:])
    return digest


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """rows with `place`, their position within their group from 0, and `n`, the group's rows. No task sees a whole group."""
    dealt = rows.repartitionByRange("group", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    everything = Window.partitionBy("group")
    before = F.sum("rows").over(everything.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy("group", "part").agg(F.count("*").alias("rows"))
    parts = parts.select("group", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(everything).alias("n"))
    inside = F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))
    return dealt.withColumn("inside", inside).join(parts, ["group", "part"]).select(*rows.columns, (F.col("before") + F.col("inside") - 1).alias("place"), "n")


def _climb(nodes: DataFrame, steps: int) -> list[DataFrame]:
    """The nodes, their superblocks' roots, the roots of those and so on, until every group has one node."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        group, n, number = block["group"].iloc[0], int(block["n"].iloc[0]), int(block["block"].iloc[0])
        root = _levels(block["digest"].tolist(), n, steps)[-1][0]
        return pd.DataFrame({"group": [group], "place": [number], "n": [-(-n // 2**steps)], "digest": [root]})

    stages = [nodes]
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        below = stages[-1].select("group", "place", "n", "digest", F.shiftright("place", steps).alias("block"))
        stages.append(below.groupBy("group", "block").applyInPandas(reduce, "group string, place long, n long, digest string").checkpoint())
        largest = -(-largest // 2**steps)
    return stages


def _with_paths(nodes: DataFrame, outer: DataFrame, steps: int) -> DataFrame:
    """nodes with `path`, from each node to the root, and `root`; outer has these for the superblocks' roots."""

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").drop(columns="block").reset_index(drop=True)
        levels, rest = _levels(block["digest"].tolist(), int(block["n"].iloc[0]), steps), list(above["path"].iloc[0])
        return block.assign(path=[_path(levels, i) + rest for i in range(len(block))], root=above["root"].iloc[0])

    schema = nodes.withColumns({"path": F.expr("cast(array() as array<string>)"), "root": F.lit("")}).schema
    return _exchanged(nodes, outer, steps).applyInPandas(extend, schema)


def _exchanged(nodes: DataFrame, outer: DataFrame, steps: int):
    """Superblocks of nodes beside what outer has on their roots."""
    blocks = nodes.withColumn("block", F.shiftright("place", steps)).groupBy("group", "block")
    return blocks.cogroup(outer.withColumnRenamed("place", "block").groupBy("group", "block"))


def _finished(leaves: DataFrame, outer: DataFrame, steps: int, keep_proofs: bool) -> DataFrame:
    """The manifest's rows; outer has path, root and subroot for the superblocks' roots."""

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, rest = _levels(block["digest"].tolist(), int(block["n"].iloc[0]), steps), list(above["path"].iloc[0])
        root, known = above["root"].iloc[0], {}
        proofs, folded = [], []
        for i, (digest, received) in enumerate(zip(block["digest"], block["received"])):
            own = _path(levels, i)
            reached = fold(received if isinstance(received, str) else digest, own)
            if reached not in known:
                known[reached] = fold(reached, rest)
            folded.append(known[reached])
            proofs.append(own + rest)
        out = {
            "doc_id": block["doc_id"].array,
            "leaf": block["digest"].array,
            "subroot": above["subroot"].iloc[0],
            "root": root,
            "proof_sha256": [_joined(*[step[1:] for step in proof]) for proof in proofs],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
        return pd.DataFrame(out | ({"proof": proofs} if keep_proofs else {}))

    schema = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _exchanged(leaves, outer, steps).applyInPandas(finish, schema + (", proof array<string>" if keep_proofs else ""))


def dataset_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, keep_proofs: bool = False, steps: int = STEPS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): one row per row of docs.

    leaf is the digest of a row. Leaves stand by doc_id (null first, then by digest) within their lang; every two
    consecutive nodes, or a last one alone, are hashed together until one is left, the lang's subroot. Subroots, by lang with null
    first, give the root in the same way. received, if given, is the digest of the row as it arrived, null if that is the leaf;
    folded_root is what this digest and the untouched proof lead to, and verified says whether it is the root.
    proof_sha256 digests the proof's nodes from the leaf up; keep_proofs adds them as `proof`, each with its side (L or R), empty
    where a node stands alone. A superblock, the part of the tree that one task handles at a time, has 2**steps leaves. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = docs.select(group.alias("group"), "doc_id", leaf.alias("digest"), (F.lit(None).cast("string") if received is None else received).alias("received"))
    leaves = _numbered(rows, "doc_id", "digest").checkpoint()
    stages = _climb(leaves, steps)
    subroots = stages[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    languages = _climb(_numbered(subroots, "name").checkpoint(), steps)
    outer = languages[-1].select("group", "place", F.expr("cast(array() as array<string>)").alias("path"), F.col("digest").alias("root"))
    for nodes in languages[-2:0:-1]:
        outer = _with_paths(nodes, outer, steps).select("group", "place", "path", "root")
    outer = _with_paths(languages[0], outer, steps)
    outer = outer.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("digest").alias("subroot")).checkpoint()
    subroots = outer.select("group", "subroot")
    for nodes in stages[-2:0:-1]:
        outer = _with_paths(nodes, outer.select("group", "place", "path", "root"), steps).join(subroots, "group").select("group", "place", "path", "root", "subroot")
    # As text, an id that is null or beyond 2**53 goes through pandas unharmed.
    finished = _finished(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), outer, steps, keep_proofs)
    return finished.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
