"""A Merkle manifest of a table: one root for all rows, and a proof for each.

Every source's documents, in order of doc_id, are the leaves of a tree whose nodes have
three children; the sources' tops, in order of their names, are the leaves of a last one.
Trees are cut into superblocks of bounded size.  A first pass reduces each to its top
node, and these form the next level's superblocks, until one node is left.  On the way
back each superblock's nodes are cogrouped with the one row that its top received from
outside, and one task finishes the local reduction, joins the proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import staged
from hourglass.operators.positions import group_positions

#: Children of a node, and levels that one superblock reduces.
BRANCH, BLOCK_LEVELS = 3, 7


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 over each value's UTF-8 byte count, a colon and the value; a null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_of(nodes: list[str], count: int | None = None) -> list[list[str]]:
    """The nodes and the levels above them: ``count`` levels, or up to a single node."""
    levels = [nodes]
    while len(levels) <= count if count is not None else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[k : k + BRANCH])) for k in range(0, len(last), BRANCH)])
    return levels


def proofs_of(levels: list[list[str]], outside: list[str]) -> list[list[str]]:
    """Each lowest node's steps up to the top, and then those ``outside``.

    A step holds the digests of a node's run, with a dot in the node's own place.
    """
    proofs = [outside]
    for nodes in reversed(levels[:-1]):
        steps = []
        for at in range(len(nodes)):
            first = at - at % BRANCH
            steps.append(["".join(nodes[first:at]) + "." + "".join(nodes[at + 1 : first + BRANCH]), *proofs[at // BRANCH]])
        proofs = steps
    return proofs


def folded(node: str, proof: list[str]) -> str:
    """The root that a node and its proof lead to."""
    for step in proof:
        node = digest(step.replace(".", node))
    return node


def _levels_in_block(rows: pd.DataFrame, block_levels: int) -> list[list[str]]:
    return levels_of(rows["node"].tolist(), block_levels if rows["size"].iloc[0] > BRANCH**block_levels else None)


def _raised(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The given nodes and, level by level, their superblocks' tops, up to one node for each tree."""
    block = BRANCH**block_levels

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows, size = rows.sort_values("position"), -(-int(rows["size"].iloc[0]) // block)
        found = _levels_in_block(rows, block_levels)[-1][0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "position": rows["position"].iloc[:1] // block, "size": size, "node": found})

    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while len(levels) == 1 or largest > 1:
        blocks = levels[-1].select("tree", "position", "size", "node").groupBy("tree", F.expr(f"position div {block}"))
        levels.append(staged(blocks.applyInPandas(top, "tree string, position long, size long, node string"), "summits"))
        largest = -(-largest // block)
    return levels


def _joined(nodes: DataFrame, outer: DataFrame, block_levels: int) -> DataFrame:
    """Give each node its proof: the steps inside its superblock and those its superblock's top has."""
    def join(own: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        own, above = own.sort_values("position", ignore_index=True), outside.iloc[0]
        own["proof"] = proofs_of(_levels_in_block(own, block_levels), list(above["proof"]))
        own["subroot"], own["root"] = above["subroot"], above["root"]
        if "received" in own:
            own["folded_root"] = [folded(leaf, proof) for leaf, proof in zip(own["received"], own["proof"])]
        return own

    kinds = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes) + ", proof array<string>, subroot string, root string"
    blocks = nodes.groupBy("tree", F.expr(f"position div {BRANCH**block_levels}"))
    return blocks.cogroup(outer.groupBy("tree", F.col("position"))).applyInPandas(
        join, kinds + (", folded_root string" if "received" in nodes.columns else "")
    )


def merkle_manifest(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every document against one root.

    A leaf is the digest of doc_id, source, lang, n_chars and text.  ``received`` is the
    text as it stands in a copy to be checked, by default the text itself: the leaf it
    gives is folded with the original proof, and ``verified`` says whether that leads to
    the root.  Returns doc_id, leaf, subroot (its source's top), root, proof (a step per
    level, the siblings' digests with a dot in the node's own place), folded_root and
    verified.  Sources go by their UTF-8 bytes, null first.  Null values count as such, a
    null doc_id comes first, and rows that repeat a doc_id go by their leaves' digests.
    Other columns are not read; an empty table gives no rows.
    """
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # An equals sign before the name keeps an empty one apart from null, and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    copy = F.col("text") if received is None else received
    leaves = docs.select(
        "doc_id", tree.alias("tree"), row_digest(*others, F.col("text")).alias("node"),
        F.when(~copy.eqNullSafe(F.col("text")), row_digest(*others, copy)).alias("received"),
    ).withColumn("received", F.coalesce("received", "node"))
    kind = leaves.schema["doc_id"].dataType
    leaves = group_positions(leaves.orderBy("tree", "doc_id", "node"), ["tree"], order_cols=["doc_id", "node"])
    leaves = leaves.join(leaves.groupBy("tree").agg(F.count("*").alias("size")), "tree")
    # As text, doc_ids beyond 2^53 and nulls pass through pandas unchanged.
    levels = _raised(staged(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), "leaves"), block_levels)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = group_positions(subroots.orderBy("name"), order_cols=["name"])
    upper = _raised(staged(subroots.withColumn("size", F.lit(levels[-1].count())), "subroots"), block_levels)
    outer = upper[-1].select("tree", "position", F.expr("CAST(array() AS array<string>)").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(upper[:-1]):
        outer = _joined(nodes, outer, block_levels)
    outer = outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("node").alias("subroot"), "root")
    for nodes in reversed(levels[:-1]):
        outer = _joined(nodes, outer, block_levels)
    return outer.select(
        F.col("doc_id").cast(kind).alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root",
        F.expr("folded_root = root").alias("verified"),
    )


def manifest_report(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Every document's leaf and roots, with one digest of its whole proof."""
    siblings = F.replace(F.array_join("proof", ""), F.lit("."), F.lit(""))
    return merkle_manifest(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )
