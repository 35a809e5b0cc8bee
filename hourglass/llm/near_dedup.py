"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

Two fixed permutations of the 32-bit numbers make every signature coordinate: the
first scatters a document's shingles, the second is read circularly shifted by one
more place for each coordinate, and the smallest value counts.  Documents that agree
on all coordinates of a band become one family with the band's smallest document.
Inside each family every pair is compared on the full shingle sets, block by block in
numpy; only links leave the task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import pieces, read, staged
from hourglass.llm.graph import connected_components
from hourglass.llm.shingles import mixed, shingle_sets

#: A pair as similar as 0.85 agrees on none of 25 bands of 6 coordinates once in 140,000 pairs.
BANDS, BAND_ROWS = 25, 6
#: Characters of text that one side of a comparison holds.
BLOCK_CHARS = 4_000_000
#: 64-bit words of the filter that tells which texts stay where they are; its broadcast has at most so many rows.
FILTER_WORDS = 1 << 20


def _permuted(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash coordinates, one row per document; no document may be empty."""
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32))
    out = np.empty((size, len(offsets) - 1), np.uint32)
    for shift in range(size):
        out[shift] = np.minimum.reduceat(_permuted(scattered + np.uint32(shift)), offsets[:-1])
    return out.T


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", 1 << 19):
            shingles, offsets = shingle_sets(part.column("text").to_pylist())
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            bands: list = [None] * len(sizes)
            digests: list = [None] * len(sizes)
            if len(full):
                found = signatures(shingles, np.append(offsets[full], offsets[-1]), BANDS * BAND_ROWS)
                key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
                for row in range(BAND_ROWS):
                    key = mixed(key ^ found[:, row::BAND_ROWS])
                for at, keys in zip(full.tolist(), key.view(np.int64).tolist()):
                    bands[at] = keys
                    digests[at] = hashlib.blake2b(shingles[offsets[at] : offsets[at + 1]].tobytes(), digest_size=16).hexdigest()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.string()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )


def _links(least_percent: int):
    """Compare one block of a family with another, or with itself."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "node"])
        nodes, blocks = rows["node"].to_numpy(), rows["block"].to_numpy()
        shingles, offsets = shingle_sets(rows["text"].tolist())
        _, element = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        root = np.arange(len(nodes))
        links = []
        for i in range(len(nodes)):
            others = np.arange(i + 1, len(nodes)) if blocks[0] == blocks[-1] else np.flatnonzero(blocks > blocks[i])
            if not len(others) or (root[others] == root[i]).all():
                continue
            mark = np.zeros(len(element), bool)
            mark[element[offsets[i] : offsets[i + 1]]] = True
            shared = np.add.reduceat(mark[element], offsets[:-1], dtype=np.int64)[others]
            near = others[100 * shared >= least_percent * (sizes[i] + sizes[others] - shared)]
            for j in near.tolist():
                if root[i] != root[j]:
                    links.append((nodes[i], nodes[j]))
                    root[root == root[j]] = root[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, least_percent: int = 85, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose shingle sets' Jaccard similarity is ``least_percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (doc_id = component_id) for every row.  Texts that are null, empty or
    without words have no shingles and link with nothing; neither do rows without a
    doc_id, whose component_id is null and which are kept.  Rows that repeat a doc_id
    count as one document.  Columns other than doc_id and text are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = staged(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, digest string, bands array<long>"), "sketches"
    )
    known = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    # Documents of equal shingle sets are one node from here on, named by its smallest doc_id.
    sets = known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    sets = staged(sets, "sets")
    members = sets.select("node", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    families = connected_components(members.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = _confirmed(docs, families, least_percent, block_chars)
    same = known.join(sets.where("copies > 1").select("digest", "node"), "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(same)).select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))
    )


def _confirmed(docs: DataFrame, families: DataFrame, least_percent: int, block_chars: int) -> DataFrame:
    """Links inside families, found on the whole texts.

    Only texts of families move.  A family is cut into blocks of bounded text, and each
    pair of blocks is one group.
    """
    texts = _possible_members(docs, families).join(families.withColumnRenamed("node", "doc_id"), "doc_id").select("component", F.col("doc_id").alias("node"), "text")
    texts = staged(texts.dropDuplicates(["node"]), "family-texts")
    size = texts.groupBy("component").agg(F.ceil(F.sum(F.length("text")) / block_chars).cast("int").alias("blocks"))
    dealt = texts.join(size, "component").withColumn("block", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)"))
    paired = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "text"
    )
    return paired.groupBy("component", "low", "high").applyInPandas(_links(least_percent), "a long, b long")


def _possible_members(docs: DataFrame, families: DataFrame) -> DataFrame:
    """All documents that belong to a family, and few others: those whose bit in a filter some member set."""
    def place(number: str) -> list:
        return [F.expr(f"xxhash64({number}) & {FILTER_WORDS - 1}L").alias("word"), F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64({number}), 58) AS INT))").alias("bit")]

    held = families.select(*place("node")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return docs.select("*", *place("doc_id")).join(F.broadcast(held), "word").where("bits & bit != 0").select(docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: similarity 0.85 or more on five-word shingles."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, least_percent: int = 80) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of near duplicates."""
    dropped = near_duplicates(docs, least_percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
