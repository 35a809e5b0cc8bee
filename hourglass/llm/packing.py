"""Training sequences packed with documents that are about the same things.

Texts become token ids.  Whole windows are cut from a document's start; its rest is
dealt to one of many shards of bounded size.  Each shard keeps a BM25 inverted index of
its rests: the seed of a window asks it for unused neighbours, which fill the window in
order of their score.  The neighbour that no longer fits is cut, and what is left of it
is the next window's seed, so that only the last window of a shard has room left.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import read, staged

#: Tokens in a sequence, and the id that ends a document.
WINDOW, END_ID = 1024, 0
#: Tokens that one shard's index holds, on average.
SHARD_TOKENS = 500_000
#: BM25's saturation of repeated terms and weight of a document's length.
K1, B = 1.2, 0.75

#: Splits text as the vocabulary's own pattern does; possessive runs only save backtracking.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_IDS = np.dtype("<u4")


@lru_cache(2)
def tokenizer(path: str, end_of_text: str = "<|endoftext|>") -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``.tiktoken`` rank file; ``end_of_text`` has the id after the last."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})


def _tokenized(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, windows = tokenizer(path), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [np.append(coder.encode_to_numpy(t or "", allowed_special="all"), END_ID).astype(_IDS) for t in part.column("text").to_pylist()]
                sizes = np.array([len(i) for i in ids])
                begins = windows + np.cumsum(sizes // WINDOW) - sizes // WINDOW
                windows += int((sizes // WINDOW).sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(sizes), pa.array(begins)],
                    ["doc_id", "ids", "doc_tokens", "first_window"],
                )

    return encode


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            found = np.bincount(np.frombuffer(ids, _IDS)) > 0
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[: len(found)] += found
    yield pd.DataFrame({"token": np.flatnonzero(counts), "n": counts[counts > 0]})


class InvertedIndex:
    """BM25 over token ids: for each token the documents that hold it, with their weights."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        pairs = [np.unique(d, return_counts=True) for d in documents]
        tokens = np.concatenate([t for t, _ in pairs])
        times = np.concatenate([n for _, n in pairs])
        owner = np.repeat(np.arange(len(pairs)), [len(t) for t, _ in pairs])
        lengths = np.array([len(d) for d in documents])[owner]
        weights = rarity[tokens] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / mean_length))
        order = np.argsort(tokens, kind="stable")
        self.size, self.owner, self.weights = len(pairs), owner[order], weights[order]
        self.begins = np.searchsorted(tokens[order], np.arange(len(rarity) + 1))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The score of every document for a query's distinct tokens."""
        held = [slice(self.begins[t], self.begins[t + 1]) for t in np.unique(query).tolist()]
        owners = np.concatenate([self.owner[s] for s in held])
        return np.bincount(owners, np.concatenate([self.weights[s] for s in held]), self.size)


def fill_windows(rests: list[np.ndarray], rarity: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Fill windows from documents shorter than a window.

    Returns the pieces (document, start, length) of each window; every token is in one
    piece, and only the last window can have room left.  Equal scores go by position.
    """
    mean_length = sum(map(len, rests)) / max(len(rests), 1)
    unused = np.ones(len(rests), bool)
    windows: list[list[tuple[int, int, int]]] = []
    seed, begun = -1, 0
    index, known = None, np.empty(0, np.int64)
    while seed >= 0 or unused.any():
        if seed < 0:
            seed, begun = int(unused.argmax()), 0
            unused[seed] = False
        pieces, room = [(seed, begun, len(rests[seed]) - begun)], window - (len(rests[seed]) - begun)
        asked, seed = seed, -1
        if room and unused.any():
            if index is None or 2 * unused[known].sum() < len(known):  # forget what is used
                known = np.flatnonzero(unused)
                index = InvertedIndex([rests[k] for k in known], rarity, mean_length)
            for k in known[np.argsort(-index.scores(rests[asked]), kind="stable")].tolist():
                if unused[k]:
                    unused[k] = False
                    taken = min(room, len(rests[k]))
                    pieces.append((k, 0, taken))
                    room -= taken
                    if taken < len(rests[k]):
                        seed, begun = k, taken
                    if not room:
                        break
        windows.append(pieces)
    return windows


def pack_documents(docs: DataFrame, tokenizer_path: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``WINDOW`` tokens.

    A document's ids are those of its text and then ``END_ID``; a null text counts as
    empty.  Returns one row per piece of a document: doc_id, start (its place in the
    document), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (its place in the sequence, gapless from 0).  Rows are packed one by one, so
    repeated and null doc_ids are allowed.  Columns other than doc_id and text are not read.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    coded = staged(texts.mapInArrow(_tokenized(tokenizer_path), f"doc_id {kind}, ids binary, doc_tokens long, first_window long"), "token-ids")
    # One number per token of the vocabulary, from all documents.
    counted = coded.select("ids").mapInPandas(_document_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    total = coded.agg(F.count("*"), F.sum(F.col("doc_tokens") % WINDOW)).first()
    rarity = np.zeros(int(counted["token"].max() + 1) if len(counted) else 1)
    rarity[counted["token"]] = np.log1p((total[0] - counted["n"] + 0.5) / (counted["n"] + 0.5))
    shared = spark.sparkContext.broadcast(rarity)

    whole = coded.where(F.col("doc_tokens") >= WINDOW).withColumn("k", F.explode(F.expr(f"sequence(0L, doc_tokens div {WINDOW} - 1)")))
    # Whole windows have even sequence_ids, filled ones odd.
    whole = whole.select(
        "doc_id", (F.col("k") * WINDOW).alias("start"), F.lit(WINDOW).cast("long").alias("length"),
        F.expr(f"substring(ids, CAST(k * {4 * WINDOW} + 1 AS INT), {4 * WINDOW})").alias("ids"),
        "doc_tokens", (2 * (F.col("first_window") + F.col("k"))).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "ids"], ignore_index=True)
        rests = [np.frombuffer(ids, _IDS) for ids in rows["ids"]]
        found = [(k, start, length, number) for number, pieces in enumerate(fill_windows(rests, shared.value)) for k, start, length in pieces]
        k, start, length, number = np.array(found).T
        before = np.cumsum(length) - length
        return pd.DataFrame({
            "doc_id": rows["doc_id"].iloc[k].array, "start": rows["start"].to_numpy()[k] + start, "length": length,
            "ids": [rests[a][b : b + c].tobytes() for a, b, c, _ in found], "doc_tokens": rows["doc_tokens"].to_numpy()[k],
            "sequence_id": 2 * ((int(rows["shard"].iloc[0]) << 32) + number) + 1, "offset": before - before[np.searchsorted(number, number)],
        })

    shards = max(1, ceil((total[1] or 0) / shard_tokens))
    begin = F.expr(f"doc_tokens - doc_tokens % {WINDOW}")
    rests = coded.where(F.col("doc_tokens") % WINDOW > 0).select(
        "doc_id", begin.alias("start"), F.expr(f"substring(ids, CAST(4 * (doc_tokens - doc_tokens % {WINDOW}) + 1 AS INT), {4 * WINDOW})").alias("ids"),
        "doc_tokens", F.pmod(F.xxhash64("first_window", "doc_id", "doc_tokens", F.monotonically_increasing_id()), F.lit(shards)).alias("shard"),
    )
    return whole.unionByName(rests.groupBy("shard").applyInPandas(fill, whole.schema))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences, each piece with the checksum of its ids.

    ``tokenizer_dir`` holds the vocabulary; by default the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
