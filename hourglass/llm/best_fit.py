"""Whole documents packed into as few token sequences as possible, a few bins open at a time.

Pieces arrive in lots, the longest of a lot first.  Each goes to the open bin that it
fills best, found in a bitset keyed by free space; if none has room, a new bin opens, and
beyond a fixed number the fullest one closes first.  A task packs its own rows as they
are read.  Only pieces in bins that are still open and have room at its end move: they
are packed once more, many tasks' together.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm.common import pieces, read, staged

#: Tokens in a sequence, and the id that ends a document.
WINDOW, END_ID = 2048, 0
#: Bins open at a time, and pieces that are put in order of length together.
OPEN_BINS, LOT = 1024, 1000
#: Tokens left in a bin at a task's end for which its pieces are packed again.
LEAST_ROOM = 20
#: Tokens that are packed together the second time, on average.
SHARD_TOKENS = 4_000_000
#: Parts of words whose ids a task remembers.
KNOWN_WORDS = 500_000
#: Splits a lower-case ASCII word as the vocabulary's own pattern does.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall

_COLUMNS = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "open"]


class OpenBins:
    """Bins with room, keyed by how much they have: bit n of ``free`` is set if some bin has n left."""

    def __init__(self, window: int, most: int):
        self.window, self.most, self.held, self.free = window, most, 0, 0
        self.bins: dict[int, list[list]] = defaultdict(list)

    def _taken(self, room: int) -> list:
        found = self.bins[room].pop()
        self.held -= 1
        if not self.bins[room]:
            self.free ^= 1 << room
        return found

    def _fullest(self) -> int:
        return (self.free & -self.free).bit_length() - 1

    def put(self, piece: tuple, length: int) -> Iterator[list]:
        """Put a piece where it leaves the least room; gives the bins that close."""
        if length == self.window:
            yield [piece]
            return
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            held = self._taken(room)
        else:
            room, held = self.window, []
            if self.held == self.most:
                yield self._taken(self._fullest())
        held.append(piece)
        if room == length:
            yield held
            return
        self.bins[room - length].append(held)
        self.free |= 1 << (room - length)
        self.held += 1

    def rest(self) -> Iterator[tuple[int, list]]:
        """The bins still open, each with the room it has."""
        while self.free:
            room = self._fullest()
            yield room, self._taken(room)


def fill(arriving: Iterable[tuple], window: int, open_bins: int, lot: int) -> Iterator[tuple[int, list]]:
    """Pack pieces (doc_id, piece, start, length, ids); gives each bin with the room left, -1 once it closed earlier."""
    bins, waiting = OpenBins(window, open_bins), []

    def placed() -> Iterator[tuple[int, list]]:
        for piece in sorted(waiting, key=lambda p: -p[3]):
            for closed in bins.put(piece, piece[3]):
                yield -1, closed
        waiting.clear()

    for piece in arriving:
        waiting.append(piece)
        if len(waiting) == lot:
            yield from placed()
    yield from placed()
    yield from bins.rest()


def _rows(bins: Iterable[tuple[int, list]], first: int, kind: pa.DataType, least_room: int | None) -> Iterator[pa.RecordBatch]:
    """Bins as rows; with ``least_room``, those that end with so much room are marked open."""
    rows, size = [], 0
    for number, (room, held) in enumerate(bins, first):
        offset = 0
        for doc_id, piece, start, length, ids in held:
            rows.append((doc_id, piece, start, length, ids, number, offset, least_room is not None and room >= least_room))
            offset += length
        size += offset
        if size > 1 << 20:
            yield _batch(rows, kind)
            rows, size = [], 0
    yield _batch(rows, kind)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], _COLUMNS)


class WordIds:
    """Token ids of texts by a lower-case word-end vocabulary, whose tokens never reach over white space.

    Each distinct word of a call is looked at once.  Plain ASCII words are split as the
    vocabulary does, and their parts' ids are remembered; the tokenizer takes the others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _is_plain(self, word: str) -> bool:
        return word.isascii() and word.isprintable() and not ("<" in word and any(s in word for s in self.special))

    def _ids_of(self, word: str) -> list[int]:
        if word in self.known:
            return self.known[word]
        ids = []
        for part in _PARTS(word.lower()):
            found = self.known.get(part)
            if found is None:
                found = self.known[part] = [t.id for t in self.tokenizer.model.tokenize(part)]
            ids += found
        return ids

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        others = [w for w in distinct if w not in self.known and not self._is_plain(w)]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = found.ids
        ids = [self._ids_of(w) for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        ids = np.fromiter(chain.from_iterable(ids), "<u4", sizes.sum())
        begins, word = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        flat = ids[np.repeat(begins[word] - ends + sizes[word], sizes[word]) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        return [flat[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def pack_whole(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, open_bins: int = OPEN_BINS, lot: int = LOT, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens, cutting only longer ones.

    A document's ids are those of its text by a word-end vocabulary, then ``END_ID``; a
    null text counts as empty.  Returns one row per piece: doc_id, piece (from 0), start
    (ids before it in the document), length, ids (little-endian unsigned 32-bit),
    sequence_id and offset (its place there, gapless from 0).  Rows are packed one by one,
    so null and repeated doc_ids are allowed; an empty table gives no rows.  Columns other
    than doc_id and text are not read.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in pieces(batch, "text"):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), word_ids(tokenizer_path)(part.column("text"))):
                    ids = np.append(ids, np.array([END_ID], "<u4"))
                    for number, start in enumerate(range(0, len(ids), window)):
                        own = ids[start : start + window]
                        yield doc_id, number, start, len(own), own.tobytes()

    def first_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            held = cut(chain([first], batches))
            yield from _rows(fill(held, window, open_bins, lot), TaskContext.get().partitionId() << 32, first.column("doc_id").type, LEAST_ROOM)

    packed = staged(
        texts.mapInArrow(first_time, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"),
        "packed",
    )
    tokens = packed.where("open").agg(F.sum("length")).first()[0] or 0
    shards = 1 + tokens // shard_tokens

    def again(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        shard = rows["shard"][0].as_py()
        held = zip(*[rows[c].to_pylist() for c in _COLUMNS[:5]])
        return pa.Table.from_batches(_rows(fill(held, window, open_bins, lot), shard << 32, rows.schema.field("doc_id").type, None))

    # Sequences of the first time have even numbers, those of the second odd ones.
    closed = packed.where("NOT open").withColumn("sequence_id", 2 * F.col("sequence_id"))
    dealt = packed.where("open").withColumn("shard", F.pmod(F.xxhash64("sequence_id", "offset"), F.lit(shards)))
    refilled = dealt.groupBy("shard").applyInArrow(again, packed.schema).withColumn("sequence_id", 2 * F.col("sequence_id") + 1)
    return closed.unionByName(refilled).drop("open")


def whole_documents_packed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed whole where they fit, each piece with the checksum of its ids.

    ``tokenizer_dir`` holds the vocabulary; by default the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_whole(read(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
