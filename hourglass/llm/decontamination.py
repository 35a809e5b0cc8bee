"""Benchmark passages in training text, found by spaced-seed hashing.

A mask covers a run of tokens and ignores some of its places, so that a substituted
token there leaves the hash unchanged.  Short items have shorter masks.  Hashes of the
benchmark are joined with those of every place in every document; around each hit the
two texts are laid side by side and compared token by token.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import read, staged

#: Masks by the fewest tokens of an item that they are for: places that count (1) and that are ignored (0).
#: Wherever a fifth of an item's tokens, or 4 of any 20, are substituted, one of its masks still fits.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1101", "10101"),
    10: ("111011", "11010011", "110001011"),
    15: ("1110111", "11010010011", "11010001101"),
}
#: Benchmark hashes that are sent to every executor; more of them are joined by a shuffle.
BROADCAST_HASHES = 2_000_000
#: Tokens that an overlap must span, or the whole item if that is shorter, and the share of them that must agree.
LEAST_TOKENS, LEAST_SHARE = 20, 0.8
#: Items of fewer tokens may stand in a text by chance.  They don't count if that is expected in more than this share of documents.
SHORT_TOKENS, MOST_CHANCE = 10, 0.03


def token_hashes(text: Column) -> Column:
    """Hashes of a text's tokens: runs of letters and digits, lower-cased."""
    tokens = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.filter(tokens, lambda t: t != ""), lambda t: F.xxhash64(t))


def _seeds(rows: DataFrame, masks: Sequence[str]) -> DataFrame:
    """One row per place and mask that fits there, with the hash of the tokens that the mask keeps."""
    placed = rows.withColumn("place", F.explode(F.expr(f"sequence(0, greatest(size(tokens) - {min(map(len, masks))}, 0))")))
    kept = [
        F.when(F.col("place") + len(mask) <= F.size("tokens"), F.xxhash64(F.lit(int(mask, 2)), *(F.get("tokens", F.col("place") + i) for i, c in enumerate(mask) if c == "1")))
        for mask in masks
    ]
    return placed.withColumn("seed", F.explode(F.array(*kept))).where("seed IS NOT NULL")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row_hash"), token_hashes(F.col("text").cast("string")).alias("tokens")).where("size(tokens) > 0")


def _items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", token_hashes(F.col("text").cast("string")).alias("item")).where("size(item) > 0")
    return items.groupBy("item").agg(F.min("item_id").alias("item_id"))


def expected_by_chance(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How often a document of average length would hold each short item if words stood independently.

    Returns item_id, item (token hashes) and expected for items of under ``SHORT_TOKENS``
    tokens.  Of five tokens one may differ, so the rarest fifth isn't counted.  Those above
    ``MOST_CHANCE`` say nothing about a document, and :func:`find_leaks` leaves them out.
    """
    items = _items(benchmark).where(F.size("item") < SHORT_TOKENS)
    texts = _texts(docs)
    counts = texts.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = texts.agg(F.sum(F.size("tokens")).alias("tokens"), F.count("*").alias("texts"))
    found = items.select("item_id", "item", F.explode("item").alias("word")).join(counts, "word", "left").groupBy("item").agg(
        F.min("item_id").alias("item_id"), F.sort_array(F.collect_list(F.coalesce("n", F.lit(0))), asc=False).alias("counts")
    )
    product = "aggregate(slice(counts, 1, size(item) - size(item) div 5), tokens / texts, (e, n) -> e * n / tokens)"
    # The totals are one row.
    return found.join(F.broadcast(total)).select("item_id", "item", F.coalesce(F.expr(product), F.lit(0.0)).alias("expected"))


def _around(tokens: str, place: str, least_tokens: int) -> list[Column]:
    """The place in, and the tokens of, a stretch that holds every overlap through a place."""
    return [F.least(place, F.lit(least_tokens)), F.slice(tokens, F.greatest(F.col(place) - least_tokens, F.lit(0)) + 1, F.lit(3 * least_tokens))]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, masks: Mapping[int, Sequence[str]] = MASKS, least_tokens: int = LEAST_TOKENS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Documents that hold benchmark passages.

    A document leaks an item if the two, laid side by side at a shared seed, agree in at
    least ``least_share`` of some ``least_tokens`` tokens in a row around it, or of the
    whole item if it has fewer.  ``masks`` miss none at the given limits; lower ones need
    lighter masks.  Short items of common words, which texts hold by chance, match nothing
    (see :func:`expected_by_chance`).  Returns row_hash (of doc_id and text), item_id and
    agreement, once per pair.  Null or token-free texts and items match nothing, and equal
    items are reported with the smallest item_id.  Columns other than doc_id, text and
    item_id are not read.
    """
    items = staged(_items(benchmark), "benchmark-items")
    if not items.where(F.size("item") < SHORT_TOKENS).isEmpty():
        common = staged(expected_by_chance(docs, benchmark).where(F.col("expected") > MOST_CHANCE).select("item"), "common-items")
        items = items.join(common, "item", "left_anti")
    # Documents are hashed only with the masks that some item needs.
    fewest = F.lit(None).cast("int")
    for size in sorted(masks):
        fewest = F.when(F.size("item") >= size, size).otherwise(fewest)
    items = items.select("item_id", F.col("item").alias("tokens"), fewest.alias("fewest"))
    used = sorted(r.fewest for r in items.select("fewest").distinct().collect()) or [max(masks)]
    seeds = reduce(DataFrame.unionByName, (_seeds(items.where(F.col("fewest") == size), masks[size]) for size in used))
    item_ahead, item_near = _around("tokens", "place", least_tokens)
    seeds = seeds.select("seed", "item_id", F.size("tokens").alias("item_tokens"), item_ahead.alias("item_ahead"), item_near.alias("item_near"))
    bare = seeds.select("seed").distinct()
    texts, all_masks = _texts(docs), [mask for size in used for mask in masks[size]]
    if seeds.count() <= BROADCAST_HASHES:
        hits = _seeds(texts, all_masks).join(F.broadcast(bare), "seed")
    else:
        # Only numbers of places move to the hashes; what is hit then meets its text once.
        placed = _seeds(texts, all_masks).select("row_hash", "place", "seed").join(bare, "seed")
        placed = placed.groupBy("row_hash").agg(F.collect_set(F.struct("place", "seed")).alias("hits"))
        whole = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash")).join(placed, "row_hash")
        hits = whole.select("row_hash", token_hashes(F.col("text").cast("string")).alias("tokens"), "hits").select("row_hash", "tokens", F.inline("hits"))
    # What surrounds a hit goes along, so that the document is not read again.
    ahead, near = _around("tokens", "place", least_tokens)
    around = hits.select("row_hash", "seed", ahead.alias("ahead"), near.alias("near"))
    aligned = around.join(seeds, "seed").withColumn("shift", F.col("item_ahead") - F.col("ahead"))
    same = "transform(near, (t, i) -> CAST(t <=> get(item_near, i + shift) AS INT))"
    need = f"least({least_tokens}, item_tokens)"
    best = f"array_max(transform(sequence(0, greatest(size(same) - {need}, 0)), i -> aggregate(slice(same, i + 1, {need}), 0, (n, x) -> n + x))) / {need}"
    judged = aligned.withColumn("same", F.expr(same)).withColumn("agreement", F.expr(best))
    return judged.where(F.col("agreement") >= least_share).groupBy("row_hash", "item_id").agg(F.max("agreement").alias("agreement"))


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds: their number, the closest one and its agreement."""
    docs = read(spark, tables_dir, "documents")
    leaks = find_leaks(docs, read(spark, tables_dir, "benchmark"))
    found = leaks.groupBy("row_hash").agg(F.count("*").alias("items"), F.max(F.struct("agreement", "item_id")).alias("closest"))
    return (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"))
        .join(found, "row_hash", "left")
        .select("doc_id", F.col("items").isNotNull().alias("leaks"), F.coalesce("items", F.lit(0)).alias("items"), "closest.item_id", "closest.agreement")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents without benchmark passages; columns stay as they are."""
    leaks = find_leaks(docs, benchmark).select("row_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_hash"))
    return rows.join(leaks, "row_hash", "left_anti").select("row.*")
