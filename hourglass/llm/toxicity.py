"""Toxic documents, scored by a recurrent network over all overlapping windows of words.

Labels belong to whole documents, of which only a few windows may be toxic.  The network
learns from the worst window of every labelled document, and from more windows of clean
ones.  Which is the worst, words that set toxic documents apart say at first, and then the
network itself, turn by turn.  A document's score is that of its worst window, shifted so
that 0.5 parts the labelled documents best.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import pieces, read
from hourglass.llm.recurrent import WORD_CHARS, RecurrentNetwork, character_codes, sigmoid

#: Words in a window, and words from one window's start to the next: 17 words in a row lie whole in some window.
WINDOW, STRIDE = 32, 16
#: Labelled documents of each class that are learned from, on average.
SAMPLE_DOCUMENTS = 1_500
#: Words that have a vector of their own: the most common by documents.
VOCABULARY = 6_000
_WORD = re.compile(rf"[^\W_]{{1,{WORD_CHARS}}}")


@dataclass
class ToxicityModel:
    """The network, its vocabulary (0: other words), and what is added to a document's worst logit."""

    vocabulary: dict[str, int]
    network: RecurrentNetwork
    shift: float


def word_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts of so many words each, laid one after another.

    Returns the places of each window's words, -1 where a short text has none, and the
    text that each window belongs to.  The last window ends with the text; a text without
    words has no window.
    """
    begins = np.cumsum(sizes) - sizes
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.minimum(number * STRIDE, np.maximum(sizes - WINDOW, 0)[owner])
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < sizes[owner][:, None], places + begins[owner][:, None], -1), owner


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def worst_logits(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """The highest logit of any window of each text; minus infinity without words."""
    split = [_words(t) for t in texts]
    sizes = np.array([len(w) for w in split])
    places, owner = word_windows(sizes)
    out = np.full(len(texts), -np.inf)
    if len(owner):
        numbers, distinct = pd.factorize(np.array([*(w for words in split for w in words), ""], object))
        known = np.array([model.vocabulary.get(w, 0) for w in distinct])
        _, gates = model.network.inputs(known, character_codes(list(distinct)))
        # Place -1 is the empty word at the end.
        logits = [model.network.forward(gates, numbers[part], part < 0) for part in np.array_split(places, -(-len(places) // 1024))]
        np.maximum.at(out, owner, np.concatenate(logits))
    return out


def _telling(split: list[list[str]], labels: np.ndarray) -> dict[str, float]:
    """How far each word's share of toxic documents is above its share of the others, in standard errors."""
    toxic, rest = Counter(), Counter()
    for words, label in zip(split, labels):
        (toxic if label else rest).update(set(words))
    many, others = labels.sum(), len(labels) - labels.sum()
    out = {}
    for word in {**toxic, **rest}:
        share = (toxic[word] + rest[word] + 1) / (len(labels) + 2)
        out[word] = (toxic[word] / many - rest[word] / others) / np.sqrt(share * (1 - share) * (1 / many + 1 / others))
    return out


def fit_toxicity(texts: list[str], labels: np.ndarray, turns: int = 3, steps: int = 100, seed: int = 7) -> ToxicityModel:
    """Learn from documents and their labels (0 or 1)."""
    split = [_words(t) for t in texts]
    counts = Counter(w for words in split for w in set(words))
    vocabulary = {w: n for n, (w, c) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:VOCABULARY], 1) if c > 2}
    model = ToxicityModel(vocabulary, RecurrentNetwork(len(vocabulary) + 1), 0.0)
    labels = np.asarray(labels, np.float32)
    places, owner = word_windows(np.array([len(w) for w in split], np.int64))
    if not 0 < labels.sum() < len(labels) or not len(owner):  # nothing to tell apart
        model.shift = 1e4 if labels.any() else -1e4
        return model
    numbers, distinct = pd.factorize(np.array([*(w for words in split for w in words), ""], object))
    known, codes = np.array([vocabulary.get(w, 0) for w in distinct]), character_codes(list(distinct))
    windows, padding = numbers[places], places < 0
    evidence = _telling(split, labels)
    scores = np.array([evidence.get(w, 0.0) for w in distinct])[windows].max(1)
    rng = np.random.default_rng(seed)
    for _ in range(turns):
        order = np.lexsort([scores, owner])
        worst = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        toxic, clean = worst[labels[owner[worst]] == 1], worst[labels[owner[worst]] == 0]
        others = rng.permutation(np.flatnonzero(labels[owner] == 0))[: 3 * len(clean)]
        clean = np.concatenate([clean, others])
        drawn = np.concatenate([np.resize(toxic, len(clean)), clean])
        model.network.fit(windows[drawn], padding[drawn], known, codes, labels[owner[drawn]], -(-steps * 128 // len(drawn)))
        _, gates = model.network.inputs(known, codes)
        scores = np.concatenate([model.network.forward(gates, windows[k : k + 1024], padding[k : k + 1024]) for k in range(0, len(windows), 1024)])
    del split, windows, padding, numbers, gates
    model.shift = _shift(np.concatenate([worst_logits(texts[k : k + 256], model) for k in range(0, len(texts), 256)]), labels)
    return model


def _shift(worst: np.ndarray, labels: np.ndarray) -> float:
    """What to add to the worst logits so that 0 parts the classes with the fewest errors, a third into the widest such gap."""
    worst = np.maximum(worst, -30)
    order = np.argsort(worst)
    values, own = worst[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(own)]) + np.concatenate([np.cumsum((1 - own)[::-1])[::-1], [0]])
    edges = np.concatenate([[values[0] - 1], values[:-1] + np.diff(values) / 3, [values[-1] + 1]])
    widths = np.concatenate([[0], np.diff(values), [0]])
    best = np.flatnonzero(errors == errors.min())
    return -float(edges[best[widths[best].argmax()]])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) whose labels (doc_id, toxic) are known.

    Of more labelled documents than ``sample_documents`` per class, a sample by the hash of
    doc_id is used, each with its whole text.  Labels of other documents have no effect.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = dict(known.groupBy("toxic").count().collect())
    share = F.coalesce(*(F.when(F.col("toxic") == k, F.lit(sample_documents / n)) for k, n in sizes.items()), F.lit(0.0))
    sampled = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    # The sample is bounded by its size, so every executor can hold it.
    rows = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id").select("text", "toxic")
    found = rows.select("toxic", F.coalesce("text", F.lit("")).alias("text")).toPandas()
    found = found.sort_values(["toxic", "text"], ignore_index=True)
    return fit_toxicity(found["text"].tolist(), found["toxic"].to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a whole text from 0 to 1; 0 for texts that are null or have no words."""
    known = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            worst = [worst_logits(part.column("text").to_pylist(), known.value) for part in pieces(batch, "text", 1 << 20)]
            worst = np.concatenate([*worst, np.zeros(0)])
            yield pd.Series(np.where(np.isfinite(worst), sigmoid(worst + known.value.shift), 0.0))

    return score(text.cast("string"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out of the learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs.where(~held_out), read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.expr("CAST(score >= 0.5 AS INT)"))
