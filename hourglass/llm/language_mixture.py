"""The languages of a text, as a mixture found by expectation-maximisation.

Every language has the likelihoods of letter trigrams learned from labelled documents.
A text is cut into short stretches; the mixture's weights are the shares of languages
that make all stretches likeliest together.  Sets of one, two and more languages are
compared by their likelihood less a penalty for each further language, so that a few odd
names do not add one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import pieces, read

BUCKETS = 1 << 16
#: Characters in a stretch, languages in a mixture at most, and steps of expectation-maximisation.
STRETCH, MOST_LANGUAGES, STEPS = 64, 4, 12
#: The language of a text without letters.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Names of the languages, and the log-likelihood of each trigram bucket (one row per language)."""

    languages: list[str]
    likelihoods: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all trigrams of the texts joined, where each text begins, and how many letters it has.

    Upper case counts as lower, and anything but letters as a space.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("  ".join(lowered) + "    ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    codes = np.where(letters, codes, np.uint32(0))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    begins = np.concatenate([[0], np.cumsum([len(t) + 2 for t in lowered])])
    total = np.concatenate([[0], np.cumsum(letters)])
    buckets = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    return buckets, begins, np.diff(total[begins])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in pieces(batch, "text", 1 << 20):
            buckets, begins, _ = trigrams(part.column("text").to_pylist())
            for lang, first, end in zip(part.column("lang").to_pylist(), begins.tolist(), begins[1:].tolist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += np.bincount(buckets[first:end], minlength=BUCKETS)
    for lang, own in counts.items():
        full = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(full), "bucket": full, "n": own[full]})


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram likelihoods from all of ``labelled`` (text, lang), so that rare languages are learned too.

    Rows with a null text or lang are left out.
    """
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = known.mapInArrow(_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, found["lang"]), found["bucket"]] += found["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _fitted(stretches: np.ndarray, owner: np.ndarray, begins: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text among its ``allowed`` ones, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(1, keepdims=True)
    top = np.where(allowed[owner], stretches, -np.inf).max(1, keepdims=True)
    relative = np.exp(np.where(allowed[owner], stretches - top, -np.inf))
    lengths = np.diff(np.append(begins, len(owner)))[:, None]
    for _ in range(STEPS):
        joint = relative * shares[owner]
        joint /= np.maximum(joint.sum(1, keepdims=True), 1e-30)
        shares = np.add.reduceat(joint, begins, axis=0) / lengths
    reached = top[:, 0] + np.log(np.maximum((relative * shares[owner]).sum(1), 1e-30))
    return shares, np.add.reduceat(reached, begins)


def language_shares(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Shares of the model's languages in each text (rows sum to 1), all 0 for a text without letters."""
    if not model.languages:
        return np.zeros((len(texts), 0))
    buckets, begins, letters = trigrams(texts)
    cuts = [np.arange(first, end, STRETCH) for first, end in zip(begins.tolist(), begins[1:].tolist())]
    owner = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
    starts = np.concatenate(cuts)
    stretches = np.stack([np.add.reduceat(own[buckets], starts) for own in model.likelihoods], 1).astype(np.float64)
    first = np.searchsorted(owner, np.arange(len(cuts)))
    everything = np.ones((len(cuts), len(model.languages)), bool)
    shares, _ = _fitted(stretches, owner, first, everything)
    rank = (-(shares + 1e-9 * np.add.reduceat(stretches, first) / -np.add.reduceat(stretches, first).min())).argsort(1).argsort(1)
    best, highest = np.zeros_like(shares), np.full(len(cuts), -np.inf)
    penalty = np.log(np.bincount(owner, minlength=len(cuts)) + 1) + 3
    for most in range(1, min(MOST_LANGUAGES, len(model.languages)) + 1):
        shares, reached = _fitted(stretches, owner, first, rank < most)
        better = reached - penalty * most > highest
        highest = np.where(better, reached - penalty * most, highest)
        best[better] = shares[better]
    return best * (letters > 0)[:, None]


def identified(text: Column, model: LanguageModel) -> Column:
    """The main language of a text and its share: struct (lang, share).

    A null text, or one without letters, is ``und`` with share 0.
    """
    known = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, share double")
    def identify(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*known.value.languages, UNDETERMINED], object)
        for texts in series:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            shares = [language_shares(part.column("text").to_pylist(), known.value) for part in pieces(batch, "text", 1 << 20)]
            shares = np.concatenate([*shares, np.zeros((0, len(names) - 1))])
            # A last column below any real share stands for the undetermined.
            main = np.column_stack([shares, np.full(len(shares), 1e-9)]).argmax(1)
            yield pd.DataFrame({"lang": names[main], "share": np.minimum(shares.max(1, initial=0), 1)})

    return identify(text.cast("string"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document; a quarter of the documents is held out of the learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), identified(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score")
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float = 1 / 3) -> DataFrame:
    """Keep documents of which one language makes up ``least_share``; columns stay as they are.

    Texts that are null or have no letters go.
    """
    rows = docs.select(F.struct("*").alias("row"), identified(F.col("text"), model).alias("found"))
    return rows.where(F.col("found.share") >= least_share).select("row.*")
