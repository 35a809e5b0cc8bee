"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, and all but the last return documents
with their columns as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourglass.llm.common import read, staged
from hourglass.llm.decontamination import drop_leaks
from hourglass.llm.exact_dedup import drop_exact_duplicates
from hourglass.llm.language_mixture import keep_identified, learn_languages
from hourglass.llm.near_dedup import drop_near_duplicates
from hourglass.llm.packing import pack_documents


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, or of which no language makes up a third."""
    return keep_identified(docs, learn_languages(docs))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike by 0.8 or more."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    return drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents left into sequences of token ids, related documents together."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("identify language", identify_language),
    ("drop equal texts", drop_equal_texts),
    ("drop similar texts", drop_similar_texts),
    ("drop benchmark texts", drop_benchmark_texts),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed sequences."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
