"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, columns unchanged; the last returns token sequences.  ``run`` writes
each stage's result to the shared folder before the next one reads it, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import exact_dedup, jaccard_join, mixture, packing, quality
from tidewater.llm.storage import materialize, table


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from the labels beside the documents."""
    return quality.keep_good(docs, table(spark, base_dir, "labels"), table(spark, base_dir, "documents"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def one_of_each_near_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_copies(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return mixture.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each_text),
    ("n-gram Jaccard join", one_of_each_near_group),
    ("mixing to target weights", target_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), "corpus_stage")
    return docs
