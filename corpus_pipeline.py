"""From raw documents to token ids: a cleaned, deduplicated and mixed training corpus.

Each stage takes what the one before kept, written as Parquet in the cluster's
shared folder and read again, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from voltmart.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from voltmart.llm.texts import read_table
from voltmart.session import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from ``labels``, does not reject."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their slot and place in a mixture that interleaves sources at their target weights."""
    return mixing.with_places(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the digest of what they decode to.

    Reading by (slot, place) follows the mixture, however files are laid out.
    """
    return byte_bpe.encode_documents(docs, byte_bpe.ranks_path(), keep=("slot", "place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = posixpath.join(shared_root(spark), "corpus_pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
