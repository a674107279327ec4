import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents
from voltmart.llm.mixing import BLOCK_DOCS


def test_encoded_corpus_keeps_the_mixture(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Tempered, 6,400 and 1,600 documents weigh 2 to 1.
    source = F.when(F.col("id") % 5 < 4, "big").otherwise("small")
    text = F.concat(F.lit("text "), F.repeat(F.lit("long "), (F.col("id") % 7).cast("int")), "id")
    docs = spark.range(8_000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # Files of unequal size, in an order of their own.
    part = F.floor(F.sqrt(F.col("slot"))) % 6
    mixed.withColumn("part", part).write.partitionBy("part").parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    encoded.write.parquet(str(tmp_path / "ids"))
    order = spark.read.parquet(str(tmp_path / "ids")).join(docs.select("doc_id", "source"), "doc_id").orderBy("slot", "place").collect()
    assert len({r.doc_id for r in order}) == len(order) == 8_000 and all(r.ids for r in order)
    for n in range(BLOCK_DOCS, 4_800, 10 * BLOCK_DOCS):
        assert abs(Counter(r.source for r in order[:n])["small"] - n / 3) <= BLOCK_DOCS


def test_ids_decode_to_the_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "0L AS slot", "0 AS place")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD_TEXTS)}
