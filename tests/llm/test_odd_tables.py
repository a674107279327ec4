"""Every corpus operator on tables with nulls, repeated rows, clashing columns, or no rows at all."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents
from voltmart.llm import byte_bpe, exact_dedup, language_id, line_dedup, mixing, secrets, simhash, token_counts, toxicity
from voltmart.llm.weighted_fingerprints import with_fingerprints

#: Names that the operators use themselves, in their results or on the way.
CLASHING = """toxicity score _score kept keep_id group_size text_sha256 fingerprint component_id fp first slot place
on_target row hash bucket n inside before i share start count _id _sha256 h name size site found n_tokens ids spans""".split()


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, some rows twice, one doc_id with two texts, and rows without any value."""
    ids = [*range(len(ODD_TEXTS)), 4, 4, None, None]
    docs = documents(spark, [*ODD_TEXTS, "a", "an altogether different text", None, "without an id"], ids)
    docs = docs.withColumns({"source": F.when(F.col("doc_id") != 3, F.col("source")), "lang": F.when(F.col("doc_id") != 5, F.col("lang"))})
    return docs.select("*", *[F.lit("mine").alias(c) for c in CLASHING]).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (4, 1, 1), (4, 1, 1), (None, 1, 1), (5, 0, None)], "doc_id long, quality int, toxic int")


def filled(rows):
    """Rows as a multiset of doc_id and text."""
    return Counter((r.doc_id, r.text) for r in rows)


OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "languages": lambda docs: language_id.predict_languages(docs, language_id.learn(docs)),
    "exact duplicates": exact_dedup.exact_duplicates,
    "boilerplate": line_dedup.without_boilerplate,
    "fingerprints": lambda docs: with_fingerprints(docs, {"text": "print"}),
    "secrets": secrets.scan,
    "mixture": mixing.scheduled,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(odd, name):
    result = OPERATORS[name](odd)
    assert Counter(r.doc_id for r in result.select("doc_id").collect()) == Counter(r.doc_id for r in odd.select("doc_id").collect())
    assert OPERATORS[name](odd.limit(0)).collect() == []


@pytest.mark.parametrize("operator", [token_counts.count_tokens, byte_bpe.encode_documents, byte_bpe.encoding_digests])
def test_one_encoding_for_each_row(odd, operator):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    file = token_counts.VOCABULARY_FILE if operator is token_counts.count_tokens else byte_bpe.RANKS_FILE
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    assert operator(odd, path).count() == odd.count()
    assert operator(odd.limit(0), path).collect() == []


def test_filters_keep_columns_and_lose_no_text(odd, labels):
    given = filled(odd.collect())
    scored = toxicity.with_scores(odd, labels, "score")
    assert sorted(scored.columns) == sorted(odd.columns) and scored.where("score between 0 and 1").count() == odd.count()
    clean, single, apart, mixed = (
        toxicity.without_toxic(odd, labels.where("toxic = 0")), exact_dedup.without_exact_duplicates(odd),
        simhash.without_near_duplicates(odd), mixing.in_mixed_order(odd),
    )
    for result in (clean, single, apart, mixed):
        assert result.columns == odd.columns
        rows = result.collect()
        assert not filled(rows) - given and all(r[c] == "mine" for r in rows for c in CLASHING)
    assert filled(clean.collect()) == filled(mixed.collect()) == given
    compared = lambda rows: {"".join((text or "").split(" ")).replace("\n", "") for _, text in rows}
    once = [(r.doc_id, r.text) for r in single.collect()]
    assert len(once) == len(compared(once)) == len(compared(given))
    assert (4, "an altogether different text") in filled(apart.collect())
    for operator in (exact_dedup.without_exact_duplicates, simhash.without_near_duplicates, mixing.in_mixed_order):
        assert operator(odd.limit(0)).collect() == []
    assert toxicity.without_toxic(odd.limit(0), labels).collect() == []
