import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents
from voltmart.llm.exact_dedup import exact_duplicates, without_exact_duplicates

DROP = str.maketrans("", "", " \t\n\x0b\x0c\r")


def expected(ids, texts):
    groups = defaultdict(list)
    for i, t in zip(ids, texts):
        groups[(t or "").translate(DROP)].append((-len(t or ""), i))
    out = []
    for text, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(members), i == keep, digest) for _, i in members]
    return sorted(out)


def corpus():
    rng = random.Random(3)
    long_texts = ["".join(rng.choices("abcdé漢", k=n)) for n in (4095, 4096, 4097, 9000, 20_000)]
    texts = ODD_TEXTS + long_texts + [t + " " for t in long_texts] + [t[:-1] + "z" for t in long_texts] + long_texts[:2]
    return texts + ["same text"] * 40 + ["sametext"]


def test_groups_match_direct_comparison(spark):
    texts = corpus()
    got = exact_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == expected(range(len(texts)), texts)


def test_blocks_that_share_a_hash_are_told_apart(spark):
    texts = corpus()
    got = exact_duplicates(documents(spark, texts), block_hash=lambda b: F.length(b).cast("long") % 7).collect()
    assert sorted(map(tuple, got)) == expected(range(len(texts)), texts)


def test_survivors(spark):
    docs = documents(spark, ["a b", "ab", "ab", "c", "c", None, "d"], ids=[1, 2, 1, 3, 3, 5, None]).withColumn("count", F.lit(1))
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == [(-1, "d"), (1, "a b"), (3, "c"), (5, "")]
    assert without_exact_duplicates(docs.limit(0)).count() == 0
