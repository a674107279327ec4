"""Small made-up corpora for tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    """Documents with the given texts; every other column is filled in."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", f"src{k % 3}", None if t is None else len(t)) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


#: Texts that often break text code.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A a", "é漢😀", "\x1c\x85\xa0", "'s 're it's''s  x", "word " * 30_000, "x" * 50_000]
