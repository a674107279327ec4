import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import ODD_TEXTS, documents, words
from voltmart.llm.weighted_fingerprints import SAMPLES, likeness, signature, with_fingerprints


def generalised_jaccard(a, b):
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in (a, b)]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_collision_rate_is_the_generalised_jaccard_similarity():
    rng, errors = random.Random(3), []
    for _ in range(150):
        base = words(rng, 120)
        loop = words(rng, 6)
        # Repeated passages give shingles different weights in the two texts.
        a = base + loop * rng.randrange(1, 12)
        b = base[: rng.randrange(20, 120)] + loop * rng.randrange(1, 12)
        a, b = " ".join(a), " ".join(b)
        errors.append((signature(a) == signature(b)).mean() - generalised_jaccard(a, b))
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 1.3 * 0.5 / SAMPLES**0.5


@pytest.mark.parametrize("n_words, pairs", [(20_000, 16), (200_000, 6)])
def test_collision_rate_of_long_texts_with_repeated_passages(n_words, pairs):
    rng, errors = random.Random(4), []
    for _ in range(pairs):
        base, passage = words(rng, n_words), words(rng, n_words // 40)
        a, b = " ".join(base), " ".join(base + passage * 12)
        errors.append((signature(a) == signature(b)).mean() - generalised_jaccard(a, b))
    assert abs(np.mean(errors)) < 0.06


def test_equal_and_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS + ODD_TEXTS).withColumnRenamed("lang", "other")
    got = with_fingerprints(docs, {"text": "fp", "source": "fp2"})
    assert got.columns == ["doc_id", "other", "n_chars", "fp", "fp2"]
    rows = sorted(got.select("doc_id", "fp", likeness("fp", "fp").alias("near")).collect())
    assert [r.fp for r in rows[: len(ODD_TEXTS)]] == [r.fp for r in rows[len(ODD_TEXTS) :]]
    assert all(r.near == 1 and len(r.fp) == 4 * SAMPLES for r in rows)
