import random
import re

import numpy as np
import xxhash

from tests.llm.corpus import ODD_TEXTS, documents, words
from voltmart.llm import simhash
from voltmart.llm.simhash import Ring, near_duplicates, near_links, without_near_duplicates


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(ids, prints, bits):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if i < j and (a ^ b).bit_count() <= bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in ids]


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [t for t in ODD_TEXTS if len(t or "") < 40_000]
    for _ in range(12):
        base = words(rng, 150)
        for _ in range(rng.randrange(1, 12)):
            base = base[:]
            base[rng.randrange(len(base))] = "edited"
            texts.append(" ".join(base))
    ids = list(range(len(texts)))
    prints = [plain_fingerprint(t) for t in texts]
    got = sorted(map(tuple, near_duplicates(documents(spark, texts)).collect()))
    assert [g[1] for g in got] == [f"{p:016x}" for p in prints]
    assert [g[2] for g in got] == smallest_reachable(ids, prints, 4)
    assert len(set(g[2] for g in got)) < len(texts)


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 40)  # so that crowded keys are cut into slices
    rng = random.Random(8)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 30])):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 6)))
            values.add(value)
    values = sorted(values)
    df = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_links(df, 4).collect()]
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    assert [find(v) for v in values] == smallest_reachable(values, values, 4)


def test_every_near_pair_shares_a_key():
    rng = random.Random(1)
    for bits in (1, 3, 4):
        ring = Ring(bits)
        for _ in range(300):
            differing = sum(1 << b for b in rng.sample(range(64), bits))
            starts = [s for s, both in enumerate(ring.keys) if any(not differing & k for k in both)]
            value = np.array([differing], np.uint64)
            assert any(len(ring.linked(value, np.array([s]))) for s in starts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(random.Random(2), 200))
    docs = documents(spark, [text, text + " end", "other words here now", None, ""], ids=[7, 3, 4, 9, None])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4, 9]
    assert near_duplicates(docs.limit(0)).count() == 0
