import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import ODD_TEXTS, documents
from voltmart.llm.byte_bpe import ByteBpe, PerfectHash, encode_documents, encoding_digests, ranks_path, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(ranks_path())


def test_ids_match_the_public_encoder(ranks):
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    alphabet = "''''  \n\t srtvemlld ab12!?é漢😀\x85\xa0\x1c²½ſ"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(5_000)] + [t or "" for t in ODD_TEXTS]
    coder = ByteBpe(ranks)
    ids, bounds = coder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [public.encode_ordinary(t) for t in texts]
    assert coder.decode(ids) == "".join(texts).encode()


def test_perfect_hash_has_a_slot_for_each_entry(ranks):
    known = PerfectHash(ranks)
    entries = [e for e in ranks if len(e) <= 16]
    assert known.slots == len(entries) and len(set(known.rank.tolist())) == len(entries)
    size = np.array([len(e) for e in entries])
    assert known.look_up(b"".join(entries), np.cumsum(size) - size, size).tolist() == [ranks[e] for e in entries]


def test_documents_round_trip(spark, ranks):
    docs = documents(spark, ODD_TEXTS)
    for row, text in zip(sorted(encoding_digests(docs, ranks_path()).collect()), ODD_TEXTS):
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    counts = {r.doc_id: r.n_tokens for r in encoding_digests(docs, ranks_path()).collect()}
    assert {r.doc_id: len(r.ids) for r in encode_documents(docs, ranks_path()).collect()} == counts
    assert encode_documents(docs.limit(0), ranks_path()).count() == 0
