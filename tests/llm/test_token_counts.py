import os
import random

import pytest

from tests.llm.corpus import ODD_TEXTS, documents
from voltmart.llm.token_counts import VOCABULARY_FILE, PieceCounter, count_tokens

END = 256


def greedy(word, entries):
    symbols, count, start = (*word.encode(), END), 0, 0
    while start < len(symbols):
        stop = next(e for e in range(len(symbols), start, -1) if symbols[start:e] in entries or symbols[start:e] == (END,))
        count += symbols[start:stop] != (END,)
        start = stop
    return count


def test_pieces_match_direct_search():
    rng = random.Random(9)
    for _ in range(60):
        entries = {(b,) for b in b"abc"}
        for _ in range(rng.randrange(1, 25)):
            entry = tuple(rng.choices(b"abc", k=rng.randrange(2, 7)))
            entries.add(entry + (END,) * rng.randrange(2))
        counter = PieceCounter(sorted(entries))
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 20)))
            assert counter.pieces(word) == greedy(word, entries)


def test_odd_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    counted = count_tokens(documents(spark, ODD_TEXTS), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    counts = [r.n_tokens for r in sorted(counted.collect())]
    assert counts[:6] == [0, 0, 0, 0, 1, 2] and counts[9] == 30_000
