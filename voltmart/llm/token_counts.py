"""Greedy word-piece lengths of texts from a linear longest-match automaton.

The vocabulary is a trie. When no longer entry fits, a failure link leads to
the node for what remains after the longest entries are taken off, and the
number of entries taken off is stored with the link. Counting the pieces of a
word is then one walk over its bytes; no piece is ever built.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from voltmart.llm.texts import id_and_text, read_table, slabs

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Words whose length in pieces one worker remembers; it starts afresh when full.
REMEMBERED = 1_000_000

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = 256  # stands for the end of a word


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Entries as byte values, with _END last where an entry closes a word."""
    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    byte = byte_letters()
    return [tuple(byte[c] for c in e.removesuffix(WORD_END)) + (_END,) * e.endswith(WORD_END) for e in entries]


class PieceCounter:
    """Greedy longest-match piece counts; every single byte must be an entry.

    An entry may take in the end of its word. An end that no entry took in is no piece.
    """

    def __init__(self, entries: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for entry in ((_END,), *entries):
            node = 0
            for symbol in entry:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = True
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque((0, symbol, node) for symbol, node in self.next[0].items())
        while queue:
            parent, symbol, node = queue.popleft()
            if whole[node]:
                self.fail[node], self.popped[node] = 0, int(parent > 0 or symbol != _END)
            elif parent:
                # Take off the parent's longest entries until the rest can go on with this symbol.
                rest, taken = self.fail[parent], self.popped[parent]
                while rest > 0 and symbol not in self.next[rest]:
                    taken += self.popped[rest]
                    rest = self.fail[rest]
                if rest >= 0 and symbol in self.next[rest]:
                    self.fail[node], self.popped[node] = self.next[rest][symbol], taken
            queue.extend((node, s, n) for s, n in self.next[node].items())
        self._known: dict[str, int] = {}

    def pieces(self, word: str) -> int:
        """Pieces of one word."""
        node = count = 0
        for symbol in (*word.encode(), _END):
            while symbol not in self.next[node]:
                if node == 0 or self.fail[node] < 0:
                    raise ValueError(f"the vocabulary lacks a piece for byte {symbol}")
                count += self.popped[node]
                node = self.fail[node]
            node = self.next[node][symbol]
        while node:
            count += self.popped[node]
            node = self.fail[node]
        return count

    def count(self, text: str) -> int:
        """Pieces of a whole text, after composing characters and lower-casing."""
        known, total = self._known, 0
        for word in _WORDS.findall(unicodedata.normalize("NFC", text).lower()):
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = self.pieces(word)
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and n_tokens, the greedy pieces of every whole text.

    A null text counts as empty and has none. Each row of ``docs`` gives one row;
    other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    made: list[PieceCounter] = []

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(PieceCounter(shared.value))
        for slab in slabs(batches):
            counts = pa.array([made[0].count(t) for t in slab.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([slab.column(0), counts], names=["doc_id", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy piece count of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
