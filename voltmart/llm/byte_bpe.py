"""Byte-level BPE encoding and decoding by two-tier lookup.

A text is split into pre-tokens. A pre-token that is itself a vocabulary entry
is resolved by a minimal perfect hash, for a whole slab of texts at once. Any
other pre-token is merged byte by byte: its bytes form a linked list, and a
heap yields the adjacent pair of lowest rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltmart.llm.texts import code_points, ragged, read_table, slabs

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encodings of pre-tokens outside the vocabulary that one worker remembers; it starts afresh when full.
REMEMBERED = 500_000
#: Entries up to this many bytes are compared as two machine words.
PACKED_BYTES = 16

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every vocabulary entry, from a file with one base64 entry and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for pattern, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = value
    return classes


def pre_token_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each pre-token starts, in code points.

    Pre-tokens are the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``:
    runs of one character class, a single blank joining the run after it.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _character_classes()[points]
    first = np.zeros(n + 1, bool)  # a text begins here
    first[bounds] = True
    run = first[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    start = run.copy()
    # The last white-space character before other text stands apart, and a blank there joins what follows.
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    start[before_word] = True
    start[before_word[points[before_word] == ord(" ")] + 1] = False
    # Contractions: an apostrophe that begins a pre-token, with the letters after it in the same text.
    at = np.flatnonzero((points == ord("'")) & start)
    padded = np.append(points, [0, 0])
    one = np.where(first[at + 1], 0, padded[at + 1])
    two = np.where(first[at + 1] | first[np.minimum(at + 2, n)], 0, padded[at + 2])
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        length[(one == ord(a)) & (two == ord(b))] = 3
    at, length = at[length > 0], length[length > 0]
    start[at + 1] = False
    rest = at + length
    start[rest[rest < n]] = True
    return np.flatnonzero(start)


def _mixed(low: np.ndarray, high: np.ndarray, size: np.ndarray) -> np.ndarray:
    h = (low * _A) ^ ((high + size.astype(np.uint64)) * _B)
    h = (h ^ (h >> np.uint64(32))) * _C
    return h ^ (h >> np.uint64(29))


class PerfectHash:
    """Minimal perfect hash over entries of at most PACKED_BYTES bytes: as many slots as entries.

    Entries fall into buckets; each bucket keeps the displacement that sends its
    entries to free slots, found for the fullest buckets first. A bucket with one
    entry names its slot outright (as -1 - slot).
    """

    def __init__(self, ranks: dict[bytes, int]):
        entries = [e for e in ranks if 0 < len(e) <= PACKED_BYTES]
        size = np.array([len(e) for e in entries], np.int64)
        low, high = self.pack(b"".join(entries), np.cumsum(size) - size, size)
        h = _mixed(low, high, size)
        self.slots = n = len(entries)
        self.displacement = np.zeros(max(1, n // 2), np.int64)
        bucket = self._bucket(h)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        entry_in = np.full(n, -1, np.int64)
        free = iter(range(n))
        for group in sorted(groups, key=len, reverse=True):
            b = bucket[group[0]]
            if len(group) == 1:
                slot = next(s for s in free if entry_in[s] < 0)
                self.displacement[b], entry_in[slot] = -1 - slot, group[0]
                continue
            d = 0
            while True:
                slot = self._slot(h[group], np.full(len(group), d))
                if (entry_in[slot] < 0).all() and len(set(slot.tolist())) == len(group):
                    break
                d += 1
            self.displacement[b], entry_in[slot] = d, group
        self.low, self.high, self.size = low[entry_in], high[entry_in], size[entry_in]
        self.rank = np.array([ranks[entries[e]] for e in entry_in], np.int64)

    @staticmethod
    def pack(data: bytes, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and second eight bytes of each entry as integers, zero beyond its end."""
        words = np.ndarray((len(data) + 9,), "<u8", data + bytes(16), strides=(1,))
        low = words[start] & _LOW_BYTES[np.minimum(size, 8)]
        return low, words[np.minimum(start + 8, len(data))] & _LOW_BYTES[np.clip(size - 8, 0, 8)]

    def _bucket(self, h: np.ndarray) -> np.ndarray:
        return ((h >> np.uint64(40)) % np.uint64(len(self.displacement))).astype(np.int64)

    def _slot(self, h: np.ndarray, d: np.ndarray) -> np.ndarray:
        step = (h >> np.uint64(20)) | np.uint64(1)
        spread = (h + d.astype(np.uint64) * step) * _A
        return ((spread >> np.uint64(24)) % np.uint64(self.slots)).astype(np.int64)

    def look_up(self, data: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Rank of data[start:start + size] for each entry, -1 where it is no entry."""
        if not self.slots:
            return np.full(len(start), -1, np.int64)
        low, high = self.pack(data, start, size)
        h = _mixed(low, high, size)
        d = self.displacement[self._bucket(h)]
        slot = np.where(d < 0, -1 - d, self._slot(h, np.maximum(d, 0)))
        same = (self.low[slot] == low) & (self.high[slot] == high) & (self.size[slot] == size)
        return np.where(same, self.rank[slot], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ranks of the parts that are left when the adjacent pair of lowest rank is merged again and again."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # the part at i ends at end[i]; before[i]: the part left of i
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, i, stop = heappop(pairs)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two has been merged meanwhile
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heappush(pairs, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heappush(pairs, (rank, left, stop))
    parts, i = [], 0
    while i < n:
        parts.append(ranks[piece[i : end[i]]])
        i = end[i]
    return parts


class ByteBpe:
    """Encoder and decoder for one vocabulary; every single byte must be an entry."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known = PerfectHash(ranks)
        self._merged: dict[bytes, bytes] = {}
        entries = [b""] * (max(ranks.values()) + 1)
        for entry, rank in ranks.items():
            entries[rank] = entry
        self._size = np.array([len(e) for e in entries], np.int64)
        self._start = np.cumsum(self._size) - self._size
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)

    def _merge(self, piece: bytes) -> bytes:
        ids = self._merged.get(piece)
        if ids is None:
            if len(self._merged) >= REMEMBERED:
                self._merged.clear()
            rank = self.ranks.get(piece) if len(piece) > PACKED_BYTES else None
            ids = np.array(merge_bytes(piece, self.ranks) if rank is None else [rank], "<u4").tobytes()
            self._merged[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more entry for the end)."""
        points, bounds = code_points(texts)
        data = "".join(texts).encode()
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        offset = np.concatenate([[0], np.cumsum(width)])
        first = pre_token_starts(points, bounds)
        start = offset[first]
        stop = np.append(start[1:], len(data)) if len(start) else start
        rank = self.known.look_up(data, start, stop - start)
        missed = np.flatnonzero(rank < 0)
        merged = [self._merge(data[a:b]) for a, b in zip(start[missed].tolist(), stop[missed].tolist())]
        count = np.ones(len(start), np.int64)
        count[missed] = np.array([len(m) // 4 for m in merged], np.int64)
        place = np.concatenate([[0], np.cumsum(count)])
        ids = np.empty(place[-1], "<u4")
        ids[place[:-1][rank >= 0]] = rank[rank >= 0]
        ids[ragged(place[missed], count[missed])] = np.frombuffer(b"".join(merged), "<u4")
        return ids, place[np.searchsorted(first, bounds)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self._bytes[ragged(self._start[ids], self._size[ids])].tobytes()


def encode_documents(docs: DataFrame, ranks_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every whole text: doc_id, the columns in ``keep``, ids (array of long), decoded_sha256.

    ``decoded_sha256`` digests the bytes that the ids decode to. A null text counts as empty and gets no ids. Rows that repeat a doc_id each
    get their own row. Other columns of ``docs`` are left out.
    """
    return _per_text(docs, ranks_path, "ids array<long>, decoded_sha256 string", _ids_columns, keep)


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``ids_sha256`` digests the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the bytes that the ids decode to; equal to the digest of
    the text's UTF-8 when the round trip is exact.
    """
    return _per_text(docs, ranks_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest_columns)


def _ids_columns(coder: ByteBpe, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64))), _decoded_digests(coder, ids, bounds)]


def _decoded_digests(coder: ByteBpe, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([hashlib.sha256(coder.decode(ids[a:b])).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def _digest_columns(coder: ByteBpe, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    texts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return [
        pa.array(np.diff(bounds), pa.int64()),
        pa.array([hashlib.sha256(t.tobytes()).hexdigest() for t in texts], pa.string()),
        _decoded_digests(coder, ids, bounds),
    ]


def _per_text(docs: DataFrame, ranks_path: str, found: str, columns, keep: tuple[str, ...] = ()) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))
    sent = docs.select(F.col("doc_id").cast("long"), *keep, F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType(sent.schema.fields[:-1] + StructType.fromDDL(found).fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for slab in slabs(batches):
            ids, bounds = coder.encode(slab.column(len(keep) + 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*slab.columns[:-1], *columns(coder, ids, bounds)], names=schema.names)

    return sent.mapInArrow(run, schema)


def ranks_path(folder: str | None = None) -> str:
    """The multilingual vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    return encoding_digests(read_table(spark, data_dir, "documents"), ranks_path())
