"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into a ring of segments. If two fingerprints differ in at
most ``max_bits`` bits, then from some segment on, every chain of consecutive
segments differs in no more than its proportional share of those bits. With
2 * max_bits + 1 segments the first two of such a chain are equal, and so is
one of the next two: these three segments are the keys that bring candidates
together. Candidates whose chain exceeds its budget anywhere are dropped before
the full distance is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.texts import id_and_text, read_table, slabs
from voltmart.operators.components import connected_components
from voltmart.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: A key that more fingerprints share is compared in slices of about this many.
SLICE = 50_000
#: Groups up to this size are compared pair by pair, for many groups at once.
SMALL_GROUP = 8

_WORD_BREAKS = re.compile(r"[\x20\x09-\x0D]+")
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    parts = [w for w in _WORD_BREAKS.split(text.translate(_ASCII_LOWER)) if w]
    if not parts:
        return 0
    data = [w.encode() for w in parts]
    ends = np.cumsum([len(w) + 1 for w in data]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, last = b" ".join(data), max(1, len(data) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(words, len(data)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the SimHash of the whole text as a signed 64-bit integer, one row for each row of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            values = [fingerprint(t, words) for t in slab.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([slab.column(0), pa.array(values, pa.int64())], names=["doc_id", "fp"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fp long")


class Ring:
    """Segment masks and chain budgets for one maximum distance."""

    def __init__(self, max_bits: int):
        self.max_bits, self.segments = max_bits, 2 * max_bits + 1
        cuts = [64 * i // self.segments for i in range(self.segments + 1)]
        one = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
        chain = lambda start, n: sum(one[(start + i) % self.segments] for i in range(n))
        #: For each start: the segments that must be equal, for either choice of the third.
        self.keys = [(chain(s, 3), chain(s, 2) | one[(s + 3) % self.segments]) for s in range(self.segments)]
        self.chains = np.array([[chain(s, n) for n in range(3, self.segments + 1)] for s in range(self.segments)], np.uint64)
        self.budgets = [n * max_bits // self.segments for n in range(3, self.segments + 1)]

    def linked(self, differing: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Positions of the differences whose chains from ``start`` all stay within budget; the last is the whole ring."""
        left = np.arange(len(differing))
        for n, budget in enumerate(self.budgets):
            left = left[np.bitwise_count(differing[left] & self.chains[start[left], n]) <= budget]
        return left


def _star(members: np.ndarray, start: int, ring: Ring) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join each connected set of fingerprints to its first member; never more than there are members."""
    ends, roots, rest = [], [], members
    while len(rest) > 1:
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            here, reached = reached[: max(1, (1 << 21) // len(rest))], reached[max(1, (1 << 21) // len(rest)) :]
            differing = (here[:, None] ^ rest[None, :]).ravel()
            hit = np.zeros(len(rest), bool)
            hit[ring.linked(differing, np.full(len(differing), start)) % len(rest)] = True
            ends.append(rest[hit])
            roots.append(np.full(hit.sum(), root))
            reached, rest = np.concatenate([reached, rest[hit]]), rest[~hit]
    return ends, roots


def _links(tag: np.ndarray, group: np.ndarray, fp: np.ndarray, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``group`` numbers."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(np.append(first, len(group)))
    ends, roots = [fp[:0]], [fp[:0]]
    small = np.repeat(size <= SMALL_GROUP, size)
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero(small[step:] & (group[step:] == group[:-step]))
        at = at[ring.linked(fp[at] ^ fp[at + step], tag[at] // 2)]
        ends.append(fp[at + step])
        roots.append(fp[at])
    for a, n in zip(first[size > SMALL_GROUP], size[size > SMALL_GROUP]):
        more = _star(fp[a : a + n], int(tag[a]) // 2, ring)
        ends += more[0]
        roots += more[1]
    return np.concatenate(ends), np.concatenate(roots)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) whose connected sets are those of all pairs of fingerprints within ``max_bits`` bits.

    ``distinct`` holds each fingerprint once, in column fp.
    """
    ring = Ring(max_bits)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.struct(F.lit(2 * s + o).cast("int").alias("tag"), F.col("fp").bitwiseAND(F.lit(signed(mask))).alias("key"))
        for s, both in enumerate(ring.keys)
        for o, mask in enumerate(both)
    ]
    keyed = distinct.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.*", "fp")
    # At most one row for SLICE keyed rows, so this side stays small enough to broadcast.
    crowded = keyed.groupBy("tag", "key").count().where(F.col("count") > SLICE)
    crowded = crowded.select("tag", "key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    sliced = keyed.join(F.broadcast(crowded), ["tag", "key"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    sliced = sliced.withColumn("own", own).withColumn("other", other)
    sliced = sliced.select("tag", "key", F.least("own", "other").alias("s"), F.greatest("own", "other").alias("t"), "fp")
    group = ["tag", "key", "s", "t"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []

        def compared() -> pa.RecordBatch:
            tag, key, s, t, fp = (np.concatenate(c) for c in zip(*waiting))
            new = np.zeros(len(fp), bool)
            for c in (tag, key, s, t):
                new[1:] |= c[1:] != c[:-1]
            ends, roots = _links(tag, np.cumsum(new), fp.view(np.uint64), ring)
            return pa.RecordBatch.from_arrays([pa.array(ends.view(np.int64)), pa.array(roots.view(np.int64))], names=["a", "b"])

        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if not len(columns[0]):
                continue
            # The last group of a batch may go on in the next.
            last = np.ones(len(columns[0]), bool)
            for c in columns[:4]:
                last &= c == c[-1]
            begins = len(last) - int(last.sum())
            if begins or waiting and any(w[-1] != c[0] for w, c in zip(waiting[-1][:4], columns[:4])):
                waiting.append([c[:begins] for c in columns])
                yield compared()
                waiting = []
            waiting.append([c[begins:] for c in columns])
        if waiting:
            yield compared()

    return sliced.repartition(*group).sortWithinPartitions(*group, "fp").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """SimHash groups: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints
    at most ``max_bits`` bits apart; null only where no member has an id. Null
    and empty texts share fingerprint 0, which links like any other. Each row of
    ``docs`` gives one row; other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    sets = connected_components(near_links(distinct.select("fp"), max_bits), "a", "b").withColumnRenamed("node", "fp")
    member = distinct.join(sets, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that stay, all columns: of each group the one with the smallest doc_id.

    Rows without a doc_id cannot be told apart and stay. Rows that share a doc_id
    stay together if any of them is the first of its group, so no text is lost.
    """
    groups = near_duplicates(docs, words, max_bits)
    covered = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("covered"))
    return docs.join(covered.where("covered").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
