"""Mixing sources to target weights by fair scheduling of blocks.

Documents of a source are dealt into units, four to a block. Time runs in slots,
one unit each, and slots in frames of fixed length. How many units a source has
had by the end of a frame follows from its weight alone: the slots are split
between two halves of the sources, then within each half, and so on, always to
the nearest whole number. So every frame can be scheduled in a task of its own.
Inside a frame, unit i of a source with q units may run from slot i / q of the
frame on and is due before (i + 1) / q; the released unit with the earliest
deadline runs next. Splits add less than two units of deviation from the target
and the frame less than one, so every source stays within one block of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.llm.texts import read_table

BLOCK_DOCS = 16
#: Slots that one step of a task schedules.
FRAME_SLOTS = 1 << 16
#: Units of a source whose slots are joined in one row.
CHUNK_UNITS = 1_024
#: Slots are sent to every task up to this many units; beyond, they are joined by a shuffle.
SENT_UNITS = 4_000_000
#: Exponent that turns a source's document count into its target weight; below 1, small sources gain.
TEMPERATURE = 0.5
#: Documents of a source are numbered in hash buckets of about this many.
BUCKET_DOCS = 10_000


class Shares:
    """How many of the first n slots belong to each source: whole numbers that add up to n and never fall as n grows."""

    def __init__(self, parts: dict[str, int]):
        # The two lightest groups are joined again and again, so a source has few groups above it that weigh little more.
        groups = [(part, n, s) for n, (s, part) in enumerate(sorted(parts.items()))]
        heapify(groups)
        while len(groups) > 1:
            one, two = heappop(groups), heappop(groups)
            heappush(groups, (one[0] + two[0], len(parts) + one[1] + two[1], (one, two)))
        self.root = groups[0]

    def of(self, slots: int) -> dict[str, int]:
        found, open_groups = {}, [(self.root, slots)]
        while open_groups:
            (total, _, inside), slots = open_groups.pop()
            if isinstance(inside, str):
                found[inside] = slots
            else:
                one = (2 * slots * inside[0][0] + total) // (2 * total)
                open_groups += [(inside[0], one), (inside[1], slots - one)]
        return found


def frame_order(before: dict[str, int], after: dict[str, int], length: int, units: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """Source, unit and slot for one frame by ascending slot: earliest deadline first among released units.

    Each source has its units from ``before`` up to ``after`` here, as far as ``units`` has them.
    """
    quota = {s: after[s] - before[s] for s in after if after[s] > before[s] and before[s] < units[s]}
    # Units to come by release, released units by deadline; each source has one unit in either.
    coming, released, slot = [(0, s, 0) for s in sorted(quota)], [], 0
    while coming or released:
        if not released:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            _, s, i = heappop(coming)
            heappush(released, (-(-(i + 1) * length // quota[s]), s, i))
        _, s, i = heappop(released)
        yield s, before[s] + i, slot
        if i + 1 < quota[s] and before[s] + i + 1 < units[s]:
            heappush(coming, ((i + 1) * length // quota[s], s, i + 1))
        slot += 1


class Timetable:
    """The slots of all units, frame by frame. Sources without a weight follow after all others, in equal parts."""

    def __init__(self, weights: dict[str, float], docs: dict[str, int], unit_docs: int, length: int = FRAME_SLOTS):
        self.units = {s: -(-n // unit_docs) for s, n in docs.items()}
        self.length = length
        exact = {s: Fraction(weights.get(s, 0)) for s in docs}
        scale = lcm(*(w.denominator for w in exact.values()))
        weighted = {s: int(w * scale) for s, w in exact.items() if w > 0}
        self.parts, self.frames = [], 0
        for parts in (weighted, {s: 1 for s in docs if s not in weighted}):
            if parts:
                shares, total = Shares(parts), sum(parts.values())
                # No source is more than two units late.
                slots = max((self.units[s] + 2) * total // part + 1 for s, part in parts.items())
                self.parts.append((self.frames, shares))
                self.frames += -(-slots // length)
        self.target_slots = self._target_slots({s: docs[s] // unit_docs for s in weighted}) if weighted else 0

    def _frame(self, frame: int) -> tuple[dict[str, int], dict[str, int]]:
        """Units that each source has had before and after a frame."""
        first, shares = next(p for p in reversed(self.parts) if p[0] <= frame)
        return shares.of((frame - first) * self.length), shares.of((frame - first + 1) * self.length)

    def _target_slots(self, full: dict[str, int]) -> int:
        """The first slot that finds its source without a full unit."""
        low, high = 0, self.frames
        while low < high:
            middle = (low + high) // 2
            after = self.parts[0][1].of((middle + 1) * self.length)
            low, high = (low, middle) if any(after[s] > full[s] for s in full) else (middle + 1, high)
        before, after = self._frame(low)
        return low * self.length + next(slot for s, unit, slot in frame_order(before, after, self.length, after) if unit >= full[s])

    def order(self, frame: int) -> Iterator[tuple[str, int, int]]:
        """Source, unit and slot of every unit in a frame, by ascending slot."""
        for s, unit, slot in frame_order(*self._frame(frame), self.length, self.units):
            yield s, unit, frame * self.length + slot


def scheduled(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Give every document its place in the mixture: columns slot, place and on_target are added.

    Reading by (slot, place) follows the target weights for as long as every
    source has documents left, which ``on_target`` marks; the rest follows in the
    same rhythm, so that no document is lost or repeated. Without ``weights``,
    counts are tempered. A source without a weight follows after all others, a null
    source counts as one named by the empty string. Within a source, order is by
    a hash of doc_id. Existing columns of the three names are replaced.
    """
    return _placed(docs.drop("slot", "place", "on_target"), weights, block_docs).select("row.*", "slot", "place", "on_target")


def _placed(docs: DataFrame, weights: dict[str, float] | None, block_docs: int) -> DataFrame:
    """Each row of ``docs`` as a struct, row, with slot, place and on_target."""
    spark, source = docs.sparkSession, F.coalesce("source", F.lit(""))
    counts = {r[0]: r[1] for r in docs.groupBy(source).count().collect()}  # one row for each source
    wanted = {s: (weights.get(s, 0.0) if weights else n**TEMPERATURE) for s, n in counts.items()}
    unit_docs = max(1, block_docs // 4)
    timetable = Timetable(wanted, counts, unit_docs)

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots of consecutive units, cut where a chunk ends."""
        for frame in (f for batch in batches for f in batch.column(0).to_pylist()):
            found: dict[tuple[str, int], tuple[int, list[int]]] = {}
            for s, unit, slot in timetable.order(frame):
                found.setdefault((s, unit // CHUNK_UNITS), (unit, []))[1].append(slot)
            columns = [[s for s, _ in found], [c for _, c in found], [u for u, _ in found.values()], [r for _, r in found.values()]]
            types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["source", "chunk", "unit", "slots"])

    buckets = max(1, sum(counts.values()) // BUCKET_DOCS)
    keys = {"source": source, "hash": F.xxhash64("doc_id"), "bucket": F.pmod(F.xxhash64("doc_id"), F.lit(buckets)), "text_hash": F.xxhash64("text")}
    keyed = docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("source", "bucket").count()
    sizes = sizes.select("source", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("hash", "row.doc_id", "text_hash")
    numbered = keyed.withColumn("inside", F.row_number().over(inside) - 1).join(sizes, ["source", "bucket"])
    numbered = numbered.withColumn("n", F.col("before") + F.col("inside"))
    unit = F.floor(F.col("n") / unit_docs)
    slots = spark.range(0, timetable.frames, 1, max(1, min(timetable.frames, 10_000))).mapInArrow(runs, "source string, chunk long, unit long, slots array<long>")
    slots = slots.groupBy("source", "chunk").agg(F.flatten(F.array_sort(F.collect_list(F.struct("unit", "slots")))["slots"]).alias("slots"))
    slots = slots.hint("broadcast" if sum(timetable.units.values()) <= SENT_UNITS else "merge")
    placed = numbered.withColumn("chunk", F.floor(unit / CHUNK_UNITS)).join(slots, ["source", "chunk"])
    placed = placed.withColumn("slot", F.get("slots", (unit % CHUNK_UNITS).cast("int")))
    return placed.select("row", "slot", (F.col("n") % unit_docs).cast("int").alias("place"), (F.col("slot") < timetable.target_slots).alias("on_target"))


def with_places(docs: DataFrame) -> DataFrame:
    """All documents in the order of the mixture, with the columns slot and place that restore it from any layout."""
    return _laid_out(scheduled(docs).drop("on_target"))


def _laid_out(placed: DataFrame) -> DataFrame:
    return placed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All documents with their columns, laid out over files and rows in the order of the mixture."""
    return _laid_out(_placed(docs, weights, BLOCK_DOCS)).select("row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture with tempered source weights."""
    docs = read_table(spark, data_dir, "documents")
    return scheduled(docs.select("doc_id", "source", F.lit(None).cast("string").alias("text"))).drop("text")
