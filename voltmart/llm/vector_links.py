"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of code words is a cell
of the product grid. A vector visits the cells nearest to it, in rising order of
how far it lies from them, up to a reach that is set so that two vectors exactly
at the threshold meet in some cell with the target recall. Vectors that meet are
compared exactly, and a pair counts in the first cell that both visit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.texts import read_table
from voltmart.llm.vectors import usable
from voltmart.operators.components import connected_components
from voltmart.session import ensure_checkpoint_dir

DIMS = 64
MIN_COSINE = 0.95
#: Share of pairs exactly at the threshold that must meet; closer pairs meet more often.
TARGET_RECALL = 0.99
#: The codebooks are fitted on at most about this many vectors.
SAMPLE_VECTORS = 20_000
#: The grid has about one cell for this many vectors.
CELL_VECTORS = 1_000
#: A cell that more vectors visit is compared in slices of about this many.
SLICE = 20_000

Codebooks = tuple[np.ndarray, np.ndarray]


def unit(values: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision; none may be zero."""
    wide = values.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def _code_words(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """A k-means codebook of at most ``size`` different code words."""
    words = np.unique(points[rng.permutation(len(points))[:size]], axis=0)
    for _ in range(rounds):
        nearest = (-2 * points @ words.T + (words**2).sum(axis=1)).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(words))
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(count)
        words[used] = np.add.reduceat(points[order], (np.cumsum(count) - count)[used], axis=0) / count[used, None]
    return words


def _beyond(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance from each point to the border of each code word's region, seen from its own region."""
    score = -2 * points @ words.T + (words**2).sum(axis=1)
    own = score.argmin(axis=1)
    apart = np.sqrt(np.maximum(((words[:, None] - words[None]) ** 2).sum(axis=2), 1e-30))
    return ((score - score[np.arange(len(points)), own, None]) / (2 * apart[own])) ** 2


def visits(vectors: np.ndarray, books: Codebooks, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cells of every visit within ``reach``, by row and rising distance.

    A cell's distance adds up over both halves, so for each row only code words
    within reach in their own half are paired.
    """
    half = vectors.shape[1] // 2
    one, two = _beyond(vectors[:, :half], books[0]), _beyond(vectors[:, half:], books[1])
    row1, word1 = np.nonzero(one <= reach)
    row2, word2 = np.nonzero(two <= reach)
    per_row = np.bincount(row2, minlength=len(vectors))
    start = np.cumsum(per_row) - per_row
    each = per_row[row1]
    left = np.repeat(np.arange(len(row1)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + start[row1[left]]
    row, distance = row1[left], one[row1, word1][left] + two[row2, word2][right]
    cell = word1[left] * len(books[1]) + word2[right]
    near = np.flatnonzero(distance <= reach)
    order = near[np.lexsort((cell[near], distance[near], row[near]))]
    return row[order], cell[order]


def fit(sample: np.ndarray, total: int, min_cosine: float = MIN_COSINE, target: float = TARGET_RECALL) -> tuple[Codebooks, float]:
    """Codebooks for ``total`` vectors, and the reach at which the target recall is met.

    Two sets of up to 2,000 pairs decide. In one, sampled vectors get a made
    partner in a random direction whose cosine with them is the threshold; the
    other has linked pairs of the sample itself. The reach is the smallest tried
    at which enough pairs of either set share a cell.
    """
    rng = np.random.default_rng(0)
    half = sample.shape[1] // 2
    size = max(4, int(np.ceil(np.sqrt(total / CELL_VECTORS))))
    books = (_code_words(sample[:, :half], size, rng), _code_words(sample[:, half:], size, rng))
    tested = sample[rng.permutation(len(sample))[:2_000]]
    side = rng.normal(size=tested.shape)
    side = unit(side - (side * tested).sum(axis=1, keepdims=True) * tested)
    cosine = tested @ sample.T
    one, other = np.nonzero((cosine >= min_cosine) & (cosine < 1 - 1e-9))
    some = rng.permutation(len(one))[:2_000]
    pairs = [(tested, min_cosine * tested + np.sqrt(1 - min_cosine**2) * side), (tested[one[some]], sample[other[some]])]
    cells = len(books[0]) * len(books[1])

    def recall(mine: np.ndarray, theirs: np.ndarray, reach: float) -> float:
        both = [np.unique(r * cells + c) for r, c in (visits(mine, books, reach), visits(theirs, books, reach))]
        return len(np.unique(np.intersect1d(*both, assume_unique=True) // cells)) / max(1, len(mine))

    for reach in (2 - 2 * min_cosine) * np.linspace(0, 1, 65)[1:] ** 2:
        if all(recall(*p, reach) >= target for p in pairs if len(p[0])):
            break
    return books, float(reach)


def _compared(vectors: np.ndarray, cells: list[np.ndarray], here: int, weight: np.ndarray, side: np.ndarray, min_cosine: float):
    """Weighted links of each vector within one cell, and links that join each connected set to its first member.

    ``side`` is 0 or 1 where two slices of a cell are compared with each other
    only, and -1 where all pairs count.
    """
    n = len(vectors)
    earlier = [c[c < here] for c in cells]
    known, at = np.unique(np.concatenate(earlier), return_inverse=True)
    shared = np.zeros((n, len(known)), np.float32)
    shared[np.repeat(np.arange(n), [len(c) for c in earlier]), at] = 1

    def linked(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        hit = vectors[rows] @ vectors[others].T >= min_cosine
        hit &= rows[:, None] != others[None, :]
        if side[0] != -1 or side[-1] != -1:
            hit &= side[rows][:, None] != side[others][None, :]
        if len(known) and hit.any():
            hit &= shared[rows] @ shared[others].T == 0
        return hit

    step = max(1, (1 << 22) // n)
    everyone = np.arange(n)
    links = np.concatenate([linked(everyone[i : i + step], everyone) @ weight for i in range(0, n, step)])
    rest, ends, roots = np.flatnonzero(links), [], []
    while len(rest) > 1:
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            now, reached = reached[:step], reached[step:]
            hit = linked(now, rest).any(axis=0)
            ends.append(rest[hit])
            roots.append(np.full(hit.sum(), root))
            reached, rest = np.concatenate([reached, rest[hit]]), rest[~hit]
    none = np.zeros(0, np.int64)
    return links, np.concatenate([none, *ends]), np.concatenate([none, *roots])


def _digests(values: np.ndarray) -> list[bytes]:
    return [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values + 0.0]


def linked_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, dims: int = DIMS, target: float = TARGET_RECALL) -> DataFrame:
    """Near-duplicate links of the columns ``vec_id`` and ``embedding``: one row for each given row.

    Returns vec_id, n_links (other rows found with a cosine of ``min_cosine`` or
    more), component_id (smallest vec_id that links lead to) and kept (whether
    that is its own). Equal vectors count as one with a weight until the end.

    Vectors that are null, zero, of another length than ``dims``, or with a null
    or non-finite component link with nothing. Repeated rows link with each
    other. A row without vec_id counts as a link of others; on its own it has no
    component_id and is kept. Other columns are ignored.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    given = rows.select(F.col("vec_id").cast("long"), "embedding")

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = usable(batch.column("embedding"), dims)
            keys = np.full(batch.num_rows, None, object)
            there = values.any(axis=1)
            keys[at[there]] = _digests(values[there])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(keys, pa.binary())], names=["vec_id", "key"])

    total = given.count()
    share = min(1.0, SAMPLE_VECTORS / max(1, total))
    picked = given.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) <= int(share * (1 << 40))).select("embedding").toArrow()
    _, sample = usable(picked.column(0).combine_chunks(), dims) if picked.num_rows else (None, np.zeros((0, dims)))
    sample = sample[sample.any(axis=1)]
    books, reach = fit(unit(sample), total, min_cosine, target) if len(sample) else ((np.zeros((1, dims // 2)),) * 2, 0.0)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = usable(batch.column("embedding"), dims)
            values = values[values.any(axis=1)]
            if not len(values):
                continue
            keys, first, weight = np.unique(np.array(_digests(values), "V16"), return_index=True, return_counts=True)
            values = values[first]
            row, cell = visits(unit(values), books, reach)
            per_row = np.split(cell.astype(np.int32), np.flatnonzero(np.diff(row)) + 1)
            cells, packed = [c.tobytes() for c in per_row], [v.tobytes() for v in values]
            columns = [
                pa.array(cell.astype(np.int32)), pa.array([keys[r].tobytes() for r in row], pa.binary()), pa.array(weight[row]),
                pa.array([cells[r] for r in row], pa.binary()), pa.array([packed[r] for r in row], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "key", "weight", "cells", "vector"])

    kind = np.float32 if dict(given.dtypes)["embedding"] == "array<float>" else np.float64
    visited = given.select("embedding").mapInArrow(placed, "cell int, key binary, weight long, cells binary, vector binary")
    # A cell takes one row for every SLICE visits, so this side stays small enough to broadcast.
    crowded = visited.groupBy("cell").count().where(F.col("count") > SLICE)
    crowded = crowded.select("cell", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("key"), F.coalesce("slices", F.lit(1))).cast("int")
    sliced = visited.join(F.broadcast(crowded), "cell", "left").withColumn("own", own)
    sliced = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).select(
        "cell", F.least("own", "other").alias("s"), F.greatest("own", "other").alias("t"), "own", "key", "weight", "cells", "vector"
    )
    block = ["cell", "s", "t"]

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches, block):
            keys, first, at = np.unique(np.array(table.column("key").to_pylist(), "V16"), return_index=True, return_inverse=True)
            weight = np.bincount(at, table.column("weight").to_numpy(), len(keys)).astype(np.int64)
            here, s, t = (table.column(c)[0].as_py() for c in block)
            one = table.take(pa.array(first))
            vectors = unit(np.frombuffer(b"".join(one.column("vector").to_pylist()), kind).reshape(-1, dims))
            cells = [np.frombuffer(c, np.int32) for c in one.column("cells").to_pylist()]
            side = one.column("own").to_numpy() if s != t else np.full(len(keys), -1)
            links, ends, roots = _compared(vectors, cells, here, weight, side, min_cosine)
            if s == t:
                # Copies of one vector link with each other; they count in its first cell.
                links = links + (weight - 1) * np.array([c.min() == here for c in cells])
            found = np.flatnonzero(links)
            name = lambda i: pa.array([k.tobytes() for k in keys[i]], pa.binary())
            empty = lambda n, as_type: pa.nulls(n, as_type)
            yield pa.RecordBatch.from_arrays([name(found), pa.array(links[found]), empty(len(found), pa.binary())], names=["key", "n", "root"])
            yield pa.RecordBatch.from_arrays([name(ends), empty(len(ends), pa.int64()), name(roots)], names=["key", "n", "root"])

    found = sliced.repartition(*block).sortWithinPartitions(*block).mapInArrow(compared, "key binary, n long, root binary").checkpoint()
    counts = found.where("n IS NOT NULL").groupBy("key").agg(F.sum("n").alias("n"))
    sets = connected_components(found.where("root IS NOT NULL"), "key", "root").toDF("key", "component")
    linked = counts.join(sets, "key", "left").select("key", "n", F.coalesce("component", "key").alias("component"))
    ids = given.mapInArrow(named, "vec_id long, key binary")
    members = ids.join(linked, "key")
    lowest = members.groupBy("component").agg(F.min("vec_id").alias("lowest"))
    linked = linked.join(lowest, "component").select("key", "n", "lowest")
    return ids.join(linked, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("lowest", "vec_id")).alias("kept"),
    )


def _whole_blocks(batches: Iterable[pa.RecordBatch], block: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``block`` columns, each as one table, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in block], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if waiting and tuple(keys[a]) != last:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
            last = tuple(keys[a])
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def document_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every vector of ``embeddings``."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
