"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Every vector is turned by a fixed rotation and kept as one sign bit per
component, with its alignment: how far it reaches along that code vector. The
differing bits of two codes then give an estimate of their inner product, and
by the Cauchy-Schwarz inequality the parts outside the code vectors (residuals)
bound the error. A pair whose interval cannot matter is skipped; all others are
scored exactly in integers.

Anchors are taken in blocks of bounded size that every task gets; each block
reads the table twice, first for the positives, then for the negatives below
their scores. Tasks keep only the best few rows per anchor.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.llm.vectors import scaled, usable
from voltmart.session import shared_root

DIMS = 64
SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many hundredths of its positive.
LEAST_PERCENT = 80
#: Anchors that are held in memory at once; more are taken in turn.
ANCHOR_BLOCK = 20_000
#: Largest integer component for which scores and their order stay exact in 64 bits.
LARGEST = 1 << 20
#: Pairs that one step of a task compares.
STEP_PAIRS = 1 << 21

LOWEST = np.iinfo(np.int64).min


class Codes:
    """Sign codes of rotated vectors, their alignment and what is left outside the code vector."""

    def __init__(self, vectors: np.ndarray):
        dims = vectors.shape[1]
        rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, dims)))
        turned = vectors @ rotation
        bits = np.packbits(turned > 0, axis=1)
        self.words = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)
        self.along = np.abs(turned).sum(axis=1) / np.sqrt(dims)
        self.outside = np.sqrt(np.maximum((vectors**2).sum(axis=1) - self.along**2, 0))
        self.dims = dims


def intervals(anchors: Codes, part: slice, rows: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Bounds on the inner product of each anchor in ``part`` with each row, rounded outwards."""
    differing = sum(np.bitwise_count(a[part, None] ^ r[None, :]).astype(np.intp) for a, r in zip(anchors.words.T, rows.words.T))
    cosine = 1 - 2 * np.arange(anchors.dims + 1) / anchors.dims
    sine = np.sqrt(1 - cosine**2)
    along, outside = anchors.along[part, None], anchors.outside[part, None]
    pick = lambda table: np.take_along_axis(table, differing, axis=1)
    estimate = pick(along * cosine) * rows.along
    error = pick(outside * sine) * rows.along + pick(along * sine + outside) * rows.outside
    error += 1e-9 * (np.abs(estimate) + error) + 1e-6
    return estimate - error, estimate + error


def _scores(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Exact inner products of the wanted pairs; other pairs get the lowest number."""
    out = np.full(wanted.shape, LOWEST)
    if wanted.mean() > 0.05:
        return np.where(wanted, (anchors @ rows.T).astype(np.int64), out)
    a, r = np.nonzero(wanted)
    out[a, r] = np.einsum("ij,ij->i", anchors[a], rows[r]).astype(np.int64)
    return out


class Best:
    """The rows with the highest scores so far for each of many lists; ties go to the smaller id."""

    def __init__(self, lists: int, size: int):
        self.score, self.id = np.full((lists, size), LOWEST), np.full((lists, size), np.iinfo(np.int64).max)

    def add(self, part: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows, in rising order of ``ids``, to the lists in ``part``."""
        size, last = self.score.shape[1], self.score[part, -1, None]
        better = (scores > last) | ((scores == last) & (scores != LOWEST) & (ids < self.id[part, -1, None]))
        hit = np.flatnonzero(better.any(axis=1))
        if not len(hit):
            return
        # Score and place in one number, so that equal scores keep the order of ids.
        span = 1 << int(len(ids)).bit_length()
        ranked = np.where(better[hit], scores[hit] * span + (span - 1 - np.arange(len(ids))), LOWEST)
        if ranked.shape[1] > size:
            ranked = np.partition(ranked, -size, axis=1)[:, -size:]
        found = ranked != LOWEST
        lists = hit + part.start
        score = np.concatenate([self.score[lists], np.where(found, ranked // span, LOWEST)], axis=1)
        new_ids = np.where(found, ids[np.where(found, span - 1 - ranked % span, 0)], np.iinfo(np.int64).max)
        both = np.concatenate([self.id[lists], new_ids], axis=1)
        order = np.lexsort((both, ~score), axis=1)[:, :size]
        self.score[lists], self.id[lists] = np.take_along_axis(score, order, 1), np.take_along_axis(both, order, 1)


def _batches(batches: Iterable[pa.RecordBatch], scale: int, dims: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and integer vectors of usable rows, by rising id."""
    for batch in batches:
        at, values = usable(batch.column("embedding"), dims)
        if len(at):
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[at] for c in ("vec_id", "label"))
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels[order], scaled(values[order], scale, LARGEST)


def hard_negatives(
    rows: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, scale: int = SCALE, dims: int = DIMS, anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """Hard negatives over the columns ``vec_id``, ``label`` and ``embedding``.

    A score is the inner product of two vectors with components floor(``scale`` * x).
    Anchors are the rows whose id ``anchor_every`` divides; their positives are the
    highest-scoring other rows of the same label. For each positive the result has
    the highest-scoring rows of other labels that score no more than the positive
    and at least ``least_percent`` hundredths of it: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score. Ties go to the smaller vec_id.

    Rows without id or label, and vectors that are null, of another length than
    ``dims``, or with a null or non-finite component take no part. Repeated rows
    count one by one, except that an anchor is taken once and no row with its id
    is its partner. An empty table gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    folder = posixpath.join(shared_root(spark), "hard_negatives", uuid.uuid4().hex)
    given = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL")
    anchors = given.where(F.col("vec_id") % anchor_every == 0)
    blocks = -(-anchors.count() // anchor_block)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], schema)

    def mined(block: int) -> DataFrame:
        mine = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        held = list(_batches(mine.toArrow().combine_chunks().to_batches(), scale, dims))
        ids, labels, vectors = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.int64),) * 2 + (np.zeros((0, dims)),)
        ids, first = np.unique(ids, return_index=True)
        labels, vectors = labels[first], vectors[first]
        codes = Codes(vectors)

        def steps(batches: Iterable[pa.RecordBatch]):
            """Parts of the anchors with each batch of rows and its codes."""
            for row_ids, row_labels, row_vectors in _batches(batches, scale, dims):
                row_codes, step = Codes(row_vectors), max(1, STEP_PAIRS // len(row_ids))
                for a in range(0, len(ids), step):
                    yield slice(a, a + step), row_ids, row_labels, row_vectors, intervals(codes, slice(a, a + step), row_codes)

        def find_positives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(ids), positives)
            for part, row_ids, row_labels, row_vectors, (_, high) in steps(batches):
                wanted = (labels[part, None] == row_labels) & (ids[part, None] != row_ids) & (high >= best.score[part, -1, None])
                if wanted.any():
                    best.add(part, _scores(vectors[part], row_vectors, wanted), row_ids)
            at, place = np.nonzero(best.score != LOWEST)
            columns = [pa.array(at), pa.array(best.score[at, place]), pa.array(best.id[at, place])]
            yield pa.RecordBatch.from_arrays(columns, names=["list", "score", "id"])

        def top(found: DataFrame, size: int) -> DataFrame:
            order = Window.partitionBy("list").orderBy(F.desc("score"), "id")
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

        # One list per anchor and positive: its score is the ceiling for the negatives.
        chosen = top(given.mapInArrow(find_positives, "list long, score long, id long"), positives).toArrow()
        anchor, ceiling, positive = (chosen.column(c).to_numpy() for c in ("list", "score", "id"))
        place = chosen.column("rank").to_numpy() - 1
        limit = np.full((len(ids), positives), LOWEST)
        limit[anchor, place] = ceiling

        def find_negatives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(len(ids), negatives) for _ in range(positives)]
            least = np.where(limit >= 0, -(-limit * least_percent // 100), np.iinfo(np.int64).max)
            for part, row_ids, row_labels, row_vectors, (low, high) in steps(batches):
                wanted = (labels[part, None] != row_labels) & (low <= limit[part].max(axis=1, keepdims=True))
                wanted &= high >= least[part].min(axis=1, keepdims=True)
                if not wanted.any():
                    continue
                scores = _scores(vectors[part], row_vectors, wanted)
                for p in range(positives):
                    fits = (scores <= limit[part, p, None]) & (scores >= least[part, p, None])
                    best[p].add(part, np.where(fits, scores, LOWEST), row_ids)
            for p in range(positives):
                at, place = np.nonzero(best[p].score != LOWEST)
                columns = [pa.array(at * positives + p), pa.array(best[p].score[at, place]), pa.array(best[p].id[at, place])]
                yield pa.RecordBatch.from_arrays(columns, names=["list", "score", "id"])

        found = top(given.mapInArrow(find_negatives, "list long, score long, id long"), negatives)
        lists = pa.table({"list": anchor * positives + place, "anchor_id": ids[anchor], "positive_id": positive, "positive_score": ceiling})
        # At most ``positives`` rows for each anchor of the block.
        named = F.broadcast(spark.createDataFrame(lists))
        return found.join(named, "list").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )

    for block in range(blocks):
        mined(block).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
