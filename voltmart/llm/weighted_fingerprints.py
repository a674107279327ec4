"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, each weighted by how often it occurs. For each
of SAMPLES draws, every shingle gets random variates that depend on its hash and
the draw alone, and the shingle with the least resulting value is the sample.
Two texts draw the same sample with a probability equal to their generalised
Jaccard similarity: shared weight over combined weight.

The method asks for r and c from gamma(2, 1) and a uniform beta. Three
exponential variates e1, e2, e3 give all of them: c = e1 + e2,
r = log(c / e1) + e3 and beta = e3 / r. The value of a shingle that occurs once
is then e1 itself, which grows with the hash, so such shingles are compared by
their hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.llm.texts import code_points, slabs

SHINGLE_WORDS = 5
SAMPLES = 64
#: Shingles that are sampled at once.
BLOCK = 1 << 13

_random = np.random.default_rng(20_240_229)
_DRAWS = (_random.integers(0, 1 << 63, (SAMPLES, 1), np.uint64) << np.uint64(1)) | np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15


#: The part of a hash that names the sample; the part above it is compared first.
_NAME = np.uint64((1 << 24) - 1)


def _exponential(x: np.ndarray) -> np.ndarray:
    """An exponential variate that grows with the hash."""
    return -np.log1p(-((x >> np.uint64(12)) + 0.5) / 2.0**52)


def _repeated(x: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What shingles with the hashes ``x`` are compared by when they occur ``times`` times."""
    y = (x ^ (x >> np.uint64(32))) * _MIX
    z = (y ^ (y >> np.uint64(29))) * np.uint64(_BASE)
    e1, e2, e3 = _exponential(x), _exponential(y ^ (y >> np.uint64(32))), _exponential(z ^ (z >> np.uint64(32)))
    r = np.log1p(e2 / e1) + e3
    level = np.floor((np.log(times) + e3) / r)
    value = (-np.expm1(-e1 * np.exp(-r * level)) * 2.0**40).astype(np.uint64) << np.uint64(24)
    # A sample is a shingle together with the level of its weight.
    return np.where(level > 0, value | (x + level.astype(np.uint64) * _MIX) & _NAME, x)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles and how often each occurs; fewer words make one shingle."""
    points, _ = code_points([f" {text} "])
    space = (points == 32) | (points >= 9) & (points <= 13)
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, stop = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers = np.full(len(points), _BASE, np.uint64)
    powers[0] = 1
    sums = np.append(np.uint64(0), np.cumsum((points + np.uint64(1)) * np.multiply.accumulate(powers)))
    powers[1:] = pow(_BASE, -1, 1 << 64)
    word = (sums[stop] - sums[start]) * np.multiply.accumulate(powers)[start]
    word = (word ^ (word >> np.uint64(32))) * _MIX
    size = min(SHINGLE_WORDS, len(word))
    packed = np.zeros(len(word) - size + 1, np.uint64)
    for k in range(size):
        packed = (packed ^ (packed >> np.uint64(29))) * _MIX + word[k : k + len(packed)]
    return np.unique((packed ^ (packed >> np.uint64(32))) * _MIX, return_counts=True)


def signature(text: str) -> np.ndarray:
    """The samples of a text, 16 bits each; all zero for a text without words."""
    term, times = shingles(text)
    if not len(term):
        return np.zeros(SAMPLES, np.uint16)
    least = np.full(SAMPLES, ~np.uint64(0))
    once, more, often = term[times == 1], term[times > 1], times[times > 1]
    for a in range(0, len(once), BLOCK):
        np.minimum(least, (once[None, a : a + BLOCK] * _DRAWS).min(axis=1), out=least)
    for a in range(0, len(more), BLOCK):
        found = _repeated(more[None, a : a + BLOCK] * _DRAWS, often[a : a + BLOCK])
        np.minimum(least, found.min(axis=1), out=least)
    return (((least & _NAME) * _MIX) >> np.uint64(48)).astype(np.uint16)


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add fingerprints of whole texts: ``columns`` maps each text column to the new column's name.

    A fingerprint is a string of four hex digits for each sample. A null text
    counts as empty. The text columns are left out of the result; all other
    columns stay. An existing column with a new column's name is replaced.
    """
    rest = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = docs.select(*rest, *[F.lit("").alias(name) for name in columns.values()]).schema
    # Columns go by number on the way, so that no name can clash.
    sent = docs.select(*rest, *[F.coalesce(c, F.lit("")) for c in columns]).toDF(*map(str, range(len(schema))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, str(len(rest))):
            texts = [c.to_pylist() for c in slab.columns[len(rest) :]]
            prints = {t: signature(t).astype(">u2").tobytes().hex() for t in set().union(*texts)}
            found = [pa.array([prints[t] for t in column], pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays([*slab.columns[: len(rest)], *found], names=schema.names)

    return sent.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Estimated similarity (0 to 1) of the texts behind two fingerprint columns: the part of samples they share."""
    samples = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    same = F.filter(samples, lambda k: F.substring(F.col(a), k * 4 + 1, F.lit(4)) == F.substring(F.col(b), k * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(SAMPLES))
