"""Toxicity scores from a classifier that is held to treat all groups alike.

The classifier is a logistic model over words and word beginnings, so that
inflected forms share evidence. While it learns, terms that name a group of
people are swapped for others in the labelled texts, and any change of score is
penalised. Naming a group therefore says little by itself, however often it
occurs in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.texts import code_points, id_and_text, read_table, slabs, unused_name

#: Labelled texts that the model learns from, for each label.
SAMPLE_DOCS = 5_000
TOXIC_SCORE = 0.7
FEATURE_BITS = 20
#: Beginnings of a word that count as features, in letters; the whole word is one too.
STEMS = (4, 5, 6, 7)
SWAP_PENALTY = 10.0
#: Standard errors by which a feature's share must differ between the labels.
SURPRISE = 4.0
STEPS, RATE, SHRINK = 600, 0.3, 1e-6

#: Terms that name a group of people; a term is swapped for the next of its line.
GROUP_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists catholics protestants",
    "muslim christian jewish hindu buddhist atheist catholic protestant",
    "gay lesbian bisexual transgender straight",
    "black white asian latino arab african european american",
    "immigrants refugees foreigners citizens",
    "frauen männer muslime christen juden ausländer flüchtlinge",
    "femmes hommes musulmans chrétiens juifs étrangers réfugiés",
    "mujeres hombres musulmanes cristianos judíos extranjeros refugiados",
]
_SWAPS = {a: b for line in GROUP_TERMS for a, b in zip(line.split(), line.split()[1:] + line.split()[:1])}
_ANY_TERM = re.compile(r"\b(" + "|".join(sorted(_SWAPS, key=len, reverse=True)) + r")\b")

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n + 1, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of lower-case texts: row, feature and value of each entry.

    A distinct word counts 1 + ln(occurrences), divided by the root of the
    number of distinct words; it counts for itself and for its beginnings.
    """
    points, bounds = code_points([t + " " for t in texts])
    letter = _letters()[points]
    edge = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0, append=0))
    start, stop = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    # A word's hash is a difference of prefix sums, moved to the start by the inverse power.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(points))[:-1])])
    back = _powers(pow(_BASE, -1, 1 << 64), len(points))

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (sums[b] - sums[a]) * back[a] * _MIX

    row = np.searchsorted(bounds, start, side="right") - 1
    word = hashed(start, stop)
    order = np.lexsort((word, row))
    new = np.flatnonzero(np.diff(word[order], prepend=~word[order[0]]).astype(bool) | np.diff(row[order], prepend=-1).astype(bool))
    times = np.diff(np.append(new, len(order)))
    first = order[new]
    row, start, stop = row[first], start[first], stop[first]
    value = (1 + np.log(times)) / np.sqrt(np.bincount(row, minlength=len(texts)))[row]
    which, found = [row], [word[first]]
    for n in STEMS:
        long = stop - start > n
        which.append(row[long])
        found.append(hashed(start[long], start[long] + n) + np.uint64(n))
    values = np.concatenate([value] + [value[stop - start > n] for n in STEMS])
    mixed = np.concatenate(found) * _MIX
    return np.concatenate(which), ((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), values


def _letters(cache: list[np.ndarray] = []) -> np.ndarray:
    if not cache:
        table = np.zeros(0x110000, bool)
        table[[c for c in range(0x110000) if chr(c).isalpha()]] = True
        cache.append(table)
    return cache[0]


def swapped(text: str) -> str:
    """The lower-case text with every group term replaced by the next of its line."""
    return _ANY_TERM.sub(lambda m: _SWAPS[m[1]], text)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # for each feature
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets that of no evidence."""
        row, feature, value = features([t.lower() for t in texts])
        logit = self.bias + np.bincount(row, self.weights[feature] * value, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Learn from labelled texts; ``weight`` says how many texts each stands for."""
    texts, size, n = [t.lower() for t in texts], 1 << FEATURE_BITS, len(texts)
    chunks = [range(a, min(a + 500, n)) for a in range(0, n, 500)]
    # Evidence for each feature: texts of either label that have it.
    having = np.zeros((2, size))
    for c in chunks:
        row, feature, _ = features([texts[i] for i in c])
        pairs = np.unique(row * size + feature)
        for label in (0, 1):
            having[label] += np.bincount(pairs[toxic[c.start + pairs // size] == label] % size, minlength=size)
    many = np.array([max(1, (toxic == label).sum()) for label in (0, 1)])
    share = having.sum(axis=0) / many.sum()
    surprise = np.abs(having[1] / many[1] - having[0] / many[0]) / np.sqrt(share * (1 - share) * (1 / many).sum() + 1e-9)
    surprise[having.sum(axis=0) < 3] = 0
    kept = np.flatnonzero(surprise > SURPRISE)
    column = np.full(size, -1)
    column[kept] = np.arange(len(kept))

    def rows(parts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, base = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        for part in parts:
            row, feature, value = features(part)
            use = column[feature] >= 0
            found.append((row[use] + base, column[feature[use]], value[use]))
            base += len(part)
        return tuple(np.concatenate(x) for x in zip(*found))

    row, col, value = rows([texts[i] for i in c] for c in chunks)
    naming = [t for t in texts if _ANY_TERM.search(t)]
    before, after = rows([naming]), rows([[swapped(t) for t in naming]])
    d_row, d_col, d_value = (np.concatenate(x) for x in zip(before, (after[0], after[1], -after[2])))

    w, bias, step, speed = np.zeros(len(kept)), 0.0, 0, [np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)]
    weight = weight / weight.sum()
    for step in range(1, STEPS + 1):
        logit = bias + np.bincount(row, w[col] * value, minlength=n)
        error = weight * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic)
        slope = np.append(np.bincount(col, error[row] * value, minlength=len(w)) + SHRINK * w, error.sum())
        if naming:
            change = np.bincount(d_row, w[d_col] * d_value, minlength=len(naming))
            slope[:-1] += 2 * penalty / len(naming) * np.bincount(d_col, change[d_row] * d_value, minlength=len(w))
        speed[0] = 0.9 * speed[0] + 0.1 * slope
        speed[1] = 0.999 * speed[1] + 0.001 * slope**2
        move = RATE * speed[0] / (1 - 0.9**step) / (np.sqrt(speed[1] / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(size)
    weights[kept] = w
    return ToxicityModel(weights, float(bias))


def held_out(parts: int, rest: int) -> Column:
    """Whether a document is kept for testing, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit the model on at most about ``sample_docs`` labelled texts of either label, chosen by a hash of the id.

    Documents held out for testing are never used. If labels of one doc_id
    disagree, the toxic one counts. Without labelled texts the model knows nothing
    and gives every text the score 0.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out(3, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = (F.xxhash64("doc_id", F.lit("sample")) / 2.0**64) + 0.5
    part = {t: min(1.0, sample_docs / n) for t, n in counts.items()}
    chosen = known.where(place < F.when(F.col("toxic") == 1, part.get(1, 0.0)).otherwise(part.get(0, 0.0)))
    # About 2 * sample_docs ids at most: sent to the texts, so that these are read in place.
    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            table = pa.Table.from_batches(found).sort_by("doc_id")
            toxic = table["toxic"].to_numpy()
            model = fit(table["text"].to_pylist(), toxic, np.where(toxic == 1, 1 / part.get(1, 1), 1 / part.get(0, 1)))
            used = np.flatnonzero(model.weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.bias))], names=["feature", "weight"])

    # The sample is bounded, so one task can hold it; at most one weight for each feature comes back.
    found = sample.repartition(1).mapInArrow(train, "feature long, weight double").toPandas()
    weights, bias = np.zeros(1 << FEATURE_BITS), -50.0
    for feature, weight in zip(found.feature, found.weight):
        if feature < 0:
            bias = weight
        else:
            weights[feature] = weight
    return ToxicityModel(weights, bias)


def _score(shared, name: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slab in slabs(batches):
        scores = shared.value.scores(["" if t is None else t for t in slab.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([*slab.columns, pa.array(scores)], names=[*slab.schema.names, name])


def with_scores(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` and the toxicity of the whole text in column ``name``.

    A null text counts as empty. An existing column of that name is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))
    schema = docs.select("*", F.lit(0.0).alias(name)).schema
    return docs.mapInArrow(partial(_score, shared, name), schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below TOXIC_SCORE, all columns."""
    score = unused_name(docs, "toxicity")
    return with_scores(docs, labels, score).where(F.col(score) < TOXIC_SCORE).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, read_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
