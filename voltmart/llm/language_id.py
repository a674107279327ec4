"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table of machine words holds a filter for every language: bit l of each
word belongs to language l. Hashing an n-gram to a few words and combining them
with AND answers for all languages at once which of them contain it. A text's
language is the one that contains most of its n-grams, after the hits that its
filter would give by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.texts import code_points, id_and_text, read_table, slabs
from voltmart.llm.toxicity import held_out

GRAM = 4
HASHES = 3
#: Filter places for each n-gram of the language with the most; this keeps filters about half empty.
PLACES = 5
#: Labelled texts that the filters learn from, for each language.
SAMPLE_DOCS = 3_000
#: A language with less than this part of the highest rate of an n-gram only quotes it, or has a wrong label.
QUOTED_PART = 0.05
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93))


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every letter n-gram; a run of other characters counts as one blank."""
    points, bounds = code_points([f" {t.lower()} " for t in texts])
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    letter = _letter_table()[points]
    use = letter | np.append(letter[1:], False)  # of a run of other characters, the one before a letter
    use[bounds[1:] - 1] = True
    points, row = np.where(letter, points, 32)[use].astype(np.uint64), row[use]
    if len(points) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(points) - GRAM + 1
    packed = np.zeros(n, np.uint64)
    for k in range(GRAM):
        packed = packed * _MIX[0] + points[k : k + n]
    same = row[:n] == row[GRAM - 1 :]
    return row[:n][same], packed[same] * _MIX[1]


def _letter_table(cache: list[np.ndarray] = []) -> np.ndarray:
    if not cache:
        table = np.zeros(0x110000, bool)
        table[[c for c in range(0x110000) if chr(c).isalpha()]] = True
        cache.append(table)
    return cache[0]


def _words(gram: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Places of each n-gram in a filter with ``size`` of them, a power of two."""
    for mix in _MIX[:HASHES]:
        h = (gram ^ (gram >> np.uint64(29))) * mix
        yield (h >> np.uint64(65 - size.bit_length())).astype(np.int64)


@dataclass
class LanguageFilters:
    languages: list[str]
    table: np.ndarray  # one column of 64-bit words for each 64 languages

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, gram: np.ndarray) -> LanguageFilters:
        """Filters with ``gram[i]`` entered for language number ``language[i]``."""
        most = int(np.bincount(language.astype(np.int64), minlength=1).max())
        table = np.zeros((1 << max(10, (PLACES * most).bit_length()), max(1, -(-len(languages) // 64))), np.uint64)
        for l in range(len(languages)):
            for at in _words(gram[language == l], len(table)):
                table[at, l // 64] |= np.uint64(1 << l % 64)
        return cls(languages, table)

    def chance(self) -> np.ndarray:
        """For each language, how often its filter claims an n-gram that it does not hold."""
        full = [np.mean(self.table[:, l // 64] >> np.uint64(l % 64) & np.uint64(1)) for l in range(len(self.languages))]
        return np.array(full) ** HASHES

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; UNKNOWN and 0 without a letter or a language to choose from."""
        row, gram = grams(texts)
        masks = None
        for at in _words(gram, len(self.table)):
            masks = self.table[at] if masks is None else masks & self.table[at]
        total = np.bincount(row, minlength=len(texts))
        share = np.zeros((len(texts), len(self.languages)))
        for l, chance in enumerate(self.chance()):
            hit = (masks[:, l // 64] >> np.uint64(l % 64) & np.uint64(1)).astype(bool)
            hits = np.bincount(row[hit], minlength=len(texts))
            share[:, l] = np.clip((hits - chance * total) / np.maximum(1, total) / (1 - min(chance, 0.99)), 0, 1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = share.argmax(axis=1)
        score = share[np.arange(len(texts)), best] / np.maximum(share.sum(axis=1), 1e-9)
        spoken = [_LETTER.search(t) is not None for t in texts]
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)], np.where(spoken, np.clip(score, 0, 1), 0.0)


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Filters from at most about ``sample_docs`` texts of each language, chosen by a hash of the id.

    Documents held out for testing or without a language are never used.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out(5, 0) & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row for each language
    languages = sorted(counts)
    if not languages:
        return LanguageFilters.build([], np.zeros(0), np.zeros(0, np.uint64))
    parts = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, sample_docs / counts[l]))])
    place = (F.xxhash64("doc_id", F.lit("sample")) / 2.0**64) + 0.5
    sample = known.where(place < parts[F.col("lang")]).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            names = np.array(slab.column(0).to_pylist(), object)
            row, gram = grams(slab.column(1).to_pylist())
            for lang in set(names):
                found, times = np.unique(gram[names[row] == lang], return_counts=True)
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "times"])

    uses = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("gram", "lang").agg(F.sum("times").alias("times"))
    total = uses.groupBy("lang").agg(F.sum("times").alias("total"))  # a row for each language
    rated = uses.where("times > 1").join(F.broadcast(total), "lang").withColumn("rate", F.col("times") / F.col("total"))
    most = rated.groupBy("gram").agg(F.max("rate").alias("most"))
    # Every language that uses an n-gram has it in its filter; the sample bounds their number.
    rows = rated.join(most, "gram").where(F.col("rate") >= QUOTED_PART * F.col("most")).select("lang", "gram").toPandas()
    number = {l: i for i, l in enumerate(languages)}
    language = np.array([number[l] for l in rows.lang], np.int64)
    return LanguageFilters.build(languages, language, rows.gram.to_numpy(np.int64).view(np.uint64))


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score of every whole text, one row for each row of ``docs``.

    A null text, and one without a letter, is of unknown language. Where languages
    tie, and where no n-gram of a text is known (score 0), the first by name is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            languages, scores = shared.value.predict(slab.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([slab.column(0), pa.array(languages, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return predict_languages(docs, learn(docs)).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
