"""Exact deduplication by deterministic block naming.

White space aside, a text is cut into fixed-size blocks. The distinct blocks of
the whole corpus are sorted into integer names, then the distinct pairs of
adjacent names, and so on until one name is left for each text. Two texts get
the same name exactly when they are equal.

Blocks are brought together by a 64-bit hash. Their SHA-256 digests show which
hashes several contents share; only the text of those blocks is shuffled, to tell
them apart and name them one by one. Every step is a join or an aggregation with
a partial stage, so a text that fills a third of the corpus is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.llm.texts import read_table
from voltmart.session import ensure_checkpoint_dir

#: Characters that do not count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 4096
#: Names are numbered within this many hash ranges, so no task sorts more than its share.
NAME_RANGES = 65_536


def _compared_text() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), IGNORED, "")


def _blocks() -> Column:
    return F.regexp_extract_all(_compared_text(), F.lit("(?s).{1,%d}" % BLOCK_CHARS), F.lit(0))


def _named(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Add an integer ``name`` to distinct rows, by their place in sorted order; h is a hash of the row."""
    place = F.row_number().over(Window.partitionBy(F.pmod("h", F.lit(NAME_RANGES))).orderBy(*order))
    return distinct.withColumn("name", F.pmod("h", F.lit(NAME_RANGES)) * F.lit(1 << 40) + place)


def _block_names(docs: DataFrame, block_hash) -> tuple[DataFrame, bool]:
    """Names of all distinct blocks: h, content (only where blocks share a hash), name; and whether any do."""
    blocks = docs.select(F.explode(_blocks()).alias("content")).select(block_hash(F.col("content")).alias("h"), "content")
    digests = blocks.select("h", F.unhex(F.sha2("content", 256)).alias("digest"))
    seen = digests.groupBy("h").agg((F.min("digest") != F.max("digest")).alias("shared")).checkpoint()
    shared = seen.where("shared")
    alone = seen.where("not shared").select("h", F.lit(None).cast("string").alias("content"))
    clash = not shared.isEmpty()
    if clash:
        alone = alone.union(blocks.join(shared, "h", "left_semi").distinct())
    return _named(alone, ["h", "content"]).checkpoint(), clash


def _joined_names(parts: DataFrame) -> DataFrame:
    """Name adjacent pairs again and again: one row (doc_id, text_sha256, name) for each text of several blocks."""
    done, keys = None, ["doc_id", "text_sha256"]
    while True:
        parts = parts.checkpoint()
        ended = parts.where("size = 1").select(*keys, "name")
        done = ended if done is None else done.union(ended)
        parts = parts.where("size > 1")
        if parts.isEmpty():
            return done.distinct()
        left, right = (F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (
            parts.groupBy(*keys, F.shiftright("pos", 1).alias("pos"), F.shiftright(F.col("size") + 1, 1).alias("size"))
            .agg(left.alias("a"), F.coalesce(right, F.lit(0)).alias("b"))
        )
        names = _named(pairs.select("a", "b").distinct().withColumn("h", F.xxhash64("a", "b")), ["a", "b"])
        parts = pairs.join(names.drop("h"), ["a", "b"]).select(*keys, "pos", "size", "name")


def exact_duplicates(docs: DataFrame, block_hash=F.xxhash64) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical without blanks, tabs and line breaks; a null
    text counts as empty, and all empty texts form one group. Of each group the
    row with the most code points stays, then the smallest doc_id (a null id
    counts as larger than any). Every row of ``docs`` gives one row, so a row that is repeated with its
    doc_id appears as often, each time marked alike. ``text_sha256`` digests the
    compared text. Other columns of ``docs`` are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    names, clash = _block_names(docs, block_hash)
    texts = docs.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.sha2(_compared_text(), 256).alias("text_sha256"),
        F.transform(_blocks(), lambda b: block_hash(b)).alias("hashes"),
    ).checkpoint()
    each = ["doc_id", "text_sha256", F.size("hashes").alias("size")]
    parts = texts.select(*each, F.posexplode("hashes").alias("pos", "h")).join(names.where("content is null"), "h")
    parts = parts.select("doc_id", "text_sha256", "pos", "size", "name")
    if clash:
        told_apart = docs.select(
            "doc_id", F.sha2(_compared_text(), 256).alias("text_sha256"), F.size(_blocks()).alias("size"),
            F.posexplode(_blocks()).alias("pos", "content"),
        ).withColumn("h", block_hash(F.col("content")))
        parts = parts.union(told_apart.join(names, ["h", "content"]).select(*parts.columns))

    whole = _joined_names(parts)
    same_row = (texts.doc_id.eqNullSafe(whole.doc_id)) & (texts.text_sha256 == whole.text_sha256)
    named = texts.join(whole, same_row, "left").select(
        texts.doc_id, "n_chars", texts.text_sha256, F.size("hashes").alias("size"), F.coalesce("name", F.lit(0)).alias("name")
    )
    first = F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("id"))
    groups = named.groupBy("size", "name").agg((-F.max(first)["id"]).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["size", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, all columns: one row for each distinct text.

    Of rows that repeat one doc_id with an equal text, the longest stays.
    """
    decided = exact_duplicates(docs).checkpoint()
    rows = decided.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept"))
    once = docs.join(rows.where("rows = 1 and kept"), "doc_id", "left_semi")
    repeated = rows.where("(rows > 1 or doc_id is null) and kept").select(F.col("doc_id").alias("_id"))
    if repeated.isEmpty():
        return once
    stay = decided.where("kept").join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    stay = stay.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.char_length("text").alias("n"), F.sha2(_compared_text(), 256).alias("sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("sha256") == F.col("_sha256"))
    longest = Window.partitionBy("_id", "_sha256").orderBy(F.col("n").desc_nulls_last())
    again = rows.join(stay, same).withColumn("place", F.row_number().over(longest)).where("place = 1")
    return once.select(*docs.columns).union(again.select("row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
