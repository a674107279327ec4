"""Matching names that are spelt a little differently.

A name within k edits of another holds at least one of the other's k + 1 pieces
unchanged, moved by at most k places. Names therefore meet in an ordinary join on
pieces, and only those that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.operators.quality import normalized_name


def _piece(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of one of ``parts`` pieces of a text of the given length."""
    start = F.floor(length * part / parts)
    return start.cast("int"), (F.floor(length * (part + 1) / parts) - start).cast("int")


def _digits(form: str) -> Column:
    return F.regexp_replace(form, "[^0-9]", "")


def close_names(names: DataFrame, known: DataFrame, most_edits: int = 2) -> DataFrame:
    """Every pair of a name and a known name within ``most_edits`` edits: name, known_name, Edits.

    ``names`` and ``known`` have one text column each. Case and extra white space
    don't count. Names with different digits never match, since numbers tell
    names apart. Null names match nothing; repeated ones give one pair.
    """
    parts = most_edits + 1

    def forms(df: DataFrame, name: str, form: str) -> DataFrame:
        return df.toDF(name).where(F.col(name).isNotNull()).distinct().withColumn(form, normalized_name(name))

    length = F.char_length("known_form")
    pieces = forms(known, "known_name", "known_form").select(
        "*", _digits("known_form").alias("digits"), length.alias("length"), F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("part")
    )
    start, size = _piece(F.col("length"), F.col("part"), parts)
    pieces = pieces.withColumn("piece", F.substring("known_form", start + 1, size))

    own = F.char_length("form")
    places = forms(names, "name", "form").select(
        "*", _digits("form").alias("digits"),
        F.explode(F.sequence(F.greatest(own - most_edits, F.lit(0)), own + most_edits)).alias("length"),
    )
    places = places.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most_edits))))
    places = places.withColumn("at", F.explode(F.sequence(F.greatest(start - most_edits, F.lit(0)), start + most_edits)))
    places = places.select("name", "form", "digits", "length", "part", F.substring("form", F.col("at") + 1, size).alias("piece")).distinct()

    met = places.join(pieces, ["digits", "length", "part", "piece"]).select("name", "form", "known_name", "known_form").distinct()
    edits = F.levenshtein("form", "known_form", most_edits)
    return met.withColumn("Edits", edits).where("Edits >= 0").select("name", "known_name", "Edits")


def display_names(providers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each ProviderName with its best alias: UtilityName, DisplayName, Edits and ListedRows.

    The alias that equals the name as written comes first, then the one with the
    fewest edits, then the smallest name. Without a match the name displays as it is.
    """
    best = F.min(F.struct("Edits", (F.col("name") != F.col("known_name")).alias("respelt"), "known_name"))
    matched = close_names(providers.select("ProviderName"), aliases.select("utility_name")).groupBy("name").agg(best.alias("best"))
    short = aliases.groupBy("utility_name").agg(F.min("short_name").alias("short_name"))
    matched = matched.select("name", "best.known_name", "best.Edits").join(short, F.col("known_name") == F.col("utility_name"))
    return providers.join(matched, F.col("ProviderName") == F.col("name"), "left").select(
        "ProviderName", F.col("utility_name").alias("UtilityName"), F.coalesce("short_name", "ProviderName").alias("DisplayName"), "Edits", "ListedRows"
    )
