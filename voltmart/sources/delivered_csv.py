"""Parsing delivered registration CSV files held as one row per text line or per file.

The parser is a pure projection of each line (no state, no shuffle), so the
same code serves the batch job and the stream, and a file's lines may be
parsed in any order or batch. A line is one of:

* ``header``  - line 1 of its file (a leading byte-order mark is ignored);
* ``blank``   - empty once trailing carriage returns are removed (skipped);
* ``record``  - 17 fields with well-formed numbers: becomes a prepared record;
* quarantined - anything else, with the reason: ``repeated_header``,
  ``field_count`` or ``bad_number``.

Fields split on commas outside double quotes (Spark's CSV parser); a quoted field may hold commas
and ``""`` for a quote. A field equal to one of the missing-value tokens is
missing: missing text becomes '', missing numbers null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.text import first_provider
from voltmart.operators.cleaning import district_text
from voltmart.schemas import CSV_DROPPED_COLUMNS, CSV_HEADER_NAMES, MISSING_TOKENS, PREPARED_COLUMNS

HEADER_TEXT = ",".join(CSV_HEADER_NAMES)
FIELD_COUNT = len(CSV_HEADER_NAMES)

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Position in the file of each prepared column (the two dropped columns skipped).
KEPT_POSITIONS = [i for i, name in enumerate(CSV_HEADER_NAMES) if name not in CSV_DROPPED_COLUMNS]
INTEGER_COLUMNS = {"PostalCode": "int", "ModelYear": "int", "ElectricRange": "int", "BaseMSRP": "int", "DOLVehicleID": "bigint"}


# Every field read as text by Spark's CSV parser; quotes are doubled inside quoted fields.
FIELDS_SCHEMA = ", ".join(f"c{i} string" for i in range(FIELD_COUNT))
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"}


# Stands for a line feed inside quotes while a file is split; the mark itself is doubled up with a letter.
_MARK, _MARK_ITSELF, _QUOTED_LINE_FEED = "\x01", "\x01a", "\x01b"


def split_records(files: DataFrame) -> DataFrame:
    """Records of whole files (file_name, content) as rows like those of text lines, numbered from 1.

    A record ends at a line feed outside double quotes or at the end of the
    file. Between quotes, every second piece of the text is quoted: its line
    feeds are hidden before the file is cut at the others, then put back.
    """
    pieces = F.split(F.replace(F.col("content"), F.lit(_MARK), F.lit(_MARK_ITSELF)), '"', -1)
    hidden = F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit("\n"), F.lit(_QUOTED_LINE_FEED))).otherwise(piece)
    )
    records = files.select("file_name", F.posexplode(F.split(F.array_join(hidden, '"'), "\n", -1)).alias("at", "record"))
    shown = F.replace(F.replace("record", F.lit(_QUOTED_LINE_FEED), F.lit("\n")), F.lit(_MARK_ITSELF), F.lit(_MARK))
    return records.select("file_name", (F.col("at") + 1).cast("long").alias("line_number"), shown.alias("line"))


def _field(name: str) -> Column:
    """The field of a prepared column, null when it holds a missing-value token."""
    v = F.col("fields")[f"c{PREPARED_POSITION[name]}"]
    return F.when(~F.coalesce(v, F.lit("")).isin(*MISSING_TOKENS), v)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, not counting commas inside double quotes.

    Quoted sections are removed first ('""' inside one just splits it in two,
    which removes the same text), then the remaining commas are counted:
    linear in the line length.
    """
    outside = F.regexp_replace(text, '"[^"]*"', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + F.lit(1)


def balanced_quotes(text: Column) -> Column:
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return F.pmod(quotes, F.lit(2)) == 0


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without trailing CRs), parsed ``fields`` and ``kind`` to each line."""
    text = F.regexp_replace(F.col("line"), "\r+$", "")
    # The parse runs inside a one-element generator: filters on the line kind
    # then cannot be pushed below it and re-run the parser once per field.
    parsed = lines.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    text.alias("text"),
                    F.from_csv(text, FIELDS_SCHEMA, CSV_OPTIONS).alias("fields"),
                )
            )
        ),
    )
    number_ok = F.lit(True)
    for name, typ in INTEGER_COLUMNS.items():
        v = _field(name)
        number_ok = number_ok & (v.isNull() | (v.rlike(WHOLE_NUMBER) & v.try_cast(typ).isNotNull()))
    d = _field("LegislativeDistrict")
    number_ok = number_ok & (d.isNull() | d.rlike(DECIMAL_NUMBER))
    well_formed = balanced_quotes(F.col("text")) & (field_count(F.col("text")) == FIELD_COUNT)
    kind = (
        F.when(F.col("line_number") == 1, F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(F.regexp_replace(F.col("text"), "^\ufeff", "") == HEADER_TEXT, F.lit("repeated_header"))
        .when(~well_formed, F.lit("field_count"))
        .when(~number_ok, F.lit("bad_number"))
        .otherwise(F.lit("record"))
    )
    return parsed.withColumn("kind", kind)


PREPARED_POSITION = {name: pos for name, pos in zip(PREPARED_COLUMNS, KEPT_POSITIONS)}

QUARANTINE_KINDS = ["repeated_header", "field_count", "bad_number"]


def prepared_records(classified: DataFrame) -> DataFrame:
    """Load-ready records of the lines classified as records."""
    recs = classified.filter(F.col("kind") == "record")
    cols = []
    for name in PREPARED_COLUMNS:
        v = _field(name)
        if name in INTEGER_COLUMNS:
            v = v.cast(INTEGER_COLUMNS[name])
        elif name == "LegislativeDistrict":
            v = F.coalesce(district_text(v), F.lit(""))
        elif name == "ElectricUtility":
            v = first_provider(v)
        else:
            v = F.coalesce(v, F.lit(""))
        cols.append(v.alias(name))
    return recs.select("file_name", "line_number", *cols)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor a record, with file, number, text and reason."""
    return classified.filter(F.col("kind").isin(*QUARANTINE_KINDS)).select(
        "file_name", "line_number", "line", F.col("kind").alias("reason")
    )


def delivery_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, records, blank and quarantined lines, BOM and carriage-return line ends."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("Lines"),
        F.count_if(F.col("kind") == "record").cast("long").alias("Records"),
        F.count_if(F.col("kind") == "blank").cast("long").alias("BlankLines"),
        F.count_if(F.col("kind").isin(*QUARANTINE_KINDS)).cast("long").alias("QuarantinedLines"),
        F.coalesce(
            F.max(F.when(F.col("line_number") == 1, F.col("line").startswith("\ufeff"))), F.lit(False)
        ).alias("HasByteOrderMark"),
        F.count_if(F.col("line").endswith("\r")).cast("long").alias("CarriageReturnLines"),
    )
