"""Text column functions: whitespace, blanks, provider lists and labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex character class.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: Column | str) -> Column:
    """Remove every kind of Unicode whitespace from both ends."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def collapse_unicode_space(c: Column | str) -> Column:
    """Turn each run of Unicode whitespace into one space and strip both ends."""
    return F.trim(F.regexp_replace(_col(c), f"{UNICODE_SPACE_CLASS}+", " "))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only, as a SQL trim does."""
    return F.trim(_col(c))


def empty_to_null(c: Column | str) -> Column:
    """An empty string becomes null; anything else, spaces included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: Column | str) -> Column:
    """True for null or a value made only of U+0020 spaces (or empty)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def first_provider(c: Column | str) -> Column:
    """The first provider of a pipe-delimited list.

    Text before the first '|', then before the first ',', stripped of Unicode
    whitespace at both ends; '' when the list is missing.
    """
    head = F.substring_index(F.substring_index(_col(c), "|", 1), ",", 1)
    return F.coalesce(strip_unicode_space(head), F.lit(""))


def provider_names(c: Column | str) -> Column:
    """Every provider named in a pipe-delimited list, as a distinct array.

    Each segment is cut before its first ',', stripped of Unicode whitespace,
    and dropped when empty. A missing list gives an empty array.
    """
    segments = F.split(F.coalesce(_col(c), F.lit("")), r"\|", -1)
    names = F.transform(segments, lambda s: strip_unicode_space(F.substring_index(s, ",", 1)))
    return F.array_distinct(F.filter(names, lambda s: s != F.lit("")))


def contains_ignore_case(c: Column | str, fragment: str) -> Column:
    """True when the value contains the fragment, ignoring case; null stays null."""
    return F.lower(_col(c)).contains(fragment.lower())


def default_unknown(c: Column | str) -> Column:
    """Null or '' becomes 'Unknown'."""
    return F.coalesce(empty_to_null(c), F.lit("Unknown"))
