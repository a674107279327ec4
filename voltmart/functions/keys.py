"""Column functions for date keys, eras, type codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmart.schemas import BEV_NAME, CAFV_STATUSES, EV_ERAS, PHEV_NAME, STATE_NAMES
from voltmart.functions.text import contains_ignore_case


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_date_key(year: Column | str) -> Column:
    """Model year as an integer date key YYYY0101 (2020 gives 20200101)."""
    return _col(year) * F.lit(10000) + F.lit(101)


def decade_label(year: Column | str) -> Column:
    """Decade of a year, '2010s' for 2017; integer division, not real division."""
    return F.concat(F.call_function("div", _col(year), F.lit(10)).cast("string"), F.lit("0s"))


def era_label(year: Column | str) -> Column:
    """Adoption era of a model year; null outside every era."""
    year = _col(year)
    expr = None
    for lo, hi, label in EV_ERAS:
        cond = year.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def canonical_ev_type(c: Column | str) -> Column:
    """The long BEV name when the text mentions 'battery', else the long PHEV name.

    Only rows already known to mention 'battery' or 'plug-in' reach this.
    """
    return F.when(contains_ignore_case(c, "battery"), F.lit(BEV_NAME)).otherwise(F.lit(PHEV_NAME))


def ev_type_key(c: Column | str) -> Column:
    """Seeded type key: 1 for the BEV name, 2 for the PHEV name, else null."""
    c = _col(c)
    return F.when(c == BEV_NAME, F.lit(1)).when(c == PHEV_NAME, F.lit(2))


def cafv_key(c: Column | str) -> Column:
    """Seeded eligibility key from the status text, ignoring case; unknown text gives null."""
    low = F.lower(_col(c))
    expr = None
    for key, text, _, _ in CAFV_STATUSES:
        cond = low == text.lower()
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def state_label(state: Column | str) -> Column:
    """Full state name for a known code, matched ignoring case; others pass through."""
    pairs = []
    for code, name in STATE_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    names = F.create_map(*pairs)
    state = _col(state)
    return F.coalesce(F.try_element_at(names, F.upper(state)), state)


def truncated_avg(c: Column | str) -> Column:
    """Integer mean of the non-null values, truncated toward zero; null if none.

    Zeros count as values. Uses integral division on the long sum, so the
    result is exact at any row count.
    """
    c = _col(c)
    return F.call_function("div", F.sum(c.cast("long")), F.nullif(F.count(c), F.lit(0)))


def count_where(cond: Column) -> Column:
    """Number of rows where the condition holds; 0 for an empty group."""
    return F.count_if(cond)
