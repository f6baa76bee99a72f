"""Display labels: month names and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]


def english_month_name(month) -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return F.element_at(F.array(*[F.lit(x) for x in ENGLISH_MONTHS]), m)


def thousands(value) -> Column:
    """Integer with comma thousands separators, e.g. 31,376."""
    v = F.col(value) if isinstance(value, str) else value
    return F.format_number(v.cast("double"), 0)


def title_case(text) -> Column:
    """A letter right after another is small, any other a capital: "K.R. PETE (new)" becomes "K.R. Pete (New)"."""
    chars = F.split(F.col(text) if isinstance(text, str) else text, "")
    letter = lambda at: F.get(chars, at).rlike(r"^\p{L}")
    return F.array_join(F.transform(chars, lambda c, i: F.when((i > 0) & letter(i - 1), F.lower(c)).otherwise(F.upper(c))), "")


def percent(value, signed: bool = False) -> Column:
    """A figure in percent with one decimal; ``signed`` writes a plus too, also for zero."""
    v = F.col(value) if isinstance(value, str) else value
    return F.format_string("%+.1f%%" if signed else "%.1f%%", F.round(v, 1) + 0.0)  # adding zero turns -0.0 to 0.0
