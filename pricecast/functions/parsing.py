"""Parsing of landed text into typed columns.

All rules are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here is a Python UDF.  ANSI mode is respected by
guarding every cast with a pattern and using the ``try_`` variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for the accepted text shapes.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHITE_SPACE = " \t\n\v\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space (tabs and newlines included) at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_date(c) -> Column:
    """Day-first ``d/M/yyyy`` (padding optional) or ISO ``yyyy-MM-dd``; else null.

    Impossible days such as 31/02, and the year 0, give null rather than rolling over.
    A cast reads ISO dates many times faster than a format does, so day-first ones are turned round.
    """
    s = strip(c)
    month = F.substring_index(F.substring_index(s, "/", 2), "/", -1)
    turned = F.concat(F.substring_index(s, "/", -1), F.lit("-"), month, F.lit("-"), F.substring_index(s, "/", 1))
    return F.when(s.rlike(DAY_FIRST_DATE), turned.try_cast("date")).when(s.rlike(ISO_DATE), s.try_cast("date"))


def parse_number(c) -> Column:
    """A plain decimal number (optional sign, digits, optional point) as double.

    Thousands separators, ``NaN``, ``12d``, ``-`` and blanks become null.
    """
    s = strip(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def clean_market(c) -> Column:
    """Upper-case, strip surrounding white space; empty becomes null."""
    s = F.upper(strip(c))
    return F.when(F.length(s) > 0, s)


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def weekday0(c) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(c))


def round_half_even(c, scale: int = 0) -> Column:
    """Round to ``scale`` decimals, halves to even (NumPy's rule)."""
    return F.bround(_col(c), scale)
