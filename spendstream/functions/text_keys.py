"""Reading key text from CSV rows as integers, the way the SQL tables type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendstream.functions.json_fields import INT32_MAX, INT32_MIN, integer_text


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, line ends)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def decimal_int32(text: Column) -> Column:
    """Text as a 32-bit integer: trimmed, optional sign, decimal digits, leading zeros allowed.

    Null when empty, null, not an integer or outside the 32-bit range.
    """
    whole = integer_text(text)
    return F.when(whole.between(INT32_MIN, INT32_MAX), whole.cast("int"))
