"""Lenient typing of delivered text: a value that does not parse becomes null, never an error.

Spark's own casts accept more than plain numbers (``1d``, ``NaN``, ``Infinity``), so the
number parsers first check the text against a pattern and only then cast.  Everything
stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction, optional
# exponent, with white space allowed around it.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number: optional sign and digits, with white space allowed around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# The only accepted date layout, as a pattern and as a Spark format.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def parse_date(c: Column) -> Column:
    """``yyyy-mm-dd`` naming a real calendar date, else null.

    The pattern admits only that layout; the cast then rejects dates that do not exist
    (``2026-02-30``).  This matches a formatter-based parse and is cheaper.
    """
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_double(c: Column) -> Column:
    """A decimal number as a double (``12.5`` equals ``12.50``), else null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_int(c: Column) -> Column:
    """A whole number in the 32-bit range, else null (``2.0`` is null)."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


_PARSERS = {"date": parse_date, "double": parse_double, "int": parse_int}
# Strict forms: Spark's own casts, which raise on malformed text when ANSI mode is on.
_STRICT = {
    "date": lambda c: F.to_date(c, DATE_FORMAT),
    "double": lambda c: c.cast("double"),
    "int": lambda c: c.cast("int"),
}


def parse_typed(c: Column, kind: str, on_error: str = "null") -> Column:
    """Parse a text column by the kind named in an entity spec; text is returned as is.

    ``on_error="null"`` (the default) turns malformed values into null; ``"raise"`` uses
    Spark's strict casts, which fail the job on a malformed value under ANSI mode.
    """
    if kind == "text":
        return c
    if on_error == "raise":
        return _STRICT[kind](c)
    return _PARSERS[kind](c)
