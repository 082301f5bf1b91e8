"""Text handling for raw export values: missing-value tokens, trimming and header normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader with default settings treats as a missing value (besides NULL itself).
MISSING_TOKENS = (
    "", "N/A", "NA", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "None", "n/a",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A whole-string optional sign and digits: the only text accepted as a request number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def is_missing(c: Column) -> Column:
    """True when the raw text is NULL or exactly one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """The raw text, or NULL when it is a missing-value token."""
    return F.when(~is_missing(c), c)


def trimmed_key(c: Column) -> Column:
    """Request number trimmed of white space; NULL when missing or blank."""
    t = strip_ws(c)
    return F.when(~is_missing(c) & (F.length(t) > 0), t)


def key_as_long(trimmed: Column) -> Column:
    """A trimmed key as BIGINT, or NULL when it is not an integer that fits 64 bits."""
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def normalize_header_name(c: Column) -> Column:
    """Header field -> column name: trim white space at both ends, each remaining space to '_', lower-case."""
    return F.lower(F.regexp_replace(strip_ws(c), " ", "_"))
