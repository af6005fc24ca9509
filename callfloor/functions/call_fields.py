"""Strict parsers for the string fields of a call record. Invalid values return null.

Spark's casts accept far more than the data dictionary allows (``60d``, ``NaN``, a date without a time), so
values are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike, as_column
from callfloor.functions.text import nfc, null_to_empty, strip
from callfloor.vocabulary import BLANK_NOTE

_START_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)"
_PLAIN_INTEGER_PATTERN = r"\d{1,9}+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Values whose fractional part a double could lose: ten or more significant digits, or an exponent of -100 or below.
_EXCESS_PRECISION_PATTERN = (
    r"[+-]?[0.]*+[1-9](?:(?:\.?\d){8}[0.]*+[1-9]|[\d.]*+[eE]-0*+\d{3})"
)

_SECONDS_LIMIT = 1_000_000_000


def _trim_if_matches(text: ColumnLike, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null."""
    matched = F.regexp_extract(text, rf"\A(?U:\s)*+({pattern})(?U:\s)*+\z", 1)
    return F.nullif(matched, F.lit(""))


def parse_start_time(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ`` without time zone conversion."""
    return _trim_if_matches(text, _START_TIME_PATTERN).try_cast("timestamp_ntz")


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal number with up to nine significant digits, such as ``60``, ``-60.0`` or ``6e1``."""
    return _trim_if_matches(
        text,
        f"{_PLAIN_INTEGER_PATTERN}|(?!{_EXCESS_PRECISION_PATTERN}){_DECIMAL_PATTERN}",
    ).try_cast("double")


def to_whole_seconds(number: ColumnLike) -> Column:
    """Convert to integer seconds, returning null if the value is fractional or its magnitude is a billion or more."""
    number = as_column(number)
    return F.when(
        (F.abs(number) < _SECONDS_LIMIT) & (number == F.rint(number)), F.floor(number)
    )


def normalize_note(note: ColumnLike) -> Column:
    """Normalize a free-text note for lookups: apply NFC, trim, and map null or ``BLANK_NOTE`` to an empty string."""
    return null_to_empty(F.nullif(strip(nfc(note)), F.lit(BLANK_NOTE)))
