"""Unicode-aware string functions. By default, Spark's ``trim`` removes only ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike, as_column, holds

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex lookbehind operates on code points only if the pattern contains a character above U+FFFF.
CODE_POINT_MODE_PATTERN = "\U00010000{0}"


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_whitespace(text: ColumnLike) -> Column:
    """Remove all whitespace."""
    return F.translate(text, WHITE_SPACE, "")


def is_not_blank(text: ColumnLike) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return holds(as_column(text).rlike(r"(?U)\S"))


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire text matches the pattern, using Unicode character classes. Never returns null."""
    return holds(as_column(text).rlike(rf"(?U)\A(?:{pattern})\z"))


def canonical_code(text: ColumnLike) -> Column:
    """Uppercase an identifier and remove its whitespace. Null becomes an empty string."""
    return F.upper(remove_whitespace(null_to_empty(text)))


def nfc(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFC, so composed and decomposed accents compare equal.

    Spark has no built-in for this, but calling its bundled ICU library avoids a Python UDF.
    Spark does not push filters down past a ``reflect`` call, so filter before projecting this column.
    """
    return _normalize_unicode(as_column(text), "compose")


def nfd(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFD, with accents as separate combining characters."""
    return _normalize_unicode(as_column(text), "decompose")


def _normalize_unicode(text: Column, method: str) -> Column:
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, normalized).otherwise(text)


def identity_key(text: ColumnLike, canonicalize: bool = True) -> Column:
    """Build the match key for a name or ID. With ``canonicalize``, ``ext 2005`` becomes ``EXT2005``."""
    if not canonicalize:
        return strip(nfc(text))
    # Fast path: most IDs are visible ASCII with no lowercase letters and need no normalization.
    text = as_column(text)
    return F.when(text.rlike(r"\A[!-`]+\z"), text.cast("string")).otherwise(
        F.upper(remove_whitespace(nfc(text)))
    )


def normalize_spelling(text: ColumnLike) -> Column:
    """Lowercase the text and remove accents and whitespace, so spelling variants match."""
    unaccented = F.reflect(
        F.lit("org.apache.commons.lang3.StringUtils"),
        F.lit("stripAccents"),
        F.lower(null_to_empty(text)),
    )
    return F.translate(unaccented, "đ" + WHITE_SPACE, "d")
