"""Text-to-value cleaning rules for rental exports, as Spark column expressions.

Every field of a rental export arrives as text.  These helpers turn that text
into typed values leniently: text that is not a number becomes null, never an
error, so one bad row cannot abort a job on a large table.  All of them are
plain Catalyst expressions (regular expressions, ``translate``, ``try_cast``)
and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space around a number is ignored.
EDGE_WHITESPACE = r"^\s+|\s+$"
# A trailing fraction cut from integer fields: '10001.0' reads as 10001.
TRAILING_FRACTION = r"\.[0-9]+$"
# An integer after the fraction is cut: optional sign, then digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Dollar signs stripped from both ends of a price.
PRICE_DOLLARS = r"^\$+|\$+$"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
# ASCII punctuation deleted from descriptions: all of it except '/' and '-'
# (30 characters), which join words such as '24/7' and 'check-in'.
DESCRIPTION_PUNCTUATION = "!\"#$%&'()*+,.:;<=>?@[\\]^_`{|}~"
# ASCII punctuation deleted from amenity lists: as above, but ',' is kept
# because it separates the amenities (29 characters).
AMENITY_PUNCTUATION = "!\"#$%&'()*+.:;<=>?@[\\]^_`{|}~"
# Characters deleted from each amenity piece for the neighbourhood export.
AMENITY_EXPORT_DELETE = '"{}'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def integer_from_text(c: Column | str, dtype: str = "bigint") -> Column:
    """Integer from text: white space ignored, a trailing fraction cut off.

    '02134' gives 2134, '10001.0' gives 10001, '10001-1234' and 'WA 98101'
    give null, as does a value outside the range of ``dtype``.
    """
    text = F.regexp_replace(strip_whitespace(c), TRAILING_FRACTION, "")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def decimal_from_text(c: Column | str) -> Column:
    """Double from plain decimal text; anything else gives null."""
    text = strip_whitespace(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def price_from_text(c: Column | str) -> Column:
    """Nightly price from text such as '$1,250.00': '$' stripped from both
    ends, every comma removed, then read as a decimal number."""
    text = F.regexp_replace(strip_whitespace(c), PRICE_DOLLARS, "")
    return decimal_from_text(F.regexp_replace(text, ",", ""))


def normalized_description(c: Column | str) -> Column:
    """Description text for keyword work: ASCII punctuation other than '/'
    and '-' deleted (not replaced, so 'end.Next' becomes 'endnext') and
    ASCII capitals lower-cased; every other character is kept."""
    return F.translate(_col(c), UPPER_ASCII + DESCRIPTION_PUNCTUATION, LOWER_ASCII)


def description_tokens(c: Column | str) -> Column:
    """Tokens of a normalised description: split at each single space,
    empty pieces dropped, other white space kept inside tokens."""
    return F.array_remove(F.split(_col(c), " ", -1), "")


def amenity_tokens(c: Column | str) -> Column:
    """Amenity text as the recommender compares it: punctuation other than
    ',', '/' and '-' deleted, ASCII lower-cased, split at every comma, in
    order, with no trimming or deduplication.  '{}' gives ['']."""
    cleaned = F.translate(_col(c), UPPER_ASCII + AMENITY_PUNCTUATION, LOWER_ASCII)
    return F.split(cleaned, ",", -1)


def amenity_export_pieces(c: Column | str) -> Column:
    """Amenity text as the neighbourhood export lists it: split at every
    comma with '"', '{' and '}' deleted; case and white space are kept."""
    return F.split(F.translate(_col(c), AMENITY_EXPORT_DELETE, ""), ",", -1)


def tsv_field(c: Column | str) -> Column:
    """A value as one unquoted tab-separated field: null becomes '', and
    tabs and line breaks become spaces so the line structure survives."""
    return F.coalesce(F.regexp_replace(_col(c).cast("string"), r"[\t\n\r]", " "), F.lit(""))
