"""Column expressions for names, addresses and codes."""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder stored for empty branch sheet cells.
NOT_AVAILABLE = "Not Available"

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# List the letters explicitly: Java regex uses a lookup table for single characters but tests ranges sequentially.
_ASCII_LETTER_OR_SPACE = f"[{ascii_letters} ]"

# The well-formed UTF-8 sequences of two, three and four bytes (RFC 3629, section 4).
_MULTI_BYTE_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def title_case(text: Column | str) -> Column:
    """Title-case each sequence of cased letters: ``o'neil 1ST`` becomes ``O'Neil 1St``.

    Names are the directory's keys, so nothing is trimmed or normalised. ``initcap`` treats only spaces as word
    boundaries, so text containing other separators is split on them first.
    """
    segments = F.regexp_extract_all(
        text, F.lit(f"(?s)(?:{_ASCII_LETTER_OR_SPACE}++|{_CASED_LETTER})++.?|."), 0
    )
    title_cased = F.array_join(F.transform(segments, F.initcap), "")
    return F.when(
        F.rlike(text, F.lit(rf"\A{_ASCII_LETTER_OR_SPACE}*+\z")), F.initcap(text)
    ).otherwise(title_cased)


def fill_missing(text: Column | str, placeholder: str = NOT_AVAILABLE) -> Column:
    """Replace nulls with a placeholder. Empty strings are preserved."""
    return F.coalesce(text, F.lit(placeholder))


def drop_invalid_utf8(raw: Column) -> Column:
    """Decode bytes or text as UTF-8, dropping bytes that are not part of a well-formed sequence.

    Latin-1 maps bytes to characters one to one, which lets the regex match raw bytes. Replacement characters
    already present in the input are therefore preserved.
    """
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    cleaned = F.regexp_replace(
        latin1_text, f"({'|'.join(_MULTI_BYTE_SEQUENCES)})|[\\x80-\\xFF]", "$1"
    )
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(cleaned, "ISO-8859-1").cast("string")
    )


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Return an empty array for null."""
    return F.regexp_extract_all(
        F.lower(fill_missing(text, "")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )
