"""Column expressions for bank codes, routing numbers and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BANK_CODE_DIGITS = 8
ROUTING_NUMBER_DIGITS = 9
MIN_PHONE_DIGITS = 7


def is_routing_number(code: Column | str) -> Column:
    """Check whether the code is exactly nine digits and not the all-zero placeholder."""
    return F.rlike(code, F.lit(rf"\A(?!0+\z)[0-9]{{{ROUTING_NUMBER_DIGITS}}}\z"))


def is_float_formatted(code: Column | str) -> Column:
    """Check whether a spreadsheet formatted the code as a float, e.g. ``101.0``."""
    return F.rlike(code, F.lit(r"\A[0-9]++\.0\z"))


def restore_leading_zeros(code: Column | str, width: int) -> Column:
    """Strip the decimal part and left-pad with zeros to ``width``. Longer codes are not truncated."""
    digits = F.substring_index(code, ".", 1)
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null if too few digits remain, as with ``0`` or ``N/A``."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
