"""Normalise numeric strings using string operations, so that no precision is lost at any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payout_directory.functions.binding import let

# Exponents longer than two digits are not expanded, as that would produce too many zeros.
_SCIENTIFIC = r"\A([-+]?)(\d+)\.?(\d*)[eE]([-+]?0*\d{1,2})\z"
_ZERO_PADDING = 100


def expand_scientific_notation(number: Column) -> Column:
    """Convert scientific notation to decimal, e.g. ``1.5e3`` to ``1500.0``. Other text is unchanged."""

    def shift_decimal_point(parts: Column) -> Column:
        digits = F.concat(
            F.lit("0" * _ZERO_PADDING), parts[1], parts[2], F.lit("0" * _ZERO_PADDING)
        )
        decimal = F.overlay(
            digits,
            F.lit("."),
            F.length(parts[1]) + parts[3].cast("int") + (_ZERO_PADDING + 1),
            0,
        )
        return F.concat(
            parts[0], F.regexp_replace(decimal, r"\A0+(?=\d)|(?<=\d)0+\z", "")
        )

    parts = F.split(F.regexp_replace(number, _SCIENTIFIC, "$1 $2 $3 $4"), " ")
    return F.when(number.rlike(_SCIENTIFIC), let(parts, shift_decimal_point)).otherwise(
        number
    )


def normalize_number(number: Column) -> Column:
    """Normalise a numeric string: ``1.50`` to ``1.5``, ``1.0`` and ``1e0`` to ``1``, and ``-0`` to ``0``."""
    trimmed = F.regexp_replace(
        expand_scientific_notation(number), r"\.0+\z|(\.\d*[1-9])0+\z", "$1"
    )
    return F.regexp_replace(trimmed, r"\A-0\z", "0")
