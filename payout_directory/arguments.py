"""Validation of job arguments."""

from __future__ import annotations

import re


def parse_id(value: int | str, arg_name: str) -> int:
    """Parse an id from an integer or string. Raise a ``ValueError`` naming ``arg_name`` if it is invalid."""
    if not re.fullmatch(r"\s*-?[0-9]+\s*", str(value)):
        raise ValueError(f"{arg_name} must be a whole number, not {value!r}")
    return int(value)
