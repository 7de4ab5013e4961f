"""Parse and sort app version numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_extract, split_part

from schoolsignal.functions.columns import ColumnOrName, as_column

PARTS = ("major", "minor", "patch")
RELEASE_PATTERN = r"^[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def version_part(version: ColumnOrName, part: str, max_digits: int = 9) -> Column:
    """Extract one dot-separated part as a number; null unless it contains only ASCII digits."""
    text = split_part(version, lit("."), lit(PARTS.index(part) + 1))
    digits = regexp_extract(text, rf"^[0-9]{{1,{max_digits}}}\z", 0)
    return digits.try_cast("int" if max_digits <= 9 else f"decimal({max_digits}, 0)")


def version_parts(version: ColumnOrName) -> dict[str, Column]:
    """Return ``major``, ``minor`` and ``patch`` columns, e.g. 2, 0 and null for 2.0.1-beta."""
    return {part: version_part(version, part) for part in PARTS}


def version_sort_key(version: ColumnOrName) -> Column:
    """Return a key that sorts versions numerically, so that 1.0.10 follows 1.0.9."""
    return array(*version_parts(version).values())


def is_release(version: ColumnOrName) -> Column:
    """Return true if the version consists of exactly three numeric parts."""
    return as_column(version).rlike(RELEASE_PATTERN)
