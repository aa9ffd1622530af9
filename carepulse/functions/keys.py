"""UUID key normalization as JVM-side column expressions.

UUIDs compare by value: case, outer spaces, braces and hyphens do not matter.
``uuid_key`` is the join and grouping key used everywhere; a value that is not a
UUID falls back to its trimmed lower-case text so that it still compares with
its own spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Nearly all keys are stored in their normal spelling; these need no rewriting.
_NORMAL = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def _hex32(col: Column) -> Column:
    return F.translate(F.lower(F.trim(col)), "{}-", "")


def is_uuid(col: Column) -> Column:
    """True when the text normalizes to 32 hex digits; NULL for NULL."""
    return col.rlike(_NORMAL) | _hex32(col).rlike("^[0-9a-f]{32}\\z")


def normalize_uuid(col: Column) -> Column:
    """Lower-case 8-4-4-4-12 form, or NULL when the text is not a UUID."""
    h = _hex32(col)
    formatted = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    return F.when(col.rlike(_NORMAL), col).when(h.rlike("^[0-9a-f]{32}\\z"), formatted)


def uuid_key(col: Column) -> Column:
    """Normalized UUID, or the trimmed lower-case text for a non-UUID value."""
    return F.coalesce(normalize_uuid(col), F.lower(F.trim(col)))


# Longer than a packed UUID, so that no other packed key is as short as one.
_TEXT_MARK = "other than a UUID:"


def packed_key(key: Column) -> Column:
    """A normalized key in fewer bytes: a UUID as its 16, any other text after a mark.

    Keys are equal exactly when their packed forms are. Shuffled rows are mostly
    keys, whose hex digits hardly compress there.
    """
    return F.when(key.rlike(_NORMAL), F.unhex(F.replace(key, F.lit("-"), F.lit("")))).otherwise(
        F.concat(F.lit(_TEXT_MARK).cast("binary"), key.cast("binary")))


def unpacked_key(packed: Column) -> Column:
    """The key that ``packed_key`` packed."""
    parts = [F.hex(F.substring(packed, start, length)) for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    text = F.substring(packed, len(_TEXT_MARK) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(packed) == 16, F.lower(F.concat_ws("-", *parts))).otherwise(text)
