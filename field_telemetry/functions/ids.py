"""Row identifiers: UUID validation, normalisation and key-derived UUIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading id: 32 hex digits, either case, plain or hyphenated 8-4-4-4-12,
# optionally wrapped in braces.
UUID_TEXT = (r"^\{?([0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
             r"|[0-9A-Fa-f]{32})\}?\z")
_BRACED_OK = r"^(\{[^{}]*\}|[^{}]*)\z"


def is_uuid_text(c: Column) -> Column:
    """True when the text is a UUID in any accepted spelling."""
    return c.rlike(UUID_TEXT) & c.rlike(_BRACED_OK)


def canonical_uuid(c: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a valid UUID text, NULL otherwise."""
    hexdigits = F.lower(F.regexp_replace(c, r"[{}\-]", ""))
    return F.when(is_uuid_text(c), _layout(hexdigits))


def _layout(h: Column) -> Column:
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def key_uuid(namespace: str, *parts: Column) -> Column:
    """A name-based UUID (MD5, version 3) of a natural key.

    The same key always gets the same id, so a retried or restarted job
    assigns the ids it assigned before, and distinct keys get distinct ids.
    Timestamps must be passed through :func:`key_text` first.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(namespace), *[F.coalesce(p, F.lit("\u0000")) for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("3"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def key_text(c: Column) -> Column:
    """Zone-free text of a key column (timestamps keep their microseconds)."""
    return c.cast("string")
