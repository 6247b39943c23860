"""Report labels and locale-aware ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_LABEL = "N/A"


def label(c: Column | str) -> Column:
    """The text, or 'N/A' when NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(NULL_LABEL))


def trimmed(c: Column | str) -> Column:
    """The text without leading or trailing whitespace (any Unicode space); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def name_key(c: Column | str) -> Column:
    """Trimmed and lower-cased text, so spellings that differ only in padding or case match."""
    return F.lower(trimmed(c))


def en_us_keys(c: Column | str) -> list[Column]:
    """Sort keys for en_US order of one text column.

    Letters and digits compare first, ignoring case, accents, spaces and
    punctuation; the full en_US collation then orders strings that are equal
    at that level, so case and punctuation only break ties.
    """
    col = F.col(c) if isinstance(c, str) else c
    letters = F.regexp_replace(col, r"[^\p{L}\p{N}]", "")
    return [F.collate(letters, "en_USA_CI_AI"), F.collate(col, "en_USA")]
