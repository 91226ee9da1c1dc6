"""Order status spellings and their normalised values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_text

# Known spellings (after stripping and lower-casing) and the status each one means.
STATUS_SPELLINGS: Mapping[str, str] = {
    "done": "completed",
    "complete": "completed",
    "completed": "completed",
    "pending": "pending",
    "in_progress": "pending",
    "in progress": "pending",
    "cancelled": "cancelled",
    "canceled": "cancelled",
    "refunded": "refunded",
    "refund": "refunded",
}

# Status given to unknown spellings and to missing statuses.
DEFAULT_STATUS = "pending"


def _spelling(c: Column | str) -> Column:
    return F.lower(strip_text(F.col(c) if isinstance(c, str) else c))


def normalize_status(
    c: Column | str,
    spellings: Mapping[str, str] = STATUS_SPELLINGS,
    default: str = DEFAULT_STATUS,
) -> Column:
    """Strip, lower-case and map a status; unknown spellings and null give ``default``."""
    s = _spelling(c)
    expr = None
    for raw, mapped in spellings.items():
        expr = F.when(s == F.lit(raw), F.lit(mapped)) if expr is None else expr.when(
            s == F.lit(raw), F.lit(mapped)
        )
    return expr.otherwise(F.lit(default))


def is_known_status(c: Column | str, spellings: Mapping[str, str] = STATUS_SPELLINGS) -> Column:
    """True when the stripped, lower-cased text is a known spelling; false for null."""
    return F.coalesce(_spelling(c).isin(list(spellings)), F.lit(False))
