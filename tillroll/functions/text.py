"""Text normalisation: null-like tokens, outer white space, emails and regions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that CSV readers conventionally treat as missing.  Matching is exact:
# case and padding matter, so " NA" or "none" stay text.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# White space as Python's str.strip() sees it: ASCII tab to carriage return, the separators
# 0x1C-0x1F, space, next line, no-break space, ogham space, the spaces U+2000-U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Regular expression of outer white space, for tests of whole values that are not stripped yet.
PADDING = f"[{WHITESPACE}]*+"

# Columns written by the loader rather than by the shop system; never tokenised.
LOAD_COLUMNS = ("source_file", "line_number", "loaded_at")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the text equals one of the null tokens exactly (null stays null)."""
    return _col(c).isin(list(tokens))


def null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The value, or null when it is a null token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def apply_null_tokens(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Turn null tokens into nulls in the given text columns.

    By default every string column except the loader's ``source_file`` is treated.
    One projection; the row count never changes.
    """
    tokens = list(tokens)
    if columns is None:
        columns = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in LOAD_COLUMNS
        ]
    targets = set(columns)
    return df.select(
        *[
            null_token(F.col(name), tokens).alias(name) if name in targets else F.col(name)
            for name in df.columns
        ]
    )


def strip_text(c: Column | str) -> Column:
    """Remove outer white space (Unicode spaces, tabs, newlines); inner text and case kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for non-null text made only of white space (including the empty string)."""
    return strip_text(c) == F.lit("")


def default_region(c: Column | str, default: str = "Unknown") -> Column:
    """Stripped region; null or the text 'nan' become ``default``, a blank stays ''."""
    s = strip_text(c)
    return F.when(s.isNull() | (s == F.lit("nan")), F.lit(default)).otherwise(s)


def normalize_email(c: Column | str) -> Column:
    """Stripped and lower-cased email."""
    return F.lower(strip_text(c))


def email_is_valid(email: Column | str, require_dot: bool = False) -> Column:
    """An address is valid when it contains '@' (and a dot if asked); never null."""
    e = _col(email)
    test = e.contains("@")
    if require_dot:
        test = test & e.contains(".")
    return F.coalesce(test, F.lit(False))
