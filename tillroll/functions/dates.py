"""Date text parsing with explicit layouts, month keys and UTC calendar days.

Every layout is a Spark datetime pattern paired with a regular expression that the whole
(stripped) value must match first.  The expression fixes the digit counts (four-digit
years, one or two digits for month and day) so the parser never guesses; the pattern then
rejects impossible calendar dates such as 30/02/2023.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_text

_Y = "[0-9]{4}"
_MD = "[0-9]{1,2}"
_TIME = " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Order dates: year-month-day, day/month/year, month-day-year; no time of day.
ORDER_DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    ("yyyy-M-d", f"^{_Y}-{_MD}-{_MD}$"),
    ("d/M/yyyy", f"^{_MD}/{_MD}/{_Y}$"),
    ("M-d-yyyy", f"^{_MD}-{_MD}-{_Y}$"),
)

_SIGNUP_BASE: tuple[tuple[str, str], ...] = (
    ("yyyy-M-d", f"{_Y}-{_MD}-{_MD}"),
    ("yyyy/M/d", f"{_Y}/{_MD}/{_MD}"),
    ("M/d/yyyy", f"{_MD}/{_MD}/{_Y}"),
    ("d/M/yyyy", f"{_MD}/{_MD}/{_Y}"),
    ("M-d-yyyy", f"{_MD}-{_MD}-{_Y}"),
    ("d-M-yyyy", f"{_MD}-{_MD}-{_Y}"),
)

# Signup dates: the six layouts above, each also with a time of day as its own layout.
SIGNUP_DATE_LAYOUTS: tuple[tuple[str, str], ...] = tuple(
    (pattern, f"^{regex}$") for pattern, regex in _SIGNUP_BASE
) + tuple((pattern + " HH:mm:ss", f"^{regex}{_TIME}$") for pattern, regex in _SIGNUP_BASE)


def _parse_one(value: Column, layout: tuple[str, str]) -> Column:
    pattern, regex = layout
    if "H" in pattern:
        parsed = F.to_date(F.try_to_timestamp(value, F.lit(pattern)))
    else:
        parsed = F.try_to_date(value, pattern)
    return F.when(value.rlike(regex), parsed)


def parse_date_first_fit(c: Column | str, layouts: Sequence[tuple[str, str]]) -> Column:
    """Date of the first layout the stripped value fits, else null; times are dropped."""
    value = strip_text(c)
    return F.coalesce(*[_parse_one(value, layout) for layout in layouts])


def first_fitting_layout(c: Column | str, layouts: Sequence[tuple[str, str]]) -> Column:
    """Index (0-based) of the first layout the stripped value fits, else null."""
    value = strip_text(c)
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(layouts))):
        expr = F.when(_parse_one(value, layouts[i]).isNotNull(), F.lit(i)).otherwise(expr)
    return expr


def parse_date_with_layout(
    c: Column | str, layout_index: Column, layouts: Sequence[tuple[str, str]]
) -> Column:
    """Parse with the layout chosen by ``layout_index``; values not fitting it are null."""
    value = strip_text(c)
    expr = F.when(layout_index == F.lit(0), _parse_one(value, layouts[0]))
    for i in range(1, len(layouts)):
        expr = expr.when(layout_index == F.lit(i), _parse_one(value, layouts[i]))
    return expr


def parse_order_date(c: Column | str) -> Column:
    """Order date: first of yyyy-M-d, d/M/yyyy, M-d-yyyy the stripped value fits, else null."""
    return parse_date_first_fit(c, ORDER_DATE_LAYOUTS)


def year_month(d: Column | str) -> Column:
    """Date as 'yyyy-MM'; null stays null."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_shape(c: Column | str) -> Column:
    """Stripped text with every ASCII digit replaced by '9'."""
    return F.regexp_replace(strip_text(c), "[0-9]", "9")
