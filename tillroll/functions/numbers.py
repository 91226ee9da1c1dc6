"""Amount parsing: finite decimal numbers only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import PADDING, strip_text

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
AMOUNT_PATTERN = rf"^{PADDING}[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{PADDING}$"


def amount_is_number(c: Column | str) -> Column:
    """True when the stripped text is a finite decimal number; false for null."""
    return parse_amount(c).isNotNull()


def parse_amount(c: Column | str) -> Column:
    """Amount as double: a finite decimal number with outer spaces allowed, else null.

    Thousands separators, currency signs, hex, 'NaN', 'inf' and suffixes such as '12d'
    are rejected; values too large for a double are null.
    """
    text = F.col(c) if isinstance(c, str) else c
    number = F.when(text.rlike(AMOUNT_PATTERN), strip_text(text).try_cast("double"))
    # A finite number's remainder by infinity is the number itself; infinity's is NaN.  A comparison
    # with infinity would have each amount parsed twice.
    return F.nanvl(number % F.lit(float("inf")), F.lit(None).cast("double"))
