"""Column expressions shared by every job."""

from tillroll.functions.text import (
    NULL_TOKENS,
    apply_null_tokens,
    default_region,
    email_is_valid,
    is_blank,
    is_null_token,
    normalize_email,
    strip_text,
)
from tillroll.functions.dates import (
    ORDER_DATE_LAYOUTS,
    SIGNUP_DATE_LAYOUTS,
    first_fitting_layout,
    parse_date_first_fit,
    parse_date_with_layout,
    parse_order_date,
    date_shape,
    utc_date,
    year_month,
)
from tillroll.functions.numbers import amount_is_number, parse_amount
from tillroll.functions.status import (
    DEFAULT_STATUS,
    STATUS_SPELLINGS,
    is_known_status,
    normalize_status,
)

__all__ = [
    "NULL_TOKENS",
    "apply_null_tokens",
    "default_region",
    "email_is_valid",
    "is_blank",
    "is_null_token",
    "normalize_email",
    "strip_text",
    "ORDER_DATE_LAYOUTS",
    "SIGNUP_DATE_LAYOUTS",
    "first_fitting_layout",
    "parse_date_first_fit",
    "parse_date_with_layout",
    "parse_order_date",
    "date_shape",
    "utc_date",
    "year_month",
    "amount_is_number",
    "parse_amount",
    "DEFAULT_STATUS",
    "STATUS_SPELLINGS",
    "is_known_status",
    "normalize_status",
]
