"""DuckDB SQL building blocks that restate the cleaning rules independently of Spark.

The query modules compose these into reference SQL over views named ``order_records``,
``customer_records`` and ``product_catalog``; the tests run that SQL with DuckDB and
compare its rows with the Spark results.
"""

from __future__ import annotations

from tillroll.functions.status import STATUS_SPELLINGS
from tillroll.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Python's str.strip() white space, spelled out for RE2.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def blank(c: str) -> str:
    return f"regexp_full_match({c}, '{_WS}*')"


def _date(s: str, regex: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_full_match({s}, '{regex}') THEN CAST(try_strptime({s}, '{fmt}') AS DATE) END)"


_Y = "[0-9]{4}"
_MD = "[0-9]{1,2}"
_T = " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def order_date(c: str) -> str:
    s = strip(c)
    return (
        "coalesce("
        + _date(s, f"{_Y}-{_MD}-{_MD}", "%Y-%m-%d")
        + ", "
        + _date(s, f"{_MD}/{_MD}/{_Y}", "%d/%m/%Y")
        + ", "
        + _date(s, f"{_MD}-{_MD}-{_Y}", "%m-%d-%Y")
        + ")"
    )


_SIGNUP = [
    (f"{_Y}-{_MD}-{_MD}", "%Y-%m-%d"),
    (f"{_Y}/{_MD}/{_MD}", "%Y/%m/%d"),
    (f"{_MD}/{_MD}/{_Y}", "%m/%d/%Y"),
    (f"{_MD}/{_MD}/{_Y}", "%d/%m/%Y"),
    (f"{_MD}-{_MD}-{_Y}", "%m-%d-%Y"),
    (f"{_MD}-{_MD}-{_Y}", "%d-%m-%Y"),
]
SIGNUP_LAYOUTS_SQL = _SIGNUP + [(r + _T, f + " %H:%M:%S") for r, f in _SIGNUP]


def signup_layout_index(c: str) -> str:
    s = strip(c)
    whens = " ".join(
        f"WHEN {_date(s, r, f)} IS NOT NULL THEN {i}" for i, (r, f) in enumerate(SIGNUP_LAYOUTS_SQL)
    )
    return f"(CASE {whens} END)"


def signup_parse_with(c: str, idx: str) -> str:
    s = strip(c)
    whens = " ".join(f"WHEN {idx} = {i} THEN {_date(s, r, f)}" for i, (r, f) in enumerate(SIGNUP_LAYOUTS_SQL))
    first_fit = "coalesce(" + ", ".join(_date(s, r, f) for r, f in SIGNUP_LAYOUTS_SQL) + ")"
    return f"(CASE WHEN {idx} IS NULL THEN {first_fit} ELSE (CASE {whens} END) END)"


def amount(c: str) -> str:
    s = strip(c)
    num = (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({s} AS DOUBLE) END)"
    )
    return f"(CASE WHEN isfinite({num}) THEN {num} END)"


def status(c: str) -> str:
    s = f"lower({strip(c)})"
    whens = " ".join(f"WHEN {s} = '{k}' THEN '{v}'" for k, v in STATUS_SPELLINGS.items())
    return f"(CASE {whens} ELSE 'pending' END)"


def known_status(c: str) -> str:
    keys = ", ".join(f"'{k}'" for k in STATUS_SPELLINGS)
    return f"coalesce(lower({strip(c)}) IN ({keys}), false)"


ORDER_TOKENS_CTE = f"""order_tok AS (
  SELECT {tok('order_id')} AS order_id, {tok('customer_id')} AS customer_id, {tok('product')} AS product,
         {tok('amount')} AS amount, {tok('order_date')} AS order_date, {tok('status')} AS status,
         source_file, line_number, loaded_at
  FROM order_records)"""

CUSTOMER_TOKENS_CTE = f"""cust_tok AS (
  SELECT {tok('customer_id')} AS customer_id, {tok('name')} AS name, {tok('email')} AS email,
         {tok('region')} AS region, {tok('signup_date')} AS signup_date,
         source_file, line_number, loaded_at
  FROM customer_records)"""

# Kept order rows, parsed, before filling.
ORDER_PARSED_CTE = f"""{ORDER_TOKENS_CTE},
order_parsed AS (
  SELECT order_id, customer_id, product, {amount('amount')} AS amount, {order_date('order_date')} AS order_date,
         status, source_file, line_number, loaded_at
  FROM order_tok WHERE NOT (order_id IS NULL AND customer_id IS NULL))"""

CLEAN_ORDERS_CTE = f"""{ORDER_PARSED_CTE},
product_median AS (
  SELECT product, median(amount) AS med FROM order_parsed WHERE product IS NOT NULL AND amount IS NOT NULL GROUP BY product),
global_median AS (SELECT median(amount) AS med FROM order_parsed),
clean_orders AS (
  SELECT o.order_id, o.customer_id, o.product,
         coalesce(o.amount, pm.med, (SELECT med FROM global_median)) AS amount,
         o.order_date, {status('o.status')} AS status, strftime(o.order_date, '%Y-%m') AS order_year_month,
         o.source_file, o.line_number, o.loaded_at
  FROM order_parsed o LEFT JOIN product_median pm ON o.product = pm.product)"""

CLEAN_CUSTOMERS_CTE = f"""{CUSTOMER_TOKENS_CTE},
signup_layout AS (
  SELECT first({signup_layout_index('signup_date')} ORDER BY loaded_at, source_file, line_number) AS idx
  FROM cust_tok WHERE signup_date IS NOT NULL),
cust_norm AS (
  SELECT customer_id, {strip('name')} AS name, lower({strip('email')}) AS email,
         CASE WHEN {strip('region')} IS NULL OR {strip('region')} = 'nan' THEN 'Unknown' ELSE {strip('region')} END AS region,
         {signup_parse_with('signup_date', '(SELECT idx FROM signup_layout)')} AS signup_date,
         source_file, line_number, loaded_at
  FROM cust_tok),
clean_customers AS (
  SELECT customer_id, name, email, region, signup_date, coalesce(contains(email, '@'), false) AS is_valid_email,
         source_file, line_number, loaded_at
  FROM cust_norm
  QUALIFY row_number() OVER (PARTITION BY customer_id
          ORDER BY signup_date DESC NULLS FIRST, loaded_at DESC, source_file DESC, line_number DESC) = 1)"""

# Enriched orders: clean tables with null tokens applied again, two left lookups.
ENRICH_CTE = f"""{CLEAN_ORDERS_CTE},
{CLEAN_CUSTOMERS_CTE},
co AS (
  SELECT {tok('order_id')} AS order_id, {tok('customer_id')} AS customer_id, {tok('product')} AS product, amount,
         order_date, status, order_year_month, source_file, line_number
  FROM clean_orders),
cc AS (
  SELECT {tok('customer_id')} AS customer_id, {tok('name')} AS name, {tok('email')} AS email,
         {tok('region')} AS region, signup_date, is_valid_email
  FROM clean_customers),
enriched AS (
  SELECT co.*, cc.name, cc.email, cc.region, cc.signup_date, cc.is_valid_email,
         p.product_id, p.product_name, p.category, p.unit_price
  FROM co LEFT JOIN cc ON co.customer_id IS NOT DISTINCT FROM cc.customer_id
          LEFT JOIN product_catalog p ON co.product = p.product_name),
completed AS (SELECT * FROM enriched WHERE status = 'completed')"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"
