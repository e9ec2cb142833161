"""Cleansing rules for the silver layer, as Spark SQL expressions.

Each rule takes the SQL text of its input column(s) and returns the SQL text of
the result, so one rule serves ``selectExpr``, ``spark.sql`` and ``F.expr``
alike, and a whole projection is parsed by Spark in one call.  Nothing here
names a table.  All rules are built-in expressions that run inside whole-stage
code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label mappings of the source systems, keyed by the normalised code.  The
# misspellings 'Maried' and 'Raod' and the unknown marker 'n\a' (with a
# backslash) are what the warehouse has always published; callers that want
# corrected labels pass their own mapping.
MARITAL_STATUS = {"S": "Single", "M": "Maried"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Raod", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"f": "Female", "female": "Female", "m": "Male", "male": "Male"}
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}
CRM_UNKNOWN = "n\\a"
UNKNOWN = "n/a"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def quote(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (backslashes included)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_spaces(c: str) -> str:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return f"trim({c})"


def upper_trim(c: str) -> str:
    return f"upper(trim({c}))"


def lower_trim(c: str) -> str:
    """Normalisation of the ERP codes: trimmed of spaces and lower-cased."""
    return f"lower(trim({c}))"


def match_key(c: str) -> str:
    """Join key under the source systems' collation: case-blind, trailing spaces ignored."""
    return f"upper(rtrim({c}))"


def decode(c: str, mapping: Mapping[str, str], default: str, normalize=upper_trim,
           default_is_sql: bool = False) -> str:
    """Map a code to its label after normalising it; anything unmapped or null gets ``default``."""
    branches = " ".join(f"WHEN {quote(code)} THEN {quote(label)}" for code, label in mapping.items())
    other = default if default_is_sql else quote(default)
    return f"CASE {normalize(c)} {branches} ELSE {other} END"


def standardize_country(c: str, mapping: Mapping[str, str] = COUNTRY_NAMES) -> str:
    """Country codes to names; blank or null is 'n/a'; any other value is kept, trimmed."""
    fallback = f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN {quote(UNKNOWN)} ELSE trim({c}) END"
    return decode(c, mapping, fallback, default_is_sql=True)


def resolve_gender(crm: str, erp: str) -> str:
    """The CRM gender wins when it is known; else the ERP value; else 'n/a'."""
    return f"CASE WHEN {crm} IN ('Female', 'Male') THEN {crm} ELSE coalesce({erp}, {quote(UNKNOWN)}) END"


def parse_int_date(c: str, strict: bool = True) -> str:
    """A yyyyMMdd integer as a date.

    Null, 0 or a value whose decimal text (minus sign included) is not exactly 8
    characters gives null.  An 8-character value that is no calendar date fails
    the job when ``strict`` (the historical behaviour) and gives null otherwise.
    """
    text = f"CAST({c} AS STRING)"
    parsed = f"try_to_date({text}, 'yyyyMMdd')"
    if strict:
        parsed = (f"coalesce({parsed}, CAST(raise_error(concat('not a yyyyMMdd date: ', {text})) AS DATE))")
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> 0 AND length({text}) = 8 THEN {parsed} END"


def int_date_problem(c: str) -> str:
    """Why an integer date does not become a date: null, zero, wrong_length, not_a_date; else null."""
    text = f"CAST({c} AS STRING)"
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = 0 THEN 'zero' "
            f"WHEN length({text}) <> 8 THEN 'wrong_length' "
            f"WHEN try_to_date({text}, 'yyyyMMdd') IS NULL THEN 'not_a_date' END")


def line_total(qty: str, price: str) -> str:
    """quantity * |price| as an int, failing the job on overflow whatever the ANSI setting."""
    wide = f"(CAST({qty} AS BIGINT) * abs(CAST({price} AS BIGINT)))"
    return (f"CASE WHEN {wide} > {INT_MAX} OR {wide} < {INT_MIN} THEN "
            f"CAST(raise_error(concat('integer overflow in quantity * price: ', CAST({wide} AS STRING))) AS INT) "
            f"ELSE CAST({wide} AS INT) END")


def repair_sales_amount(sales: str, qty: str, price: str) -> str:
    """Replace a missing, non-positive or inconsistent amount with quantity * |price|.

    A comparison with null counts as false, so an amount is kept when the
    product is unknown.  Reads the raw price, never a repaired one.
    """
    total = line_total(qty, price)
    return f"CASE WHEN {sales} IS NULL OR {sales} <= 0 OR {sales} <> {total} THEN {total} ELSE {sales} END"


def repair_unit_price(sales: str, qty: str, price: str) -> str:
    """A missing or zero price is derived as raw amount / quantity, truncated toward zero;
    a negative price becomes its absolute value."""
    return (f"CASE WHEN {price} IS NULL OR {price} = 0 THEN CAST({sales} div nullif({qty}, 0) AS INT) "
            f"WHEN {price} < 0 THEN abs({price}) ELSE {price} END")


def derive_category_id(prd_key: str) -> str:
    """First five characters of the composite product key, hyphens turned into underscores."""
    return f"translate(substring({prd_key}, 1, 5), '-', '_')"


def derive_product_number(prd_key: str) -> str:
    """The composite product key from character 7 on; '' when the key is shorter."""
    return f"substring({prd_key}, 7, length({prd_key}))"


def strip_id_prefix(cid: str, prefix: str = "NAS") -> str:
    """Remove one leading prefix, matched in any letter case."""
    n = len(prefix)
    return (f"CASE WHEN upper(substring({cid}, 1, {n})) = {quote(prefix.upper())} "
            f"THEN substring({cid}, {n + 1}, length({cid})) ELSE {cid} END")


def null_future_dates(c: str, as_of) -> str:
    """Null out dates after ``as_of``; ``as_of`` itself and any past date are kept."""
    return f"CASE WHEN {c} <= DATE'{as_of.isoformat()}' THEN {c} END"


def strip_id_separators(cid: str) -> str:
    """Remove every hyphen; case and blanks are untouched."""
    return f"translate({cid}, '-', '')"


def column(sql: str) -> Column:
    """Any rule above as a DataFrame Column."""
    return F.expr(sql)
