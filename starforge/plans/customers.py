"""Customer record history: the newest raw record per customer and type-2 attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.operators.dedup import latest_per_key
from starforge.plans.silver import clean_customer_sql


def latest_customer_record(raw: DataFrame) -> DataFrame:
    """The newest whole raw record per customer id, values untouched."""
    return latest_per_key(raw, "cst_id", "cst_create_date")


LATEST_CUSTOMER_RECORD_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
        cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per customer version (id and record date) with validity dates and a current flag.

    Records of one customer on one date collapse to the one whose other columns
    sort first (a partial aggregate, so repeated records are combined before the
    shuffle); each version is valid until the day before the next one.
    """
    others = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    packed = ", ".join(others)
    picked = ", ".join(f"_v.{c} AS {c}" for c in others)
    return raw.sparkSession.sql(
        f"""SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
              cst_create_date AS valid_from,
              date_sub(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date), 1)
                AS valid_to,
              lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
            FROM (SELECT {clean_customer_sql()} FROM (
                    SELECT cst_id, cst_create_date, {picked} FROM (
                      SELECT cst_id, cst_create_date, min(struct({packed})) AS _v FROM {{raw}}
                      WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
                      GROUP BY cst_id, cst_create_date)))""", raw=raw)


CUSTOMER_HISTORY_SQL = """
, versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) WHERE rn = 1)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Maried' ELSE 'n\\a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n\\a' END AS cst_gndr,
  cst_create_date AS valid_from,
  CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS DATE) AS valid_to,
  lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM versions
"""
