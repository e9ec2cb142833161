"""Silver layer: one cleaned table per bronze table, each row stamped with the load time.

Every transform is a pure ``DataFrame -> DataFrame`` function.  Only customers
shuffle (one row per customer id) and products (validity windows per raw key);
the other four are single projections that stay inside one scan stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from starforge.functions import cleanse as rules
from starforge.operators.dedup import latest_per_key
from starforge.operators.succession import with_next_start
from starforge.schemas import SILVER

DEFAULT_RUN_TS = dt.datetime(2026, 1, 1)


def stamp(run_ts: dt.datetime) -> str:
    """The load time as a SQL ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ'{run_ts.isoformat(sep=' ')}'"


def clean_customer_sql() -> str:
    """Trimmed names and decoded codes; id, number and date pass through."""
    return ", ".join([
        "cst_id", "cst_key",
        f"{rules.trim_spaces('cst_firstname')} AS cst_firstname",
        f"{rules.trim_spaces('cst_lastname')} AS cst_lastname",
        f"{rules.decode('cst_marital_status', rules.MARITAL_STATUS, rules.CRM_UNKNOWN)} AS cst_marital_status",
        f"{rules.decode('cst_gndr', rules.CRM_GENDER, rules.CRM_UNKNOWN)} AS cst_gndr",
        "cst_create_date",
    ])


def silver_crm_cust_info(bronze: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Drop rows without id, keep the newest record per id, trim names, decode codes."""
    latest = latest_per_key(bronze, "cst_id", "cst_create_date")
    return bronze.sparkSession.sql(
        f"SELECT {clean_customer_sql()}, {stamp(run_ts)} AS dwh_create_date FROM {{latest}}", latest=latest)


def silver_crm_sales_details(bronze: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS,
                             strict_dates: bool = True) -> DataFrame:
    """Integer dates to dates; amount and unit price repaired from the raw values.

    Both repairs read the raw amount, quantity and price, so they are computed
    side by side in one projection: chaining them would feed one into the other.
    No shuffle: the whole transform runs inside the scan stage.
    """
    raw = ("sls_sales", "sls_quantity", "sls_price")
    dates = ", ".join(f"{rules.parse_int_date(c, strict_dates)} AS {c}"
                      for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    return bronze.sparkSession.sql(
        f"""SELECT sls_ord_num, sls_prd_key, sls_cust_id, {dates},
              {rules.repair_sales_amount(*raw)} AS sls_sales,
              sls_quantity,
              {rules.repair_unit_price(*raw)} AS sls_price,
              {stamp(run_ts)} AS dwh_create_date
            FROM {{bronze}}""", bronze=bronze)


# Order of a product's versions: start first, then id, then the other raw columns.
PRODUCT_VERSION_ORDER = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def clean_product_sql() -> str:
    """Silver columns of a raw product version and the start of the next one (``next_start``), without the load time."""
    return f"""prd_id, {rules.derive_category_id('prd_key')} AS cat_id, {rules.derive_product_number('prd_key')} AS prd_key, prd_nm,
      coalesce(prd_cost, 0) AS prd_cost, {rules.decode('prd_line', rules.PRODUCT_LINE, rules.UNKNOWN)} AS prd_line,
      CAST(prd_start_dt AS DATE) AS prd_start_dt, date_sub(CAST(next_start AS DATE), 1) AS prd_end_dt"""


def silver_crm_prd_info(bronze: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Split the composite key, default cost, decode line, rebuild end dates.

    Versions are grouped by the raw composite key and each one ends the day
    before the next one starts; the end date sent by the CRM is ignored.  The
    next start comes from the raw key and start, before they are rewritten.
    """
    followed = with_next_start(bronze, "prd_key", "prd_start_dt", PRODUCT_VERSION_ORDER[1:])
    return bronze.sparkSession.sql(
        f"SELECT {clean_product_sql()}, {stamp(run_ts)} AS dwh_create_date FROM {{rows}}", rows=followed)


def silver_erp_cust_az12(bronze: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Strip the NAS id prefix, null out birth dates after the load date, decode gender."""
    return bronze.sparkSession.sql(
        f"""SELECT {rules.strip_id_prefix('cid')} AS cid,
              {rules.null_future_dates('bdate', run_ts.date())} AS bdate,
              {rules.decode('gen', rules.ERP_GENDER, rules.UNKNOWN, rules.lower_trim)} AS gen,
              {stamp(run_ts)} AS dwh_create_date
            FROM {{bronze}}""", bronze=bronze)


def silver_erp_loc_a101(bronze: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Remove hyphens from customer ids and standardise country codes to names."""
    return bronze.sparkSession.sql(
        f"""SELECT {rules.strip_id_separators('cid')} AS cid,
              {rules.standardize_country('cntry')} AS cntry,
              {stamp(run_ts)} AS dwh_create_date
            FROM {{bronze}}""", bronze=bronze)


def silver_erp_cat_g1v2(bronze: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Categories copied unchanged, plus the load time."""
    return bronze.sparkSession.sql(
        f"SELECT id, cat, subcat, maintenance, {stamp(run_ts)} AS dwh_create_date FROM {{bronze}}",
        bronze=bronze)


TRANSFORMS = {
    "crm_cust_info": silver_crm_cust_info,
    "crm_prd_info": silver_crm_prd_info,
    "crm_sales_details": silver_crm_sales_details,
    "erp_cust_az12": silver_erp_cust_az12,
    "erp_loc_a101": silver_erp_loc_a101,
    "erp_cat_g1v2": silver_erp_cat_g1v2,
}


def build_silver(bronze: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables."""
    return {name: fn(bronze[name], run_ts) for name, fn in TRANSFORMS.items()}


SILVER_SCHEMAS = SILVER


# DuckDB SQL stating the silver rules over the raw tables (registered under
# their own names), with run_ts 2026-01-01.  Reports compose their reference
# SQL from these common table expressions; {src} is the raw input.
SILVER_CTE_TEMPLATES = {
    "crm_cust_info": r"""
{name} AS (
  SELECT cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Maried' ELSE 'n\a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n\a' END AS cst_gndr,
    cst_create_date, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM {src} WHERE cst_id IS NOT NULL) t
  WHERE rn = 1)""",
    "crm_sales_details": r"""
{name} AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
         ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
         ELSE CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
         ELSE CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price = 0
           THEN CAST(trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) AS INTEGER)
         WHEN sls_price < 0 THEN abs(sls_price) ELSE sls_price END AS sls_price,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {src})""",
    "crm_prd_info": r"""
{name} AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
    substr(prd_key, 7) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Raod'
      WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(next_start AS DATE) - 1 AS prd_end_dt,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST,
      prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
      prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS next_start
    FROM {src}) t)""",
    "erp_cust_az12": r"""
{name} AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
    CASE WHEN lower(trim(gen, ' ')) IN ('f', 'female') THEN 'Female'
         WHEN lower(trim(gen, ' ')) IN ('m', 'male') THEN 'Male' ELSE 'n/a' END AS gen,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {src})""",
    "erp_loc_a101": r"""
{name} AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
         WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
         WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
         ELSE trim(cntry, ' ') END AS cntry,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {src})""",
    "erp_cat_g1v2": r"""
{name} AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {src})""",
}


def silver_cte(table: str, source: str | None = None, name: str | None = None) -> str:
    """The reference SQL common table expression of one silver table."""
    default = {"crm_cust_info": "s_cust", "crm_sales_details": "s_sales", "crm_prd_info": "s_prd",
               "erp_cust_az12": "s_demo", "erp_loc_a101": "s_loc", "erp_cat_g1v2": "s_cat"}[table]
    return SILVER_CTE_TEMPLATES[table].replace("{src}", source or table).replace("{name}", name or default)


def silver_sql_over(**sources: str) -> str:
    """All six silver expressions, reading each raw table from ``sources`` when given."""
    return ",\n".join(silver_cte(t, sources.get(t)) for t in SILVER_CTE_TEMPLATES) + "\n"


SILVER_SQL = silver_sql_over()

SILVER_CRM_CUST_INFO_SQL = "WITH " + SILVER_SQL + "SELECT * FROM s_cust"
SILVER_CRM_SALES_DETAILS_SQL = "WITH " + SILVER_SQL + "SELECT * FROM s_sales"
SILVER_CRM_PRD_INFO_SQL = "WITH " + SILVER_SQL + "SELECT * FROM s_prd"
SILVER_ERP_CUST_AZ12_SQL = "WITH " + SILVER_SQL + "SELECT * FROM s_demo"
SILVER_ERP_LOC_A101_SQL = "WITH " + SILVER_SQL + "SELECT * FROM s_loc"
SILVER_ERP_CAT_G1V2_SQL = "WITH " + SILVER_SQL + "SELECT * FROM s_cat"
