"""Data-quality reports: orphans, fan-out, match rates, coverage, anomalies, repairs, profiles.

They explain where the star schema's numbers come from: which lines lose a
dimension key, which customers and products multiply rows, and how much dirt
the silver rules repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from starforge.functions.cleanse import int_date_problem, match_key, parse_int_date


def _sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def orphan_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines whose product number or customer id matches no dimension row.

    Only the distinct natural keys of the dimensions are needed, so the
    unnumbered dimension rows are used and reduced to their keys first.
    """
    return _sql(sales, f"""
        SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
          s.sls_cust_id AS customer_id, s.sls_order_dt AS order_date, s.sls_sales AS sales_amount,
          p._k IS NULL AS missing_product, c._id IS NULL AS missing_customer
        FROM {{sales}} s
        LEFT JOIN (SELECT DISTINCT {match_key('product_number')} AS _k FROM {{products}}
                   WHERE product_number IS NOT NULL) p ON {match_key('s.sls_prd_key')} = p._k
        LEFT JOIN (SELECT DISTINCT customer_id AS _id FROM {{customers}}
                   WHERE customer_id IS NOT NULL) c ON s.sls_cust_id = c._id
        WHERE p._k IS NULL OR c._id IS NULL""", sales=sales, products=products, customers=customers)


ORPHAN_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
  s.sls_order_dt AS order_date, s.sls_sales AS sales_amount,
  p._k IS NULL AS missing_product, c._id IS NULL AS missing_customer
FROM s_sales s
LEFT JOIN (SELECT DISTINCT upper(rtrim(product_number, ' ')) AS _k FROM dim_p_rows
           WHERE product_number IS NOT NULL) p ON upper(rtrim(s.sls_prd_key, ' ')) = p._k
LEFT JOIN (SELECT DISTINCT customer_id AS _id FROM dim_c_rows) c ON s.sls_cust_id = c._id
WHERE p._k IS NULL OR c._id IS NULL
"""


def _match_counts(df: DataFrame) -> str:
    return f"SELECT {match_key('cid')} AS _k, count(1) AS n FROM {{{df}}} WHERE cid IS NOT NULL GROUP BY 1"


def duplicate_customer_matches(customers: DataFrame, demographics: DataFrame,
                               locations: DataFrame) -> DataFrame:
    """Customers matching more than one ERP demographics or location row, and their dimension rows."""
    return _sql(customers, f"""
        SELECT cst_id, cst_key, demo_matches, loc_matches,
          greatest(demo_matches, 1) * greatest(loc_matches, 1) AS dim_rows
        FROM (SELECT c.cst_id, c.cst_key, coalesce(d.n, 0) AS demo_matches, coalesce(l.n, 0) AS loc_matches
              FROM {{customers}} c
              LEFT JOIN ({_match_counts('demographics')}) d ON {match_key('c.cst_key')} = d._k
              LEFT JOIN ({_match_counts('locations')}) l ON {match_key('c.cst_key')} = l._k)
        WHERE demo_matches > 1 OR loc_matches > 1""",
                customers=customers, demographics=demographics, locations=locations)


DUPLICATE_CUSTOMER_MATCHES_SQL = """
SELECT cst_id, cst_key, demo_matches, loc_matches,
  greatest(demo_matches, 1) * greatest(loc_matches, 1) AS dim_rows
FROM (SELECT c.cst_id, c.cst_key, coalesce(d.n, 0) AS demo_matches, coalesce(l.n, 0) AS loc_matches
      FROM s_cust c
      LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS _k, count(*) AS n FROM s_demo WHERE cid IS NOT NULL GROUP BY 1) d
        ON upper(rtrim(c.cst_key, ' ')) = d._k
      LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS _k, count(*) AS n FROM s_loc WHERE cid IS NOT NULL GROUP BY 1) l
        ON upper(rtrim(c.cst_key, ' ')) = l._k)
WHERE demo_matches > 1 OR loc_matches > 1
"""


def customer_match_rates(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How well each ERP customer source aligns with CRM customers, in both directions."""
    def one(source: str, frame: str) -> str:
        return f"""
          SELECT '{source}' AS source,
            (SELECT count(1) FROM {{customers}}) AS crm_customers,
            (SELECT count(1) FROM {{customers}} c LEFT SEMI JOIN
               (SELECT DISTINCT {match_key('cid')} AS _k FROM {{{frame}}} WHERE cid IS NOT NULL) e
               ON {match_key('c.cst_key')} = e._k) AS crm_matched,
            (SELECT count(1) FROM {{{frame}}}) AS erp_rows,
            (SELECT count(1) FROM {{{frame}}} e LEFT ANTI JOIN
               (SELECT DISTINCT {match_key('cst_key')} AS _k FROM {{customers}} WHERE cst_key IS NOT NULL) c
               ON {match_key('e.cid')} = c._k) AS erp_unmatched"""
    return _sql(customers, f"""
        SELECT source, crm_customers, crm_matched, erp_rows, erp_unmatched,
          CASE WHEN crm_customers = 0 THEN NULL ELSE crm_matched / crm_customers END AS match_rate
        FROM ({one('erp_cust_az12', 'demographics')} UNION ALL {one('erp_loc_a101', 'locations')})""",
                customers=customers, demographics=demographics, locations=locations)


CUSTOMER_MATCH_RATES_SQL = """
, rates AS (
  SELECT 'erp_cust_az12' AS source, (SELECT count(*) FROM s_cust) AS crm_customers,
    (SELECT count(*) FROM s_cust c WHERE EXISTS (SELECT 1 FROM s_demo e
       WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS crm_matched,
    (SELECT count(*) FROM s_demo) AS erp_rows,
    (SELECT count(*) FROM s_demo e WHERE NOT EXISTS (SELECT 1 FROM s_cust c
       WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS erp_unmatched
  UNION ALL
  SELECT 'erp_loc_a101', (SELECT count(*) FROM s_cust),
    (SELECT count(*) FROM s_cust c WHERE EXISTS (SELECT 1 FROM s_loc e
       WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))),
    (SELECT count(*) FROM s_loc),
    (SELECT count(*) FROM s_loc e WHERE NOT EXISTS (SELECT 1 FROM s_cust c
       WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))))
SELECT source, crm_customers, crm_matched, erp_rows, erp_unmatched,
  CASE WHEN crm_customers = 0 THEN NULL ELSE crm_matched / crm_customers END AS match_rate
FROM rates
"""


def category_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids used by products but missing from the category table, and unused categories."""
    return _sql(products, f"""
        WITH p AS (SELECT {match_key('cat_id')} AS k FROM {{products}} WHERE cat_id IS NOT NULL),
             c AS (SELECT DISTINCT {match_key('id')} AS k FROM {{categories}} WHERE id IS NOT NULL)
        SELECT 'product_without_category' AS kind, k AS category_id, count(1) AS versions
        FROM p LEFT ANTI JOIN c ON p.k = c.k GROUP BY k
        UNION ALL
        SELECT 'category_without_product', k, 0L FROM c LEFT ANTI JOIN (SELECT DISTINCT k FROM p) q
          ON c.k = q.k""", products=products, categories=categories)


CATEGORY_COVERAGE_SQL = """
, p AS (SELECT upper(rtrim(cat_id, ' ')) AS k FROM s_prd WHERE cat_id IS NOT NULL),
c AS (SELECT DISTINCT upper(rtrim(id, ' ')) AS k FROM s_cat WHERE id IS NOT NULL)
SELECT 'product_without_category' AS kind, k AS category_id, count(*) AS versions
FROM p WHERE k NOT IN (SELECT k FROM c) GROUP BY k
UNION ALL
SELECT 'category_without_product', k, 0 FROM c WHERE k NOT IN (SELECT k FROM p)
"""


def product_version_anomalies(products: DataFrame) -> DataFrame:
    """Versions with inverted validity, no start, no product number, or several current rows per number."""
    return _sql(products, f"""
        SELECT prd_id, anomaly, prd_key, cat_id FROM (
          SELECT prd_id, prd_key, cat_id, explode(array_compact(array(
            CASE WHEN prd_end_dt < prd_start_dt THEN 'end_before_start' END,
            CASE WHEN prd_start_dt IS NULL THEN 'null_start' END,
            CASE WHEN prd_key IS NULL OR prd_key = '' THEN 'empty_number' END,
            CASE WHEN prd_end_dt IS NULL AND _k IS NOT NULL AND _current > 1 THEN 'multiple_current' END
          ))) AS anomaly
          FROM (SELECT *, count(1) OVER (PARTITION BY prd_end_dt IS NULL, _k) AS _current
                FROM (SELECT *, {match_key('prd_key')} AS _k FROM {{products}})))""", products=products)


PRODUCT_VERSION_ANOMALIES_SQL = """
, cur AS (SELECT upper(rtrim(prd_key, ' ')) AS k FROM s_prd WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1)
SELECT prd_id, 'end_before_start' AS anomaly, prd_key, cat_id FROM s_prd WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT prd_id, 'null_start', prd_key, cat_id FROM s_prd WHERE prd_start_dt IS NULL
UNION ALL SELECT prd_id, 'empty_number', prd_key, cat_id FROM s_prd WHERE prd_key IS NULL OR prd_key = ''
UNION ALL SELECT prd_id, 'multiple_current', prd_key, cat_id FROM s_prd
  WHERE prd_end_dt IS NULL AND upper(rtrim(prd_key, ' ')) IN (SELECT k FROM cur)
"""


def sales_repair_report(raw_sales: DataFrame) -> DataFrame:
    """Order lines affected by each amount, price and quantity problem the silver rules repair."""
    total = "CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))"
    return _sql(raw_sales, f"""
        SELECT stack(7, 'amount_missing', a, 'amount_not_positive', b, 'amount_mismatch', c,
                     'price_missing_or_zero', d, 'price_negative', e, 'price_underivable', f,
                     'quantity_invalid', g) AS (rule, lines)
        FROM (SELECT count_if(sls_sales IS NULL) AS a, count_if(sls_sales <= 0) AS b,
                count_if(sls_sales > 0 AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                         AND sls_sales <> {total}) AS c,
                count_if(sls_price IS NULL OR sls_price = 0) AS d,
                count_if(sls_price < 0) AS e,
                count_if((sls_price IS NULL OR sls_price = 0)
                         AND (sls_sales IS NULL OR sls_quantity IS NULL OR sls_quantity = 0)) AS f,
                count_if(sls_quantity IS NULL OR sls_quantity <= 0) AS g
              FROM {{raw_sales}})""", raw_sales=raw_sales)


SALES_REPAIR_REPORT_SQL = """
WITH x AS (SELECT
  count(*) FILTER (WHERE sls_sales IS NULL) AS a, count(*) FILTER (WHERE sls_sales <= 0) AS b,
  count(*) FILTER (WHERE sls_sales > 0 AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                   AND sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))) AS c,
  count(*) FILTER (WHERE sls_price IS NULL OR sls_price = 0) AS d,
  count(*) FILTER (WHERE sls_price < 0) AS e,
  count(*) FILTER (WHERE (sls_price IS NULL OR sls_price = 0)
                   AND (sls_sales IS NULL OR sls_quantity IS NULL OR sls_quantity = 0)) AS f,
  count(*) FILTER (WHERE sls_quantity IS NULL OR sls_quantity <= 0) AS g
  FROM crm_sales_details)
SELECT 'amount_missing' AS rule, a AS lines FROM x UNION ALL SELECT 'amount_not_positive', b FROM x
UNION ALL SELECT 'amount_mismatch', c FROM x UNION ALL SELECT 'price_missing_or_zero', d FROM x
UNION ALL SELECT 'price_negative', e FROM x UNION ALL SELECT 'price_underivable', f FROM x
UNION ALL SELECT 'quantity_invalid', g FROM x
"""


def invalid_date_report(raw_sales: DataFrame) -> DataFrame:
    """Integer dates that cleaning turns to null or flags, by column and reason."""
    order = parse_int_date("sls_order_dt", strict=False)
    ship = parse_int_date("sls_ship_dt", strict=False)
    return _sql(raw_sales, f"""
        SELECT column_name, reason, count(1) AS rows FROM (
          SELECT stack(4,
            'sls_order_dt', {int_date_problem('sls_order_dt')},
            'sls_ship_dt', {int_date_problem('sls_ship_dt')},
            'sls_due_dt', {int_date_problem('sls_due_dt')},
            'sls_ship_dt', CASE WHEN {ship} < {order} THEN 'before_order' END) AS (column_name, reason)
          FROM {{raw_sales}})
        WHERE reason IS NOT NULL GROUP BY column_name, reason""", raw_sales=raw_sales)


def _duck_problem(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = 0 THEN 'zero' "
            f"WHEN length(CAST({c} AS VARCHAR)) <> 8 THEN 'wrong_length' "
            f"WHEN try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END")


def _duck_date(c: str) -> str:
    return (f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


INVALID_DATE_REPORT_SQL = f"""
SELECT column_name, reason, count(*) AS rows FROM (
  SELECT 'sls_order_dt' AS column_name, {_duck_problem('sls_order_dt')} AS reason FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', {_duck_problem('sls_ship_dt')} FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', {_duck_problem('sls_due_dt')} FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', CASE WHEN {_duck_date('sls_ship_dt')} < {_duck_date('sls_order_dt')}
    THEN 'before_order' END FROM crm_sales_details)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls, distinct values, blank and padded strings and text lengths of every column.

    Every table is unpivoted to (column, value) pairs; one aggregate per value
    (partial before the shuffle, so a hot value costs one row per partition)
    feeds one aggregate per column, which is partial too: a column's values
    never meet in one task.  Values compare exactly: non-text values are
    compared by their text form, which is one-to-one for these types.
    """
    parts, frames, declared = [], {}, []
    for name, df in tables.items():
        declared += [f"('{name}', '{f.name}', {str(isinstance(f.dataType, StringType)).lower()})" for f in df.schema.fields]
        frames[name] = df
        stacked = ", ".join(f"'{f.name}', CAST(`{f.name}` AS STRING)" for f in df.schema.fields)
        parts.append(f"SELECT '{name}' AS table_name, stack({len(df.schema.fields)}, {stacked}) "
                     f"AS (column_name, value) FROM {{{name}}}")
    first = next(iter(tables.values()))
    return _sql(first, f"""
        SELECT d.table_name, d.column_name, coalesce(v.rows, 0L) AS rows, coalesce(v.nulls, 0L) AS nulls,
          coalesce(v.distinct_values, 0L) AS distinct_values,
          CASE WHEN d.is_text THEN coalesce(v.blanks, 0L) END AS blanks,
          CASE WHEN d.is_text THEN coalesce(v.padded, 0L) END AS padded,
          CASE WHEN d.is_text THEN v.max_length END AS max_length
        FROM VALUES {', '.join(declared)} AS d(table_name, column_name, is_text)
        LEFT JOIN (
          SELECT table_name, column_name, sum(n) AS rows, sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS nulls,
            count(value) AS distinct_values, sum(CASE WHEN rtrim(value) = '' THEN n ELSE 0 END) AS blanks,
            sum(CASE WHEN rtrim(value) <> '' AND (startswith(value, ' ') OR endswith(value, ' ')) THEN n ELSE 0 END) AS padded,
            max(char_length(value)) AS max_length
          FROM (SELECT table_name, column_name, value, count(1) AS n
                FROM ({' UNION ALL '.join(parts)}) GROUP BY table_name, column_name, value)
          GROUP BY table_name, column_name) v
        ON v.table_name = d.table_name AND v.column_name = d.column_name""", **frames)


def _duck_profile(table: str, columns: list[tuple[str, bool]]) -> str:
    out = []
    for col, is_text in columns:
        text = (f"count(*) FILTER (WHERE rtrim({col}, ' ') = '')",
                f"count(*) FILTER (WHERE rtrim({col}, ' ') <> '' AND (starts_with({col}, ' ') OR "
                f"ends_with({col}, ' ')))",
                f"CAST(max(length({col})) AS INTEGER)") if is_text else ("NULL", "NULL", "NULL")
        out.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                   f"count(*) - count({col}) AS nulls, count(DISTINCT {col}) AS distinct_values, "
                   f"{text[0]} AS blanks, {text[1]} AS padded, {text[2]} AS max_length FROM {table}")
    return " UNION ALL ".join(out)


def column_profile_sql(schemas: dict) -> str:
    """Reference SQL of :func:`column_profile` for the given declared schemas."""
    return " UNION ALL ".join(
        _duck_profile(t, [(f.name, isinstance(f.dataType, StringType)) for f in s.fields])
        for t, s in schemas.items())


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Order lines stored more than once with every value equal, and how many copies each has."""
    cols = ", ".join(raw_sales.columns)
    return _sql(raw_sales, f"SELECT {cols}, count(1) AS copies FROM {{raw_sales}} GROUP BY {cols} "
                           f"HAVING count(1) > 1", raw_sales=raw_sales)


DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""
