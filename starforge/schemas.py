"""Declared schemas of the raw (bronze), cleaned (silver) and published (gold) tables.

Every column is nullable: the source systems enforce nothing, so neither do we.
Column order matters because CSV feeds bind fields by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

# Longest text the source systems accept in any bronze column.
MAX_TEXT_LENGTH = 50

BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Load order of the six feeds, and where each one is delivered under a source root.
BRONZE_TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cat_g1v2", "erp_cust_az12", "erp_loc_a101",
]
FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}

_STAMP = ("dwh_create_date", TS)

SILVER = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"].fields], _STAMP),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), _STAMP,
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), _STAMP,
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), _STAMP),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), _STAMP),
    "erp_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), _STAMP),
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
        ("birthdate", D), ("create_date", D),
    ),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
        ("cost", I), ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _schema(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
        ("price", I),
    ),
}
GOLD_OBJECTS = ["dim_customers", "dim_products", "fact_sales"]

# Delivered CSV files, one row per physical line as received.
FEED_LINES = _schema(("file_name", S), ("line_no", I), ("line", S), ("received_at", TS))

AUDIT = _schema(
    ("run_id", S), ("layer", S), ("table_name", S), ("rows", L), ("seconds", DoubleType()),
    ("status", S), ("error_class", S), ("sql_state", S), ("message", S),
)

CHANGE_REPORT = _schema(("cst_id", L), ("change", S), ("changed_columns", ArrayType(S)))
KEY_MAP = _schema(("customer_id", L), ("customer_key", L), ("first_run", BooleanType()))
