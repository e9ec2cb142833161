"""Bronze to gold on a few hand-made rows whose expected results were worked out by hand.

The rows include a customer with two versions, a null id, a null create date,
a future birth date, padded and lower-case codes, a product with two versions,
a product without category, an orphan sale, a zero price and a wrong-length date.
"""

import datetime as dt

from starforge.plans import gold, silver
from starforge.schemas import BRONZE

D = dt.date.fromisoformat


def T(text):
    return dt.datetime.fromisoformat(text)


BRONZE_ROWS = {
    "crm_cust_info": [
        (1, "CU1", "Old", "Row", "S", "M", D("2020-01-01")),
        (1, "CU1", " Ada ", "Reed ", "m", "F", D("2021-01-01")),
        (2, "CU2", "Bo", "Lund", "S", None, D("2020-06-01")),
        (2, "CU2", "No", "Date", "M", "F", None),
        (5, "CU5", "Cy", "Moor", None, "x", D("2020-07-01")),
        (None, "CU9", "No", "Id", "S", "F", D("2020-01-01")),
    ],
    "erp_cust_az12": [("NASCU1", D("1980-05-05"), "Male"), ("CU2", D("2999-01-01"), " m ")],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2 ", " ")],
    "erp_cat_g1v2": [("AB_CD", "Gear", "Lamps", "Yes")],
    "crm_prd_info": [
        (10, "AB-CD-P-1", "Lamp v1", 5, "R", T("2020-01-01 00:00:00"), T("2019-01-01 00:00:00")),
        (11, "AB-CD-P-1", "Lamp v2", 6, "R ", T("2021-03-01 08:00:00"), T("2022-01-01 00:00:00")),
        (12, "ZZ-ZZ-P-2", "Bell", None, None, T("2020-05-01 00:00:00"), None),
    ],
    "crm_sales_details": [
        ("SO1", "P-1", 1, 20200601, 20200605, 20200610, 20, 2, 10),
        ("SO1", "P-2", 1, 0, 20200605, 20200610, None, 3, -4),
        ("SO2", "P-9", 5, 20210401, 5489, 20210410, 7, 2, None),
        ("SO3", "P-1", 99, 20210501, 20210505, None, 50, 2, 0),
    ],
}

EXPECTED = {
    "dim_customers": [
        (1, 1, "CU1", "Ada", "Reed", "Germany", "Maried", "Female", D("1980-05-05"), D("2021-01-01")),
        (2, 2, "CU2", "Bo", "Lund", "n/a", "Single", "Male", None, D("2020-06-01")),
        (3, 5, "CU5", "Cy", "Moor", None, "n\\a", "n/a", None, D("2020-07-01")),
    ],
    "dim_products": [
        (1, 12, "P-2", "Bell", "ZZ_ZZ", None, None, None, 0, "n/a", D("2020-05-01")),
        (2, 11, "P-1", "Lamp v2", "AB_CD", "Gear", "Lamps", "Yes", 6, "Raod", D("2021-03-01")),
    ],
    "fact_sales": [
        ("SO1", 2, 1, D("2020-06-01"), D("2020-06-05"), D("2020-06-10"), 20, 2, 10),
        ("SO1", 1, 1, None, D("2020-06-05"), D("2020-06-10"), 12, 3, 4),
        ("SO2", None, 3, D("2021-04-01"), None, D("2021-04-10"), 7, 2, 3),
        ("SO3", 2, None, D("2021-05-01"), D("2021-05-05"), None, 0, 2, 25),
    ],
}


def build(spark, rows):
    bronze = {name: spark.createDataFrame(data, BRONZE[name]) for name, data in rows.items()}
    return gold.build_gold(silver.build_silver(bronze, dt.datetime(2026, 1, 1)))


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_golden_star(spark):
    out = build(spark, BRONZE_ROWS)
    for name, rows in EXPECTED.items():
        assert as_set(out[name]) == sorted(rows, key=repr), name


def test_product_end_dates(spark):
    bronze = spark.createDataFrame(BRONZE_ROWS["crm_prd_info"], BRONZE["crm_prd_info"])
    ends = {r.prd_id: r.prd_end_dt for r in silver.silver_crm_prd_info(bronze).collect()}
    assert ends == {10: D("2021-02-28"), 11: None, 12: None}


def test_product_under_two_prefixes_fans_out(spark):
    rows = dict(BRONZE_ROWS)
    rows["crm_prd_info"] = rows["crm_prd_info"] + [
        (13, "XY-XY-P-1", "Lamp twin", 1, "M", T("2022-01-01 00:00:00"), None)]
    out = build(spark, rows)
    assert out["dim_products"].count() == 3
    assert out["fact_sales"].count() == 6


def test_repeated_demographics_fan_out(spark):
    rows = dict(BRONZE_ROWS)
    rows["erp_cust_az12"] = rows["erp_cust_az12"] + [("CU1", None, "F")]
    out = build(spark, rows)
    assert out["dim_customers"].count() == 4
    assert out["fact_sales"].count() == 6


def test_same_day_versions_and_ties_are_deterministic(spark):
    # Two customer rows with the same id and date: the winner is the row whose
    # other columns sort first, whatever the partitioning.
    rows = [(7, "CU7", "Zed", "A", "S", "F", D("2020-01-01")),
            (7, "CU7", "Amy", "B", "M", "M", D("2020-01-01"))]
    for parts in (1, 3):
        bronze = spark.createDataFrame(rows, BRONZE["crm_cust_info"]).repartition(parts)
        got = silver.silver_crm_cust_info(bronze).collect()
        assert [(r.cst_firstname, r.cst_gndr) for r in got] == [("Amy", "Male")]
    # Two versions starting at the same instant: the lower id ends the day before it starts.
    prd = [(1, "AB-CD-P-1", "a", 1, "M", T("2020-01-01 00:00:00"), None),
           (2, "AB-CD-P-1", "b", 1, "M", T("2020-01-01 00:00:00"), None)]
    got = silver.silver_crm_prd_info(spark.createDataFrame(prd, BRONZE["crm_prd_info"])).collect()
    assert {r.prd_id: r.prd_end_dt for r in got} == {1: D("2019-12-31"), 2: None}
