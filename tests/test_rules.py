"""Each cleansing rule on hand-picked values, including nulls, blanks, case and bounds."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from starforge.functions import cleanse as r


def evaluate(spark, sql_expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [row[0] for row in df.selectExpr(sql_expr).collect()]


CASES = [
    (r.trim_spaces("x"), "string", [" Ada ", "A  B", "\tAda", "  ", None], ["Ada", "A  B", "\tAda", "", None]),
    (r.decode("x", r.MARITAL_STATUS, r.CRM_UNKNOWN), "string",
     ["S", " m ", "Single", "", None], ["Single", "Maried", "n\\a", "n\\a", "n\\a"]),
    (r.decode("x", r.CRM_GENDER, r.CRM_UNKNOWN), "string",
     [" f", "M", "Female", None], ["Female", "Male", "n\\a", "n\\a"]),
    (r.derive_category_id("x"), "string", ["AB-CD-P-100", "AB-", None], ["AB_CD", "AB_", None]),
    (r.derive_product_number("x"), "string",
     ["AB-CD-P-100", "AB-CD-P ", "AB-CD", None], ["P-100", "P ", "", None]),
    (r.decode("x", r.PRODUCT_LINE, r.UNKNOWN), "string",
     ["M", "r ", "S", "T", "X", None], ["Mountain", "Raod", "Other Sales", "Touring", "n/a", "n/a"]),
    (r.strip_id_prefix("x"), "string",
     ["NASCU1", "NASNAS1", " NAS1", "NAS", "nasCU1", None], ["CU1", "NAS1", " NAS1", "", "CU1", None]),
    (r.decode("x", r.ERP_GENDER, r.UNKNOWN, r.lower_trim), "string",
     ["F", " FEMALE ", "m", "Male", "", None], ["Female", "Female", "Male", "Male", "n/a", "n/a"]),
    (r.strip_id_separators("x"), "string", ["CU-0-1", "CU1", None], ["CU01", "CU1", None]),
    (r.standardize_country("x"), "string",
     [" de ", "US", "usa", "  ", None, " france ", "Österreich"],
     ["Germany", "United States", "United States", "n/a", "n/a", "france", "Österreich"]),
]


@pytest.mark.parametrize("sql_expr,dtype,values,expected", CASES)
def test_rule_cases(spark, sql_expr, dtype, values, expected):
    assert evaluate(spark, sql_expr, values, dtype) == expected


def test_parse_int_date(spark):
    got = evaluate(spark, r.parse_int_date("x"), [20240229, 0, 5489, 202401011, -20240101, None], "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_impossible_int_date_fails_unless_lenient(spark):
    with pytest.raises(PySparkException):
        evaluate(spark, r.parse_int_date("x"), [20230230], "int")
    assert evaluate(spark, r.parse_int_date("x", strict=False), [20230230, 20231301], "int") == [None, None]


def test_null_future_dates(spark):
    as_of = dt.date(2026, 1, 1)
    values = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(1900, 1, 1), None]
    assert evaluate(spark, r.null_future_dates("x", as_of), values, "date") == \
        [dt.date(2026, 1, 1), None, dt.date(1900, 1, 1), None]


# (amount, quantity, price) -> (repaired amount, repaired price); both read raw values.
REPAIRS = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)), ((7, 2, None), (7, 3)),
    ((50, 2, 0), (0, 25)), ((-7, 2, None), (None, -3)), ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)), ((20, -2, 10), (-20, 10)), ((None, 2, None), (None, None)),
]


def test_amount_and_price_repairs(spark):
    df = spark.createDataFrame([raw for raw, _ in REPAIRS], "s int, q int, p int")
    got = df.selectExpr(r.repair_sales_amount("s", "q", "p"), r.repair_unit_price("s", "q", "p")).collect()
    assert [tuple(row) for row in got] == [want for _, want in REPAIRS]


def test_line_total_overflow_fails(spark):
    df = spark.createDataFrame([(1, 2, 2147483647)], "s int, q int, p int")
    with pytest.raises(PySparkException):
        df.selectExpr(r.repair_sales_amount("s", "q", "p")).collect()


def test_resolve_gender(spark):
    df = spark.createDataFrame([("Female", "Male"), ("n\\a", "Male"), ("n\\a", None), ("Male", None)],
                               "crm string, erp string")
    got = [row[0] for row in df.selectExpr(r.resolve_gender("crm", "erp")).collect()]
    assert got == ["Female", "Male", "n/a", "Male"]
