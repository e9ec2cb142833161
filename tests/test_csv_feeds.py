"""CSV feed loading: values kept exactly, malformed lines fail the load."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from starforge.schemas import BRONZE
from starforge.sources.csv_feeds import read_feed

HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def feed(text: str, newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="feed-")
    path = os.path.join(folder, "cust_info.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(text.split("\n")))
    return path


def load(spark, text, newline="\n"):
    return [tuple(r) for r in read_feed(spark, feed(text, newline), BRONZE["crm_cust_info"]).collect()]


def test_values_kept_exactly(spark):
    rows = load(spark, HEADER + '\n1,CU1, Ada ,"q",,  ,2024-02-29\n2,CU2,\tBo,Österreich,S,F,\n')
    assert rows == [(1, "CU1", " Ada ", '"q"', None, "  ", dt.date(2024, 2, 29)),
                    (2, "CU2", "\tBo", "Österreich", "S", "F", None)]


def test_crlf_line_ends_leave_no_carriage_return(spark):
    rows = load(spark, HEADER + "\n1,CU1,A,B,S,F,2020-01-01\n", newline="\r\n")
    assert rows == [(1, "CU1", "A", "B", "S", "F", dt.date(2020, 1, 1))]


def test_header_only_gives_empty_table(spark):
    df = read_feed(spark, feed(HEADER + "\n"), BRONZE["crm_cust_info"])
    assert df.collect() == [] and df.schema.names == BRONZE["crm_cust_info"].names


@pytest.mark.parametrize("line", [
    "x1,CU1,A,B,S,F,2020-01-01",            # text in a number field
    "1,CU1,A,B,S,F",                        # too few fields
    "1,CU1,A,B,S,F,2020-01-01,extra",       # too many fields
    "1,CU1," + "A" * 51 + ",B,S,F,2020-01-01",  # text over 50 characters
    "1,CU1,A,B,S,F,2020-13-01",             # impossible date
])
def test_malformed_line_fails_the_load(spark, line):
    with pytest.raises((PySparkException, Py4JJavaError)):
        load(spark, HEADER + "\n" + line + "\n")
