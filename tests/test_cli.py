"""The command line runs one job and writes its result."""

import tempfile

from starforge.__main__ import main
from tests.conftest import data_root


def test_job_command_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/order_size_histogram"
    assert main(["job", "order_size_histogram", data_root("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused(spark):
    assert main(["job", "no_such_job", data_root("sf0.001"), tempfile.mkdtemp()]) == 2
    assert main(["bogus"]) == 2
