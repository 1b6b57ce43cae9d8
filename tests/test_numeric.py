"""Strict number parsing on made-up text."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.numeric import decimal_or_null, integer_or_null
from tessera.session import build_session


@pytest.mark.parametrize("text,decimal,integer", [
    (" 10 ", 10.0, None), ("10", 10.0, 10), ("10\n", None, None), ("1e999", None, None), ("-1.5e2", -150.0, None),
    ("NaN", None, None), ("99999999999", 99999999999.0, None), (None, None, None), ("", None, None)])
def test_numbers(spark, text, decimal, integer):
    row = spark.createDataFrame([(text,)], "t string").select(decimal_or_null(F.col("t")), integer_or_null(F.col("t"))).first()
    assert tuple(row) == (decimal, integer)


def test_session_keeps_the_configured_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    build_session()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
