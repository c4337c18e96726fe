"""Names registered for SQL return exactly what the DataFrame jobs return."""

import datetime as dt

import pytest

from pillbox.catalog import read_tables
from pillbox.plans import sql


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_table_functions_refuse_an_empty_period(spark, sf001):
    sql.register_sql(spark, read_tables(spark, sf001))
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM supply_report(DATE'2024-06-01', DATE'2024-06-01')").collect()
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM sales_report(DATE'2024-06-02', DATE'2024-06-01')").collect()
