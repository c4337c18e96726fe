"""Each job with reference SQL returns exactly the rows the SQL returns in DuckDB."""

import pytest

from compare import compare
from pillbox.plans import analytics, audits, lists, reports


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for module, job in ((lists, "filter_period"), (reports, "sales_report"), (audits, "stale_open_shifts"),
                            (lists, "format_datetime"), (analytics, "daily_revenue")):
            ok, msg = compare(getattr(module, f"{job}_job")(spark, sf001), getattr(module, f"{job.upper()}_SQL"), sf001)
            assert ok, f"{zone} {job}: {msg}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
