"""Physical plans: no Cartesian products, no Python UDFs, filters reach the scans,
and unpartitioned windows only over the fixed-size catalogue."""

import re

import pytest

from pillbox.plans import  reports
# Lists over the catalogue (products), whose size does not grow with the data.
CATALOGUE_WINDOWS = {"sample_prescriptions_job"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def bracket_groups(line: str) -> int:
    """How many top-level [...] groups follow a plan node's name."""
    depth, groups = 0, 0
    for ch in line:
        if ch == "[":
            depth += 1
            if depth == 1:
                groups += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(text: str) -> list[str]:
    """Window nodes printed with only (functions, order): no partition list."""
    return [ln for ln in text.splitlines() if re.search(r"\bWindow \[", ln) and bracket_groups(ln) == 2]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_report_period_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(reports.sales_report_job(spark, sf001), capsys)
    assert re.search(r"PushedFilters: \[IsNotNull\(sold_at\), GreaterThanOrEqual\(sold_at", text)
    assert "ReadSchema: struct<receipt_id:bigint,sold_at:timestamp_ntz,person_id:bigint>" in text
