"""Physical-plan properties: pushed filters, pruned columns, no Python, no global funnel."""

import re

import pytest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    from tidemark.plans import audits

    plan = plan_of(audits.price_outliers(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("freight_value" not in s and "updated_at" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,5000.00)]" in plan


def _single_partition_inputs(plan: str):
    """For each single-partition exchange, the operator lines of the subtree below it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        # A ReusedExchange only points at an exchange that is checked where it is defined.
        if "Exchange SinglePartition" in line and "ReusedExchange" not in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for other in lines[i + 1:]:
                if len(other) - len(other.lstrip(" :+-")) <= depth:
                    break
                below.append(other)
            found.append(below)
    return found

