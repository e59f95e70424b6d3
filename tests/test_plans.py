"""Physical plans: no pair-producing joins, no row-at-a-time Python, pruned scans."""

import inspect
import os

import pytest

from rivulet.plans import  products, text, visits
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_scan_reads_only_needed_columns(spark, data_root):
    df = visits.daily_unique_visitors(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<visit_date:string,page_id:int,user_id:string>" in plan
