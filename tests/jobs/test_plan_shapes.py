"""Check the physical plans of jobs and their intermediate tables for patterns that fail at scale."""

import re

import pytest

from foldspar.plans import find_jobs
from foldspar.sources.folders import Folder


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, tiny_dir, monkeypatch):
    plans, write_table = [], Folder.write_table

    def record_plan_and_write(folder, rows, partition_by=(), **options):
        plans.append(get_executed_plan(rows))
        return write_table(folder, rows, partition_by, **options)

    def collect_plans(job_name):
        plans.append(get_executed_plan(find_jobs()[job_name](spark, tiny_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(Folder, "write_table", record_plan_and_write)
    return collect_plans


def test_scans_use_column_pruning_and_predicate_pushdown(plans_of):
    plan = plans_of("group_regressions")
    assert "EqualTo(src,train)" in plan and "episode_title" not in plan
    assert plan.count("Exchange") == 1
