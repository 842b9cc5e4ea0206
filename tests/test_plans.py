"""Physical plans stay on the JVM and scale: no Python UDFs, no Cartesian products or
nested-loop joins, and unpartitioned windows only over small per-month or per-partition
tables."""

import inspect
import re

import pytest

from crestline import jobs
from crestline.plans.workspace import Workspace
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs whose plans hold a window with no partition key, over a table bounded by the
# calendar (one row per install month) or by the partition count (row-id offsets).
SMALL_GLOBAL_WINDOWS = {"gmv_cohort_benchmark", "mart_shops", "task_metadata"}

NAMES = sorted(
    n for n, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_distributed_and_jvm_only(spark, name):
    # These return what they wrote, so the model behind them is planned instead.
    written = name in ("daily_revenue_ledger", "partner_payout_import", "account_timeline")
    # The smallest tables have fewer shops than the floor of a real build.
    options = {"floor": 30} if name == "nightly_build" else {}
    df = getattr(Workspace(spark, data_dir("0.001")), name) if written else getattr(jobs, name)(spark, data_dir("0.001"), **options)
    plan = _plan(df)
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plans {marker}"
    unpartitioned = re.findall(r"Window \[.*?\], \[\], \[", plan)
    if name not in SMALL_GLOBAL_WINDOWS:
        assert not unpartitioned, f"{name} has a window with no partition key"
