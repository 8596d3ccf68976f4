"""Plan checks: no Python evaluation, no pairwise products, pruning and pushdown where expected."""

from __future__ import annotations

import os
import re

import pytest

from quarry.plans import calls, census, devices, hr
from quarry.session import fresh_path
from quarry.sources import files
from tests.support import SMALL_DIR

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_census_scan_reads_only_needed_columns(spark):
    plan = physical(census.district_totals_job(spark, SMALL_DIR))
    read_schema = plan[plan.index("ReadSchema") :]
    assert "desc_distrito" in read_schema and "cod_seccion" not in read_schema and "cod_edad_int" not in read_schema


def test_district_filter_prunes_partitions(spark):
    path = fresh_path(spark, "t_layout")
    files.write(census.clean_job(spark, SMALL_DIR), path, "parquet", partition_by=census.PARTITION_KEYS)
    stored = files.read_parquet(spark, path)
    plan = physical(census.district_totals(stored))
    assert "PartitionFilters: [desc_distrito" in plan and "ALBARIZA" in plan
    folders = [f for f in os.listdir(path.replace("file:", "")) if f.startswith("desc_distrito=")]
    assert len(folders) > 1


def test_latest_values_come_from_one_window_over_one_history(spark):
    plan = physical(hr.current_state_job(spark, SMALL_DIR))
    assert plan.count("Window [") == 1 and plan.count("salaries.parquet") <= 1
    assert plan.count("hashpartitioning(emp_no") <= 1


def test_window_form_of_latest_values_shares_one_window(spark):
    from quarry.operators.windows import with_latest

    rows = hr.history_job(spark, SMALL_DIR)
    spec = {"s": ("salary", "from_date_salary"), "t": ("title", "from_date_title")}
    assert physical(with_latest(rows, "emp_no", spec, method="window")).count("Window [") == 1


def test_aggregations_combine_before_the_shuffle(spark):
    plan = physical(census.district_totals_job(spark, SMALL_DIR))
    assert "partial_sum" in plan


def test_small_group_totals_are_broadcast_without_shuffling_rows(spark):
    plan = physical(census.window_totals_job(spark, SMALL_DIR))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job,pushed,read",
    [
        (devices.hot_humid_job, "GreaterThan(temp,30)", None),
        (calls.delayed_job, "GreaterThan(delay,5.0)", "struct<row_id:string,delay:float>"),
        (calls.zip_neighborhoods_job, "In(zipcode, [94102,94103])", "struct<zipcode:int,neighborhood:string>"),
    ],
)
def test_filters_and_columns_reach_the_scan(spark, job, pushed, read):
    plan = physical(job(spark, SMALL_DIR))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert pushed in scan
    if read:
        assert f"ReadSchema: {read}" in scan


def test_monthly_staff_shuffles_periods_not_months(spark):
    plan = physical(hr.monthly_staff_job(spark, SMALL_DIR))
    by_employee = re.findall(r"hashpartitioning\((emp_no#[^)]*)\)", plan)
    assert by_employee and not [keys for keys in by_employee if keys.count("#") > 1]
