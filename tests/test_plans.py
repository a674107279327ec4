"""Physical plans: no Python in the warehouse and report paths, pruned fact scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from voltmart.plans import queries
from voltmart.plans.warehouse import clean_registrations, warehouse_for
from voltmart.sources.tables import read_registrations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REPORTS = [
    "registrations_by_make",
    "bev_phev_by_year",
    "top_counties",
    "cafv_eligibility_summary",
    "top_utilities",
    "adoption_by_era",
    "type_era_state_cube",
    "star_join_view",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_on_the_jvm(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_clean_build_stays_on_the_jvm_and_pushes_the_year_filter(spark):
    df = clean_registrations(read_registrations(spark, data_dir("sf0.01"), with_position=True))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    explained = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(model_year,2000)" in explained


def test_report_reads_only_needed_fact_columns(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    df = queries.registrations_by_make(spark, data_dir("sf0.01"))
    explained = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<VehicleKey:int,ElectricRange:int>" in explained
    assert "BroadcastHashJoin" in explained
    assert wh.rows["dimVehicle"] > 0
