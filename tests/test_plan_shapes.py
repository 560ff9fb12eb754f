"""Physical plans: shuffles, broadcasts and native expressions where they are expected."""

from flowmetrics.plans import passages, profiles
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The physical plan as first planned (before adaptive re-planning)."""
    return df._jdf.queryExecution().executedPlan().toString()


def logical_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_gate_kpi_shuffles_twice_and_pushes_filters(spark):
    plan = plan_of(passages.gate_daily_kpi(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [IsNotNull(vin), Not(EqualTo(vin," in plan


def test_approx_kpi_shuffles_sketches_once(spark):
    plan = plan_of(passages.approx_daily_vehicle_kpi(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_hll_sketch_agg" in plan


def test_hashing_stays_native(spark):
    for df in (passages.pseudonymised_daily_kpi(spark, data_dir("sf0.001")),
               passages.pseudonym_lookup(spark, data_dir("sf0.001"))):
        plan = plan_of(df)
        assert "md5(" in logical_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_perimeter_counts_broadcast_the_scopes(spark):
    plan = plan_of(passages.multi_perimeter_counts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_take_ordered(spark):
    plan = plan_of(passages.top_family_days(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_resent_passages_are_dealt_out_before_they_are_counted(spark):
    plan = plan_of(passages.resent_passages(spark, data_dir("sf0.001")))
    below = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Aggregate" not in below


def test_profile_counts_distinct_values_column_by_column(spark):
    assert "Expand" not in plan_of(profiles.profile_columns(spark, data_dir("sf0.001")))


def test_value_frequencies_keep_only_top_values_of_each_task(spark):
    plan = plan_of(profiles.value_frequencies(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "Generate" not in plan
