"""Physical-plan checks: pushdown, pruning, partial aggregation, broadcasts and
where Python runs."""

from __future__ import annotations

from tableworks.operators.keyed import current_sales
from tableworks.plans import loading, matrices, sales, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_flagship_aggregates_partially_in_generated_code(spark, sf01):
    plan = plan_of(sales.monthly_metrics(current_sales(sales.sales(spark, sf01))))
    assert "partial_max" in plan and "partial_sum" in plan
    assert no_python(plan)
    assert "Window" not in plan


def test_filters_and_projection_reach_the_scan(spark, sf01):
    plan = plan_of(sales.sales_filter_project_job(spark, sf01))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(sale_year), GreaterThan(quantity,300)," in plan
    assert "GreaterThan(sale_year,2016)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "sale_date" not in scan and "brand" not in scan
    rng = plan_of(sales.sales_key_range_scan_job(spark, sf01))
    assert "GreaterThanOrEqual(sale_id," in rng and "LessThan(sale_id," in rng
    assert "Exchange" not in rng


def test_keyed_count_reads_one_column(spark, sf01):
    keys = sales.sales(spark, sf01).select("sale_id").distinct()
    scan = [line for line in plan_of(keys).splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<sale_id:string>" in scan


def test_bounded_sides_are_broadcast(spark, sf01):
    assert "BroadcastHashJoin" in plan_of(loading.loaded_key_bloom_prefilter_job(spark, sf01))
    assert "BroadcastHashJoin" in plan_of(matrices.matrix_multiply_job(spark, sf01))
    assert no_python(plan_of(matrices.vector_dot_scores_job(spark, sf01)))


def test_segmentation_python_is_only_the_cut(spark, sf01):
    plan = plan_of(text.comment_segment_job(spark, sf01))
    assert plan.count("ArrowEvalPython") == 1
    assert "BroadcastHashJoin" in plan
