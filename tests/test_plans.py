"""Physical plans of the jobs: no cartesian products or nested-loop joins, and no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans.cohort import jobs as C
from quarry.plans.inventory import jobs as I
from quarry.plans.warehouse import jobs as W

JOBS = [
    W.sales_by_category_country, W.sales_by_customer_profile, W.silver_customers, W.silver_products, W.silver_sales,
    W.customer_join_fanout, W.code_domains, W.order_product_lists, W.yearly_sales_trend,
    I.movement_value, I.product_history, I.inventory_constraints, I.price_percent_ranks, I.stock_by_supplier,
    C.cohort_describe, C.cohort_spearman, C.stage_kruskal, C.stage_normality, C.severity_density, C.cohort_pearson_matrix,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_or_per_row_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf0001):
    plan = _plan(I.movement_value(spark, sf0001))
    assert "PushedFilters: [IsNotNull(entry_date), GreaterThanOrEqual(entry_date" in plan
    assert "ReadSchema: struct<product_id:bigint,change_quantity:bigint,change_type:string,entry_date:date>" in plan


def test_best_sellers_do_not_collect_their_orders_again(spark, sf0001):
    # Orders are unique per product number once lines are summed by both.
    assert "distinct" not in _plan(W.best_selling_products(spark, sf0001))
