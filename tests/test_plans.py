"""Physical plans keep the work in the JVM, pruned and distributed."""

from __future__ import annotations

from tillroll import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, sf001):
    for job in (
        jobs.top_customers_by_revenue,
        jobs.sales_by_category,
        jobs.monthly_trends,
        jobs.customer_spend,
        jobs.revenue_by_country,
        jobs.validate_purchases,
    ):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.top_customers_by_revenue(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,product_id:bigint,quantity:int>" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_customer_reports_aggregate_before_the_shopper_join(spark, sf001):
    plan = _plan(jobs.revenue_by_country(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:], "purchases must be summed per customer before the join"


def test_top_per_group_cuts_groups_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_customers_per_month(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_calendar_sized_inputs_are_ordered_in_one_task(spark, sf001):
    plan = _plan(jobs.monthly_trends(spark, sf001))
    single = plan.index("SinglePartition")
    assert "HashAggregate" in plan[single:], "the single-task window must sit above the aggregate"


def test_unbroadcastable_catalogue_meets_per_product_sums(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.monthly_trends(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Parents print above children: between the purchase scan and the first
    # shuffle above it there must be a partial sum.
    scan_at = plan.index("ReadSchema: struct<product_id:bigint,quantity:int")
    above = plan[:scan_at]
    assert "partial_sum(quantity" in above[above.rindex("Exchange") :], "purchases must be summed before any shuffle"
    assert "SortMergeJoin" in plan


def test_sample_is_drawn_before_the_catalogue_join(spark, data_root):
    import os

    plan = _plan(jobs.sampled_category_revenue(spark, os.path.join(data_root, "sf0.1")))
    join_at = plan.index("Join")
    assert "md5" in plan[join_at:], "coins must be tossed on the purchase side, below the join"


def test_exact_recount_joins_only_candidate_purchases(spark, sf001):
    plan = _plan(jobs.approx_top_customers(spark, sf001))
    assert "LeftSemi" in plan
