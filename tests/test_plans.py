"""Physical-plan checks: the properties the jobs rely on at scale stay in the plans."""

from sparkbasket.plans import identity, purchases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(identity.image_scan_by_step(spark, sf001))
    assert "PushedFilters: [IsNotNull(step_no), EqualTo(step_no,1)]" in plan
    assert "ReadSchema: struct<transaction_id:string,step_no:int,image_type:string,image:binary>" in plan


def test_report_aggregates_map_side_and_reads_needed_columns(spark, sf001):
    plan = _plan(purchases.purchase_report(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan and "Expand" in plan
    assert plan.count("ReadSchema") == 1 and "ReadSchema: struct<buyer:string,product:string,cost:double>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
