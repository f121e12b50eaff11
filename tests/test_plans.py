"""Physical plan shapes: the plans we want at scale, not just right answers."""

import os

from riskloom.operators import features as feat
from riskloom.operators import quality
from riskloom.plans import batch, reviews, scoring
from riskloom.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_bucketed_and_python_free(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(feat.build_features(quality.valid_enriched(t.transactions, t.accounts, t.merchants)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(account_id#" in plan and "_bucket" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(scoring.risk_bands(spark, sf001))
    assert "ReadSchema: struct<id:string,probability:decimal(8,7)>" in plan


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = plan_of(batch.most_unusual_transactions(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    queue = plan_of(reviews.alert_queue(spark, sf001))
    assert "TakeOrderedAndProject" in queue


def test_no_plan_joins_without_keys(spark, sf001):
    for query in (reviews.dashboard_summary, reviews.alert_details, scoring.select_threshold, batch.check_feature_bounds):
        plan = plan_of(query(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, query.__name__
