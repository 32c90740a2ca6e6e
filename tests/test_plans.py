"""Physical-plan checks: shuffles, broadcasts and the absence of Python UDFs."""

from __future__ import annotations

import pytest

from cardlake.plans import catalog_jobs, search_jobs
from cardlake.operators import keys
from tests.helpers import records


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition")


def test_each_silver_table_shuffles_once(spark, small_dir):
    for job in (catalog_jobs.silver_cards, catalog_jobs.silver_foreign_names,
                catalog_jobs.silver_legalities, catalog_jobs.silver_printings):
        plan = _plan(job(spark, small_dir))
        assert _shuffles(plan) == 1, job.__name__
        assert "EvalPython" not in plan


def test_winners_use_an_aggregate_not_a_window(spark):
    df = records(spark, [{"id": "a", "name": "x"}, {"id": "a", "name": "y"}, {"id": "b", "name": "z"}])
    plan = _plan(keys.winners(df))
    assert "Window" not in plan and "Aggregate" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = search_jobs.search_cards(spark, small_dir)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<card_id:string,name:string,text:string,artist:string,image_url:string>" in formatted
    latest = catalog_jobs.latest_per_key(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(id)]" in latest and "rulings" not in latest


def test_batch_search_broadcasts_the_term_side(spark, small_dir):
    plan = _plan(search_jobs.search_outcomes(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan


@pytest.mark.parametrize("job", [search_jobs.search_match_columns, search_jobs.search_terms_batch, search_jobs.search_outcomes, search_jobs.card_search_exposure], ids=lambda job: job.__name__)
def test_batch_search_never_shuffles_candidates_by_card(spark, small_dir, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the cards were too many to be broadcast
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [gram" in plan and "SortMergeJoin [card_id" not in plan
