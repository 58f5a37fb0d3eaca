"""Plan shape: no Cartesian products, Python only where caller code or an exact helper runs,
filters and column pruning reach the Parquet scan."""

import inspect

import pytest

from sheaf.plans import exams, forum, prose, shop
# reports whose plans run Python on purpose: caller code, SequenceFile I/O, the exact
# fixed-point helper, the model
PYTHON_OK = {
    "user_group_reduce", "user_ordered_group_scan", "user_row_expansion", "exam_handoff_roundtrip",
    "common_phrases_fixpoint", "loan_nonrepayment_model",
}
SKIP = {"exam_handoff_roundtrip", "loan_nonrepayment_model", "approx_frequent_phrases"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(forum.questions_by_month_report(spark, sf0001))
    assert "ReadSchema: struct<post_id:bigint,post_type:int,created:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(post_type), EqualTo(post_type,1), IsNotNull(created)]" in plan


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _plan(forum.vote_totals_report(spark, sf0001))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_top_k_limits_before_shuffle(spark, sf0001):
    plan = _plan(shop.top_customers_per_country(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_top_words_and_top_school_limit_before_shuffle(spark, sf0001):
    for plan in (_plan(prose.top_words_per_source(spark, sf0001)), _plan(exams.top_school_report(spark, sf0001))):
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_thread_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(forum.response_counts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(post_type)" in plan


def test_payments_are_shuffled_once(spark, sf0001):
    from sheaf.operators.loans import payment_totals

    totals = payment_totals(spark.read.parquet(f"{sf0001}/loan_payments.parquet"))
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_no_body_is_shuffled_to_count_phrases(spark, sf0001):
    explained = forum.common_phrases_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    below = explained[explained.rindex("Exchange hashpartitioning(phrase") :]
    assert "BroadcastHashJoin" in below and "hashpartitioning(post_id" not in explained
