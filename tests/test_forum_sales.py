"""Forum, sales and price rules on small hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from sheaf.operators import forum, sales

POSTS = "post_id long, post_type int, parent_id long, created timestamp_ntz, n_comments int, body string"
T = dt.datetime(2012, 5, 1, 10, 0)


def test_threads(spark):
    rows = [(1, 4, None, T, 0, "x")]  # a type-4 post without answers
    rows += [(100 + i, 2, 50, T, 0, "a") for i in range(20)]  # 20 answers to a missing question
    rows += [(2, 1, None, T, 0, "q")] + [(200 + i, 2, 2, T, 1, "a") for i in range(19)]
    rows += [(2, 1, None, T, 0, "q"), (300, 2, None, T, 0, "orphan"), (301, None, None, T, 0, "untyped")]
    df = spark.createDataFrame(rows, POSTS)
    counts = {r[0]: r[1] for r in forum.response_counts(df).collect()}
    assert counts[1] == 0 and counts[50] == 20 and counts[2] == 19 and 301 not in counts
    assert [r[0] for r in forum.busy_threads(df).collect()] == [50]
    assert sorted(r[0] for r in forum.unanswered_posts(df).collect()) == [1]
    assert forum.unanswered_posts(df, only_questions=True).count() == 0


def test_popular_questions_threshold(spark):
    posts = spark.createDataFrame([(1, 1, None, T, 0, "a"), (2, 1, None, T, 0, "b"), (3, 1, None, T, 0, "c"), (4, 2, 1, T, 0, "d")], POSTS)
    votes = spark.createDataFrame([(1, 100), (2, 101), (3, -101), (4, 101), (9, 500), (2, None)], "post_id long, vote long")
    got = [tuple(r) for r in forum.popular_questions(votes, posts).collect()]
    assert got == [(2, 101, "b")]
    lines = [tuple(r) for r in forum.popular_question_lines(forum.popular_questions(votes, posts)).collect()]
    assert lines == [(101, "2 - ,b")]


def test_top_answer_ties_to_smallest_id(spark):
    posts = spark.createDataFrame([(1, 1, None, T, 0, "q"), (5, 2, 1, T, 0, "a"), (3, 2, 1, T, 0, "b"), (7, 2, 1, T, 0, "c")], POSTS)
    votes = spark.createDataFrame([(5, 2), (3, 2), (7, 1)], "post_id long, vote long")
    assert [tuple(r) for r in forum.top_answer_per_thread(posts, votes).collect()] == [(1, 3, 2, 3)]


def test_customer_totals(spark):
    cust = spark.createDataFrame([(1, "France"), (2, "France"), (3, None)], "cust_id long, country string")
    orders = spark.createDataFrame([(1, D("10.10")), (1, D("10.10")), (1, D("-5.00")), (9, D("99.00")), (3, None)], "cust_id long, amount decimal(18,2)")
    got = sorted(tuple(r) for r in sales.customer_totals(cust, orders).collect())
    assert got == [(1, "France", D("15.20")), (2, "France", D("0.00")), (3, None, D("0.00"))]
    top = [tuple(r) for r in sales.top_customers(cust, orders, k=1).collect()]
    assert top == [("France", 1, 1, D("15.20"))]
