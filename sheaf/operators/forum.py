"""Q&A forum analyses: threads, answers, months, votes and popular questions.

Posts may be re-exported, but a repeated post id is always an exact copy, so "one copy
per post id" keeps the first row of each id over the projected columns, dropping copies
inside each task before the shuffle. Every join below joins pre-aggregated sides
(one row per key), so the hot question that a tenth of all answers point to is reduced
by partial aggregation before it can skew a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.fields import report_label
from sheaf.functions.text import month_key
from sheaf.session import broadcast_within

QUESTION = 1
ANSWER = 2
#: Tables of post ids up to this many rows are sent to every executor.
BROADCAST_IDS = 1_000_000


def one_copy(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per post id holding ``cols`` (copies of a post are identical).

    Grouping by the id alone keeps the shuffle key small however long the bodies are.
    """
    cols = cols or tuple(posts.columns)
    if "post_id" not in cols:
        cols = ("post_id", *cols)
    return posts.select(*cols).dropDuplicates(["post_id"])


def with_copies(posts: DataFrame) -> DataFrame:
    """``posts`` with ``copies``: how many rows hold the post.

    Counts over long columns can leave the copies in and divide by their number; then only
    ids are shuffled to find the repeated ones, and no body is while those are few.
    """
    repeated = posts.groupBy("post_id").agg(F.count("*").alias("copies")).where("copies > 1")
    joined = posts.join(broadcast_within(repeated, BROADCAST_IDS), "post_id", "left")
    return joined.withColumn("copies", F.coalesce("copies", F.lit(1).cast("bigint")))


def posts_once(posts: DataFrame) -> DataFrame:
    """One row per post id, where only posts that repeat are shuffled.

    Costs a second scan, which for long columns is cheaper than moving them all.
    """
    counted = with_copies(posts)
    repeated = counted.where("copies > 1").dropDuplicates(["post_id"])
    return counted.where("copies = 1").unionByName(repeated).drop("copies")


def dedup_posts(posts: DataFrame) -> DataFrame:
    """The clean posts table: one row per post id with all columns as stored."""
    return posts.dropDuplicates(["post_id"])


def questions_only(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type") == QUESTION)


def _in_a_thread():
    is_answer = F.col("post_type") == ANSWER
    return F.col("post_type").isNotNull() & ~(is_answer & F.col("parent_id").isNull())


def assign_threads(posts: DataFrame) -> DataFrame:
    """``thread_id``: an answer's parent; any other post starts its own thread.

    Rows with a null type and answers with a null parent belong to no thread and are dropped.
    """
    is_answer = F.col("post_type") == ANSWER
    return posts.where(_in_a_thread()).withColumn(
        "thread_id", F.when(is_answer, F.col("parent_id")).otherwise(F.col("post_id"))
    )


def thread_stats(posts: DataFrame) -> DataFrame:
    """Per thread: ``responses`` and the starting post's type and time (null if missing).

    One aggregation serves the answer counts, busy threads, unanswered posts and the
    per-month answer reports, with no self-join.
    """
    # copies are identical, so the thread filter can run before the dedup (and in the scan)
    p = assign_threads(one_copy(posts.where(_in_a_thread()), "post_type", "parent_id", "created"))
    is_answer = F.col("post_type") == ANSWER
    return p.groupBy("thread_id").agg(
        F.count_if(is_answer).alias("responses"),
        F.max(F.when(~is_answer, F.col("post_type"))).alias("starter_type"),
        F.max(F.when(~is_answer, F.col("created"))).alias("started"),
        F.min(F.when(is_answer, F.col("created"))).alias("first_answer"),
    )


def response_counts(posts: DataFrame) -> DataFrame:
    """``thread_id, responses`` for every thread, zero included."""
    return thread_stats(posts).select("thread_id", "responses")


def busy_threads(posts: DataFrame, min_responses: int = 20) -> DataFrame:
    """``thread_id`` of threads with at least ``min_responses`` answers, starter or not."""
    return response_counts(posts).where(F.col("responses") >= min_responses).select("thread_id")


def unanswered_posts(posts: DataFrame, only_questions: bool = False) -> DataFrame:
    """``post_id`` of non-answer posts (or questions only) that no answer points to."""
    t = thread_stats(posts).where((F.col("responses") == 0) & F.col("starter_type").isNotNull())
    if only_questions:
        t = t.where(F.col("starter_type") == QUESTION)
    return t.select(F.col("thread_id").alias("post_id"))


def answer_count_histogram(posts: DataFrame) -> DataFrame:
    """``responses, threads``: how many threads have each number of answers."""
    return response_counts(posts).groupBy("responses").agg(F.count(F.lit(1)).alias("threads"))


def questions_by_month(posts: DataFrame) -> DataFrame:
    """``month, questions``: questions (one copy each) per ``yyyy-MM`` of creation."""
    q = one_copy(questions_only(posts).where(F.col("created").isNotNull()), "created")
    return q.groupBy(month_key(F.col("created")).alias("month")).agg(F.count(F.lit(1)).alias("questions"))


def unanswered_questions_by_month(posts: DataFrame) -> DataFrame:
    """``month, questions, unanswered`` over questions with a creation time."""
    t = thread_stats(posts).where((F.col("starter_type") == QUESTION) & F.col("started").isNotNull())
    return t.groupBy(month_key(F.col("started")).alias("month")).agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(F.col("responses") == 0).alias("unanswered")
    )


def first_answer_latency_by_month(posts: DataFrame) -> DataFrame:
    """``month, answered, mean_wait_hours``: wait from question to its earliest answer.

    Negative waits (an answer stamped before its question) are kept.
    """
    t = thread_stats(posts).where(
        (F.col("starter_type") == QUESTION) & F.col("started").isNotNull() & F.col("first_answer").isNotNull()
    )
    wait = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("first_answer")).cast("double") / 3.6e9
    return t.groupBy(month_key(F.col("started")).alias("month")).agg(
        F.count(F.lit(1)).alias("answered"), F.avg(wait).alias("mean_wait_hours")
    )


def net_votes(votes: DataFrame) -> DataFrame:
    """``post_id, votes``: signed sum of every non-null vote row (identical rows all count)."""
    return votes.where(F.col("vote").isNotNull()).groupBy("post_id").agg(F.sum("vote").alias("votes"))


def popular_questions(votes: DataFrame, posts: DataFrame, above: int = 100) -> DataFrame:
    """``post_id, votes, body`` of questions whose net total is greater than ``above``."""
    return questions_of(net_votes(votes).where(F.col("votes") > above), posts)


def questions_of(totals: DataFrame, posts: DataFrame) -> DataFrame:
    """``post_id, votes, body`` of the questions in ``totals`` (``post_id, votes``).

    The few totals meet the posts first; only bodies of questions among them are shuffled.
    """
    totals = broadcast_within(totals.select("post_id", "votes"), BROADCAST_IDS)
    found = questions_only(posts).select("post_id", "body").join(totals, "post_id")
    return found.dropDuplicates(["post_id"]).select("post_id", "votes", "body")


def popular_question_lines(popular: DataFrame) -> DataFrame:
    """``votes`` and the ``id - ,body`` label of the published report (text keeps its comma)."""
    return popular.orderBy("post_id").select(
        "votes", report_label(F.col("post_id"), F.concat(F.lit(","), F.coalesce("body", F.lit("")))).alias("label")
    )


def thread_activity(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per question: ``post_id, month, answers, answer_comments, net_votes``."""
    p = one_copy(posts.where(F.col("post_type").isNotNull()), "post_type", "parent_id", "created", "n_comments")
    questions = p.where(F.col("post_type") == QUESTION).select("post_id", month_key(F.col("created")).alias("month"))
    answers = (
        p.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("answers"), F.sum(F.coalesce("n_comments", F.lit(0))).alias("answer_comments"))
    )
    totals = net_votes(votes)
    out = questions.join(answers, "post_id", "left").join(totals, "post_id", "left")
    return out.select(
        "post_id",
        "month",
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.coalesce("answer_comments", F.lit(0)).cast("bigint").alias("answer_comments"),
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("net_votes"),
    )


def top_answer_per_thread(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """``question_id, answer_id, votes, answers``: the best-voted answer of each answered question.

    Ties go to the smallest answer id. The arg-max is an aggregate (max of a struct), so the
    hot question is merged partially in every task instead of sorted in one.
    """
    p = one_copy(posts.where(F.col("post_type").isNotNull()), "post_type", "parent_id")
    answers = p.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull())
    scored = answers.join(net_votes(votes), "post_id", "left").withColumn("votes", F.coalesce("votes", F.lit(0)))
    best = scored.groupBy("parent_id").agg(
        F.max(F.struct(F.col("votes"), (-F.col("post_id")).alias("neg_id"))).alias("best"),
        F.count(F.lit(1)).alias("answers"),
    )
    questions = p.where(F.col("post_type") == QUESTION).select(F.col("post_id").alias("parent_id"))
    return best.join(questions, "parent_id", "left_semi").select(
        F.col("parent_id").alias("question_id"),
        (-F.col("best.neg_id")).alias("answer_id"),
        F.col("best.votes").cast("bigint").alias("votes"),
        "answers",
    )


def posts_per_type_by_month(posts: DataFrame) -> DataFrame:
    """``month, post_type, posts``: posts (one copy each) of every type per month of creation."""
    p = one_copy(posts.where(F.col("post_type").isNotNull() & F.col("created").isNotNull()), "post_type", "created")
    return p.groupBy(month_key(F.col("created")).alias("month"), "post_type").agg(F.count(F.lit(1)).alias("posts"))


def vote_distribution_by_type(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """``post_type, posts, voted, total_votes, mean_votes, min_votes, max_votes`` per post type.

    ``posts`` counts posts of the type (one copy each), ``voted`` those with a non-null vote;
    the other columns describe the voted posts' net totals. Totals are summed per post first,
    so the hot post is one row when it meets the posts.
    """
    p = one_copy(posts.where(F.col("post_type").isNotNull()), "post_type")
    joined = p.join(net_votes(votes), "post_id", "left")
    return joined.groupBy("post_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("votes").alias("voted"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        (F.sum("votes").cast("double") / F.count("votes")).alias("mean_votes"),
        F.min("votes").alias("min_votes"),
        F.max("votes").alias("max_votes"),
    )


def answer_depth_by_month(posts: DataFrame) -> DataFrame:
    """``month, questions, mean_answers, stddev_answers, max_answers`` per month of asking."""
    t = thread_stats(posts).where((F.col("starter_type") == QUESTION) & F.col("started").isNotNull())
    return t.groupBy(month_key(F.col("started")).alias("month")).agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg("responses").alias("mean_answers"),
        F.stddev_samp("responses").alias("stddev_answers"),
        F.max("responses").alias("max_answers"),
    )
