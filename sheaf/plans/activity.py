"""Reports and jobs on how a forum is used, and its pages for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import activity
from sheaf.plans.common import read_input
from sheaf.plans.forum import COMMON_PHRASES_SQL, POSTS_SQL, TOP_ANSWER_SQL, VOTE_TOTALS_SQL, _pairs_sql, _tokens_sql, read_posts
from sheaf.session import shared_dir
from sheaf.sources.tables import table

# Questions and the time of their earliest answer (null without one).
_WAITS_SQL = f"""
(SELECT q.created, a.first FROM {POSTS_SQL} q
 LEFT JOIN (SELECT parent_id, MIN(created) AS first FROM {POSTS_SQL} x WHERE post_type = 2 AND created IS NOT NULL GROUP BY 1) a
 ON a.parent_id = q.post_id WHERE q.post_type = 1 AND q.created IS NOT NULL)
"""


def open_questions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions still waiting for their first answer at the end of each day."""
    return activity.open_questions_by_day(table(spark, tables_dir, "forum_posts"))


OPEN_QUESTIONS_SQL = f"""
WITH w AS (SELECT CAST(created AS DATE) AS asked, CAST(greatest(created, first) AS DATE) AS answered, first FROM {_WAITS_SQL} x),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(asked) FROM w), (SELECT CAST(MAX(created) AS DATE) FROM forum_posts WHERE post_type IS NOT NULL),
                                            INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, CAST((SELECT COUNT(*) FROM w WHERE asked = day) AS BIGINT) AS asked,
       CAST((SELECT COUNT(*) FROM w WHERE answered = day AND first IS NOT NULL) AS BIGINT) AS answered,
       CAST((SELECT COUNT(*) FROM w WHERE asked <= day AND (first IS NULL OR answered > day)) AS BIGINT) AS open_questions
FROM days
"""


def question_answer_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of questions answered within one, six and twenty-four hours, per month of asking."""
    return activity.answer_share_by_hour(table(spark, tables_dir, "forum_posts"))


ANSWER_SHARE_SQL = f"""
SELECT strftime(created, '%Y-%m') AS month, COUNT(*) AS questions,
       {", ".join(f"count_if(first <= created + INTERVAL {h} HOUR) / COUNT(*) AS within_{h}h" for h in (1, 6, 24))}
FROM {_WAITS_SQL} x GROUP BY 1
"""


def answer_bursts_per_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of answers in a thread that follow each other within less than an hour."""
    return activity.answer_bursts(table(spark, tables_dir, "forum_posts"))


ANSWER_BURSTS_SQL = f"""
WITH a AS (SELECT parent_id, created, coalesce(created - lag(created) OVER w >= INTERVAL 1 HOUR, true) AS starts
           FROM {POSTS_SQL} p WHERE post_type = 2 AND parent_id IS NOT NULL AND created IS NOT NULL WINDOW w AS (PARTITION BY parent_id ORDER BY created)),
b AS (SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY parent_id ORDER BY created ROWS UNBOUNDED PRECEDING) AS burst FROM a)
SELECT parent_id AS thread_id, MIN(created) AS started, MAX(created) AS ended, COUNT(*) AS answers FROM b GROUP BY parent_id, burst
"""


def vote_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the most-voted 1 to 100 per cent of posts have of all votes."""
    return activity.vote_concentration(table(spark, tables_dir, "forum_posts"), table(spark, tables_dir, "post_votes"))


VOTE_CONCENTRATION_SQL = f"""
WITH v AS (SELECT (SELECT COUNT(vote) FROM post_votes x WHERE x.post_id = p.post_id) AS votes FROM {POSTS_SQL} p),
r AS (SELECT votes, row_number() OVER (ORDER BY votes DESC) AS place, COUNT(*) OVER () AS n, SUM(votes) OVER () AS total FROM v)
SELECT CAST(t.p AS INT) AS top_percent, CAST(MAX(place) AS BIGINT) AS posts, CAST(SUM(votes) AS BIGINT) AS votes,
       SUM(votes) / nullif(MAX(total), 0) AS share
FROM (SELECT unnest(range(1, 101)) AS p) t JOIN r ON place <= (t.p * n + 99) // 100 GROUP BY t.p
"""


def thread_vote_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a question's answer votes that go to its best answer."""
    return activity.thread_vote_concentration(table(spark, tables_dir, "forum_posts"), table(spark, tables_dir, "post_votes"))


THREAD_VOTE_CONCENTRATION_SQL = f"""
WITH up AS (SELECT post_id, SUM(vote) AS up FROM post_votes WHERE vote > 0 GROUP BY 1),
per AS (SELECT parent_id, SUM(coalesce(up, 0)) AS up FROM {POSTS_SQL} p LEFT JOIN up USING (post_id) WHERE post_type = 2 GROUP BY 1)
SELECT question_id, answer_id, CAST(coalesce(up.up, 0) AS BIGINT) AS best_upvotes, CAST(per.up AS BIGINT) AS all_upvotes,
       coalesce(up.up, 0) / nullif(per.up, 0) AS share
FROM ({TOP_ANSWER_SQL}) t JOIN per ON per.parent_id = question_id LEFT JOIN up ON up.post_id = answer_id
"""


def related_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each question the five that share most of the rarer phrases with it."""
    return activity.related_questions(table(spark, tables_dir, "forum_posts"))


RELATED_QUESTIONS_SQL = f"""
WITH q AS (SELECT DISTINCT post_id, first || ' ' || second AS phrase FROM {_pairs_sql(False)} p
           WHERE length(first) >= 4 AND length(second) >= 4 AND post_id IN (SELECT post_id FROM forum_posts WHERE post_type = 1)),
r AS (SELECT * FROM q WHERE phrase NOT IN (SELECT phrase FROM ({COMMON_PHRASES_SQL}) c)),
s AS (SELECT a.post_id AS question_id, b.post_id AS related_id, COUNT(*) AS shared
      FROM r a JOIN r b ON a.phrase = b.phrase AND a.post_id <> b.post_id GROUP BY 1, 2)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY shared DESC, related_id) AS INT) AS rank, related_id, shared
FROM s QUALIFY rank <= 5
"""


def vocabulary_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different words per month, quarter and year; the longer periods come from stored monthly summaries."""
    months = shared_dir(spark, "vocabulary")
    activity.monthly_vocabulary(table(spark, tables_dir, "forum_posts")).write.parquet(months)
    return activity.vocabulary_by_period(spark.read.parquet(months))


# The same with exact numbers of different words.
VOCABULARY_SQL = f"""
WITH w AS (SELECT strftime(created, '%Y-%m') AS month, unnest(t) AS word FROM {_tokens_sql(False, True)} x),
p AS (SELECT word, unnest([month, month[:4] || '-Q' || (CAST(month[6:] AS INT) + 2) // 3, month[:4]]) AS period FROM w WHERE word <> '')
SELECT period, COUNT(DISTINCT word) AS distinct_words, COUNT(*) AS tokens FROM p GROUP BY period
"""


def thread_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question with its answers, best first, in pages of thirty answers."""
    return activity.thread_pages(table(spark, tables_dir, "forum_posts"), table(spark, tables_dir, "post_votes"))


THREAD_PAGES_SQL = f"""
WITH v AS ({VOTE_TOTALS_SQL}),
a AS (SELECT p.*, coalesce(votes, 0) AS votes, row_number() OVER (PARTITION BY parent_id ORDER BY coalesce(votes, 0) DESC, post_id) AS place
      FROM {POSTS_SQL} p LEFT JOIN v USING (post_id) WHERE post_type = 2),
l AS (SELECT parent_id, (place - 1) // 30 + 1 AS page, list({{'post_id': post_id, 'votes': votes, 'created': created, 'body': body}} ORDER BY place) AS answers
      FROM a GROUP BY 1, 2)
SELECT q.post_id AS question_id, CAST(coalesce(page, 1) AS INT) AS page,
       CAST(COUNT(*) OVER (PARTITION BY q.post_id) AS INT) AS pages,
       q.created AS question_created, q.body AS question_body, CAST(coalesce(v.votes, 0) AS BIGINT) AS question_votes, coalesce(answers, []) AS answers
FROM {POSTS_SQL} q LEFT JOIN l ON l.parent_id = q.post_id LEFT JOIN v ON v.post_id = q.post_id WHERE q.post_type = 1
"""


# ---- jobs with paths ---------------------------------------------------------------

def run_monthly_vocabulary(spark: SparkSession, input_path: str, months_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write the monthly summaries of the posts to ``months_path``, and all periods made from them."""
    activity.monthly_vocabulary(read_posts(spark, input_path, fmt)).write.mode("overwrite").parquet(months_path)
    activity.vocabulary_by_period(spark.read.parquet(months_path)).write.mode("overwrite").parquet(output_path)


def run_thread_pages(spark: SparkSession, posts_path: str, votes_path: str, output_path: str, page_size: int = 30, fmt: str = "parquet") -> None:
    """Write the pages in order of question, replacing earlier output.

    Each file holds a range of questions, so a reader that asks for one question opens one
    file and skips the row groups without it.
    """
    pages = activity.thread_pages(read_posts(spark, posts_path, fmt), read_input(spark, votes_path), page_size)
    in_order = pages.repartitionByRange("question_id", "page").sortWithinPartitions("question_id", "page")
    in_order.write.mode("overwrite").parquet(output_path)


def read_thread(spark: SparkSession, pages_path: str, question_id: int) -> DataFrame:
    """The pages of one question, as written by :func:`run_thread_pages`."""
    return spark.read.parquet(pages_path).where(F.col("question_id") == question_id)
