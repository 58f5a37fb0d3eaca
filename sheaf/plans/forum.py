"""Forum reports and jobs: threads, months, votes, phrases and the raw dump ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from sheaf.operators import forum, text
from sheaf.plans.common import read_input
from sheaf.session import checkpoint_root
from sheaf.sources.forum_dump import parse_dump_lines, resolve_parsed, split_dump
from sheaf.sources.jdbc import write_table
from sheaf.sources.lines import key_ordered, write_key_value, write_keys
from sheaf.sources.tables import table

POST_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("post_type", IntegerType()),
        StructField("parent_id", LongType()),
        StructField("created", TimestampNTZType()),
        StructField("n_comments", IntegerType()),
        StructField("body", StringType()),
    ]
)
VOTE_SCHEMA = StructType([StructField("post_id", LongType()), StructField("vote", LongType())])


def _posts(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "forum_posts")


def _votes(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "post_votes")


def _bodies(posts: DataFrame, *cols: str) -> DataFrame:
    """Posts that have a body, with the number of their copies."""
    return forum.with_copies(posts.where(F.col("body").isNotNull()).select("post_id", "body", *cols))


# One copy per post id; every report below starts from this view of the table.
POSTS_SQL = "(SELECT DISTINCT * FROM forum_posts)"

THREADS_SQL = f"""
(SELECT CASE WHEN post_type = 2 THEN parent_id ELSE post_id END AS thread_id,
        CAST(count_if(post_type = 2) AS BIGINT) AS responses
 FROM {POSTS_SQL} p
 WHERE post_type IS NOT NULL AND NOT (post_type = 2 AND parent_id IS NULL)
 GROUP BY 1)
"""


# ---- reports -----------------------------------------------------------------------

def forum_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts parsed from the raw dump; malformed and conflicting lines set aside."""
    return split_dump(table(spark, tables_dir, "forum_export_lines"))[0]


def forum_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dump lines that fail parsing, with the first failing rule."""
    return split_dump(table(spark, tables_dir, "forum_export_lines"))[1]


def questions_by_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions posted per calendar month."""
    return forum.questions_by_month(_posts(spark, tables_dir))


QUESTIONS_BY_MONTH_SQL = f"""
SELECT strftime(created, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS questions
FROM {POSTS_SQL} p WHERE post_type = 1 AND created IS NOT NULL GROUP BY 1
"""


def questions_by_month_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly counts a publish run inserts into table ``qbd`` (see :func:`run_publish_monthly_questions`)."""
    return forum.questions_by_month(_posts(spark, tables_dir))


def response_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers in every thread, zero included."""
    return forum.response_counts(_posts(spark, tables_dir))


RESPONSE_COUNTS_SQL = f"SELECT * FROM {THREADS_SQL} t"


def busy_threads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads with at least twenty answers."""
    return forum.busy_threads(_posts(spark, tables_dir))


BUSY_THREADS_SQL = f"SELECT thread_id FROM {THREADS_SQL} t WHERE responses >= 20"


def unanswered_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that start a thread and never received an answer."""
    return forum.unanswered_posts(_posts(spark, tables_dir))


UNANSWERED_POSTS_SQL = f"""
SELECT post_id FROM {POSTS_SQL} p
WHERE post_type IS NOT NULL AND post_type <> 2
  AND post_id NOT IN (SELECT parent_id FROM {POSTS_SQL} a WHERE post_type = 2 AND parent_id IS NOT NULL)
"""


def forum_reports(posts: DataFrame, min_count: int = 200, min_responses: int = 20) -> dict[str, DataFrame]:
    """The four combined reports over one input: phrases, months, busy and unanswered."""
    threads = forum.thread_stats(posts)
    return {
        "phrases": text.phrase_counts(_bodies(posts), min_count=min_count, stop_mode="single_pass"),
        "months": forum.questions_by_month(posts),
        "busy": threads.where(F.col("responses") >= min_responses).select("thread_id", "responses"),
        "unanswered": threads.where((F.col("responses") == 0) & F.col("starter_type").isNotNull()).select(
            F.col("thread_id").alias("post_id")
        ),
    }


def dump_reports(lines: DataFrame, min_count: int = 200, min_responses: int = 20) -> dict[str, DataFrame]:
    """The combined reports over a raw dump, and ``rejects``: the lines set aside, with the reason.

    The dump is parsed once. What that gives, and the posts made of it, are written to the
    shared checkpoint folder for all reports to read.
    """
    checkpoint_root(lines.sparkSession)
    posts, rejects = resolve_parsed(parse_dump_lines(lines).checkpoint())
    return forum_reports(posts.checkpoint(), min_count, min_responses) | {"rejects": rejects}


def _in_one_table(reports: dict[str, DataFrame]) -> DataFrame:
    """The reports as ``(report, key, value)``."""
    columns = {"phrases": ("phrase", "count"), "months": ("month", "questions"), "busy": ("thread_id", "responses"), "unanswered": ("post_id", None), "reasons": ("reason", "lines")}
    parts = [
        df.select(F.lit("rejects" if name == "reasons" else name).alias("report"), F.col(columns[name][0]).cast("string").alias("key"),
                  (F.col(columns[name][1]) if columns[name][1] else F.lit(None)).cast("bigint").alias("value"))
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def forum_combined_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four forum reports as one ``(report, key, value)`` table."""
    return _in_one_table(forum_reports(_posts(spark, tables_dir)))


def forum_reports_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports straight from the raw dump, and how many lines were set aside for each reason."""
    reports = dump_reports(table(spark, tables_dir, "forum_export_lines"))
    reasons = reports.pop("rejects").groupBy("reason").agg(F.count("*").alias("lines"))
    return _in_one_table(reports | {"reasons": reasons})


def vote_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net vote total of every post with a vote."""
    return forum.net_votes(_votes(spark, tables_dir))


VOTE_TOTALS_SQL = """
SELECT post_id, CAST(SUM(vote) AS BIGINT) AS votes FROM post_votes WHERE vote IS NOT NULL GROUP BY post_id
"""


def popular_questions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions with more than one hundred net votes, with their text."""
    return forum.popular_questions(_votes(spark, tables_dir), _posts(spark, tables_dir))


POPULAR_QUESTIONS_SQL = f"""
SELECT v.post_id, v.votes, p.body FROM ({VOTE_TOTALS_SQL}) v
JOIN {POSTS_SQL} p ON p.post_id = v.post_id AND p.post_type = 1
WHERE v.votes > 100
"""


def thread_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: month, answers, comments on answers and net votes."""
    return forum.thread_activity(_posts(spark, tables_dir), _votes(spark, tables_dir))


THREAD_ACTIVITY_SQL = f"""
SELECT q.post_id, strftime(q.created, '%Y-%m') AS month,
       CAST(COALESCE(a.answers, 0) AS BIGINT) AS answers,
       CAST(COALESCE(a.comments, 0) AS BIGINT) AS answer_comments,
       CAST(COALESCE(v.votes, 0) AS BIGINT) AS net_votes
FROM {POSTS_SQL} q
LEFT JOIN (SELECT parent_id, COUNT(*) AS answers, SUM(COALESCE(n_comments, 0)) AS comments
           FROM {POSTS_SQL} x WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id) a
  ON a.parent_id = q.post_id
LEFT JOIN ({VOTE_TOTALS_SQL}) v ON v.post_id = q.post_id
WHERE q.post_type = 1
"""


def top_answer_per_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-voted answer of each answered question."""
    return forum.top_answer_per_thread(_posts(spark, tables_dir), _votes(spark, tables_dir))


TOP_ANSWER_SQL = f"""
SELECT question_id, answer_id, votes, answers FROM (
  SELECT a.parent_id AS question_id, a.post_id AS answer_id,
         CAST(COALESCE(v.votes, 0) AS BIGINT) AS votes,
         CAST(COUNT(*) OVER (PARTITION BY a.parent_id) AS BIGINT) AS answers,
         row_number() OVER (PARTITION BY a.parent_id ORDER BY COALESCE(v.votes, 0) DESC, a.post_id) AS rn
  FROM {POSTS_SQL} a LEFT JOIN ({VOTE_TOTALS_SQL}) v ON v.post_id = a.post_id
  WHERE a.post_type = 2 AND a.parent_id IN (SELECT post_id FROM {POSTS_SQL} q WHERE post_type = 1)
) r WHERE rn = 1
"""


def unanswered_questions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month all questions and those never answered."""
    return forum.unanswered_questions_by_month(_posts(spark, tables_dir))


UNANSWERED_BY_MONTH_SQL = f"""
SELECT strftime(created, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS questions,
       CAST(count_if(post_id NOT IN (SELECT parent_id FROM {POSTS_SQL} a
                                     WHERE post_type = 2 AND parent_id IS NOT NULL)) AS BIGINT) AS unanswered
FROM {POSTS_SQL} q WHERE post_type = 1 AND created IS NOT NULL GROUP BY 1
"""


def first_answer_latency_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours from question to first answer, per month of asking."""
    return forum.first_answer_latency_by_month(_posts(spark, tables_dir))


FIRST_ANSWER_LATENCY_SQL = f"""
SELECT strftime(q.created, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS answered,
       AVG(CAST(epoch_us(a.first) - epoch_us(q.created) AS DOUBLE) / 3.6e9) AS mean_wait_hours
FROM {POSTS_SQL} q
JOIN (SELECT parent_id, MIN(created) AS first FROM {POSTS_SQL} x
      WHERE post_type = 2 AND parent_id IS NOT NULL AND created IS NOT NULL GROUP BY parent_id) a
  ON a.parent_id = q.post_id
WHERE q.post_type = 1 AND q.created IS NOT NULL
GROUP BY 1
"""


def answer_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many threads have each number of answers."""
    return forum.answer_count_histogram(_posts(spark, tables_dir))


ANSWER_COUNT_HISTOGRAM_SQL = f"""
SELECT responses, CAST(COUNT(*) AS BIGINT) AS threads FROM {THREADS_SQL} t GROUP BY responses
"""


def posts_snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table with re-exported copies collapsed, one row per post id."""
    return forum.dedup_posts(_posts(spark, tables_dir))


POSTS_SNAPSHOT_SQL = "SELECT DISTINCT * FROM forum_posts"


def common_phrases_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent pairs of long words seen at least 200 times over all post bodies."""
    return text.phrase_counts(_bodies(_posts(spark, tables_dir)))


def common_phrases_stopped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common phrases after the stop substrings are deleted once each."""
    return text.phrase_counts(_bodies(_posts(spark, tables_dir)), stop_mode="single_pass")


def common_phrases_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common phrases after the stop substrings are deleted until none is left."""
    return text.phrase_counts(_bodies(_posts(spark, tables_dir)), stop_mode="fixpoint")


def common_phrases_audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-substring phrase counts of the audited job (side outputs: see the two below)."""
    return text.phrase_counts(_bodies(_posts(spark, tables_dir)), stop_mode="single_pass")


def phrase_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-token counts by length and the number of pairs the length test removes."""
    return text.phrase_audit_counts(_bodies(_posts(spark, tables_dir)))


def rejected_j_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs failing the length test in which either word starts with ``j``."""
    return text.rejected_phrases(_bodies(_posts(spark, tables_dir)))


def phrase_trends_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases seen at least 20 times within a calendar month."""
    return text.phrase_trends_by_month(_bodies(_posts(spark, tables_dir).where(F.col("created").isNotNull()), "created"))


def approx_frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter phrases (at least 0.1% of all pairs) found in bounded memory."""
    return text.frequent_phrases(forum.posts_once(_posts(spark, tables_dir).where(F.col("body").isNotNull()).select("post_id", "body")))


# ---- jobs with paths ---------------------------------------------------------------

def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Posts from Parquet, or the valid ones of a raw dump (``lines``)."""
    found = read_input(spark, path, fmt=fmt)
    return split_dump(found)[0] if fmt == "lines" else found


def run_forum_ingest(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, fmt: str = "lines") -> None:
    """Parse a dump into the posts table and quarantine bad lines with their reason."""
    lines = read_input(spark, input_path, fmt=fmt)
    posts, rejects = split_dump(lines)
    posts.write.mode("overwrite").parquet(output_path)
    rejects.write.mode("overwrite").parquet(quarantine_path)


def run_questions_by_month(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write ``month<TAB>count`` lines, replacing earlier output."""
    write_key_value(forum.questions_by_month(read_posts(spark, input_path, fmt)), output_path, "month", "questions")


def run_publish_monthly_questions(spark: SparkSession, input_path: str, url: str, properties: dict, table_name: str = "qbd", fmt: str = "parquet") -> DataFrame:
    """Append the monthly counts to ``table_name`` (date, questions) of the caller's database."""
    months = forum.questions_by_month(read_posts(spark, input_path, fmt))
    write_table(
        months, url, table_name, properties, mode="append",
        column_types="date VARCHAR(10)", rename={"month": "date"},
    )
    return months


def run_thread_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "20", min_responses: int = 20, fmt: str = "parquet") -> None:
    """``mode`` 20 writes busy thread ids; any other value writes unanswered post ids."""
    posts = read_posts(spark, input_path, fmt)
    if mode == "20":
        write_keys(forum.busy_threads(posts, min_responses), output_path, "thread_id")
    else:
        write_keys(forum.unanswered_posts(posts), output_path, "post_id")


def _write_reports(reports: dict[str, DataFrame], output_root: str) -> None:
    write_key_value(reports["phrases"], f"{output_root}/phrases", "phrase", "count")
    write_key_value(reports["months"], f"{output_root}/months", "month", "questions")
    write_keys(reports["busy"], f"{output_root}/busy", "thread_id")
    write_keys(reports["unanswered"], f"{output_root}/unanswered", "post_id")


def run_forum_combined(spark: SparkSession, input_path: str, output_root: str, fmt: str = "parquet") -> None:
    """All four forum reports on the posts, written to four outputs."""
    found = read_input(spark, input_path, fmt=fmt)
    _write_reports(dump_reports(found) if fmt == "lines" else forum_reports(found), output_root)


def run_dump_reports(spark: SparkSession, input_path: str, output_root: str, quarantine_path: str, fmt: str = "lines") -> None:
    """All four reports from a raw dump, and the lines set aside with their reason; earlier output is replaced."""
    reports = dump_reports(read_input(spark, input_path, fmt=fmt))
    _write_reports(reports, output_root)
    reports["rejects"].write.mode("overwrite").parquet(quarantine_path)


def run_vote_totals(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write ``id<TAB>total`` lines ordered by id as text."""
    totals = forum.net_votes(read_input(spark, input_path, VOTE_SCHEMA, fmt, sep="\t"))
    write_key_value(key_ordered(totals, "post_id", as_text=True), output_path, "post_id", "votes")


def run_popular_questions(spark: SparkSession, totals_path: str, posts_path: str, output_path: str, above: int = 100, fmt: str = "parquet") -> None:
    """Join saved vote totals (``id<TAB>total`` lines) to questions; write ``votes<TAB>id - ,body``."""
    from sheaf.functions.fields import unsigned_number
    from sheaf.sources.lines import read_key_value

    kv = read_key_value(spark, totals_path)
    # negative totals are not all digits and never qualify
    totals = kv.select(unsigned_number(F.col("key")).alias("post_id"), unsigned_number(F.col("value")).alias("votes"))
    totals = totals.where(F.col("votes") > above)
    popular = forum.questions_of(totals, read_posts(spark, posts_path, fmt))
    write_key_value(forum.popular_question_lines(popular), output_path, "votes", "label")


def run_phrases(spark: SparkSession, input_path: str, output_path: str, mode: str | None = None, min_count: int = 200, fmt: str = "parquet") -> None:
    """Write ``phrase<TAB>count`` lines; ``mode`` None, ``single_pass`` or ``fixpoint``."""
    bodies = _bodies(read_posts(spark, input_path, fmt))
    write_key_value(text.phrase_counts(bodies, min_count=min_count, stop_mode=mode), output_path, "phrase", "count")


def run_phrases_audited(spark: SparkSession, input_path: str, output_path: str, log_path: str, min_count: int = 200, fmt: str = "parquet") -> dict:
    """Stop-substring phrases, the audit counters and the log of rejected ``j`` pairs."""
    bodies = _bodies(read_posts(spark, input_path, fmt))
    per_body = text.phrase_audit_counts(bodies)
    write_key_value(text.phrase_counts(bodies, min_count=min_count, stop_mode="single_pass"), output_path, "phrase", "count")
    text.rejected_phrases(bodies).write.mode("overwrite").parquet(log_path)
    return {r["metric"]: r["value"] for r in per_body.collect()}


def run_posts_snapshot(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write the deduplicated posts table, replacing earlier output."""
    forum.dedup_posts(read_posts(spark, input_path, fmt)).write.mode("overwrite").parquet(output_path)


# ---- SQL statements of the phrase reports ----------------------------------------------

def _tokens_sql(stop: bool, with_created: bool = False) -> str:
    from sheaf.functions.substrings import STOP_SUBSTRINGS

    body = "lower(body)"
    if stop:
        for w in STOP_SUBSTRINGS:
            body = f"replace({body}, '{w}', '')"
    clean = rf"regexp_replace({body}, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')"
    toks = "CASE WHEN c <> '' AND rtrim(c, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(c, ' '), ' ') END"
    extra = ", created" if with_created else ""
    where = "body IS NOT NULL" + (" AND created IS NOT NULL" if with_created else "")
    return (
        f"(SELECT post_id{extra}, {toks} AS t FROM (SELECT post_id{extra}, {clean} AS c FROM "
        f"(SELECT DISTINCT post_id{extra}, body FROM forum_posts WHERE {where}) d) x)"
    )


def _pairs_sql(stop: bool, with_created: bool = False) -> str:
    extra = ", created" if with_created else ""
    return (
        f"(SELECT post_id{extra}, CAST(i AS INTEGER) AS pos, t[i] AS first, t[i + 1] AS second FROM "
        f"(SELECT post_id{extra}, t, unnest(range(1, len(t))) AS i FROM {_tokens_sql(stop, with_created)} y) z)"
    )


def _phrase_sql(stop: bool, min_count: int = 200) -> str:
    return (
        f"SELECT first || ' ' || second AS phrase, CAST(COUNT(*) AS BIGINT) AS count FROM {_pairs_sql(stop)} p "
        f"WHERE length(first) >= 4 AND length(second) >= 4 GROUP BY 1 HAVING COUNT(*) >= {min_count}"
    )


COMMON_PHRASES_SQL = _phrase_sql(False)
COMMON_PHRASES_STOPPED_SQL = _phrase_sql(True)

PHRASE_AUDIT_COUNTS_SQL = f"""
WITH w AS (SELECT unnest(t) AS tok FROM {_tokens_sql(True)} x),
     p AS (SELECT * FROM {_pairs_sql(True)} y)
SELECT 'short_0' AS metric, (SELECT CAST(count_if(length(tok) = 0) AS BIGINT) FROM w) AS value
UNION ALL SELECT 'short_1', (SELECT CAST(count_if(length(tok) = 1) AS BIGINT) FROM w)
UNION ALL SELECT 'short_2', (SELECT CAST(count_if(length(tok) = 2) AS BIGINT) FROM w)
UNION ALL SELECT 'short_3', (SELECT CAST(count_if(length(tok) = 3) AS BIGINT) FROM w)
UNION ALL SELECT 'phrases_removed', (SELECT CAST(count_if(length(first) < 4 OR length(second) < 4) AS BIGINT) FROM p)
"""

REJECTED_J_PHRASES_SQL = f"""
SELECT post_id, pos, first, second FROM {_pairs_sql(True)} p
WHERE (length(first) < 4 OR length(second) < 4) AND (starts_with(first, 'j') OR starts_with(second, 'j'))
"""

PHRASE_TRENDS_SQL = f"""
SELECT strftime(created, '%Y-%m') AS month, first || ' ' || second AS phrase, CAST(COUNT(*) AS BIGINT) AS count
FROM {_pairs_sql(False, True)} p WHERE length(first) >= 4 AND length(second) >= 4
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""

FORUM_COMBINED_SQL = f"""
SELECT 'phrases' AS report, phrase AS key, count AS value FROM ({COMMON_PHRASES_STOPPED_SQL}) a
UNION ALL SELECT 'months', month, questions FROM ({QUESTIONS_BY_MONTH_SQL}) b
UNION ALL SELECT 'busy', CAST(thread_id AS VARCHAR), responses FROM {THREADS_SQL} c WHERE responses >= 20
UNION ALL SELECT 'unanswered', CAST(post_id AS VARCHAR), CAST(NULL AS BIGINT) FROM ({UNANSWERED_POSTS_SQL}) d
"""


def posts_per_type_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of every type per month, to follow how answers and other kinds track questions."""
    return forum.posts_per_type_by_month(_posts(spark, tables_dir))


POSTS_PER_TYPE_BY_MONTH_SQL = f"""
SELECT strftime(created, '%Y-%m') AS month, post_type, CAST(COUNT(*) AS BIGINT) AS posts
FROM {POSTS_SQL} p WHERE post_type IS NOT NULL AND created IS NOT NULL GROUP BY 1, 2
"""


def vote_distribution_per_post_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How net vote totals are spread over questions, answers and the other kinds of post."""
    return forum.vote_distribution_by_type(_posts(spark, tables_dir), _votes(spark, tables_dir))


VOTE_DISTRIBUTION_SQL = f"""
SELECT p.post_type, CAST(COUNT(*) AS BIGINT) AS posts, CAST(COUNT(v.votes) AS BIGINT) AS voted,
       CAST(COALESCE(SUM(v.votes), 0) AS BIGINT) AS total_votes,
       CAST(SUM(v.votes) AS DOUBLE) / COUNT(v.votes) AS mean_votes,
       CAST(MIN(v.votes) AS BIGINT) AS min_votes, CAST(MAX(v.votes) AS BIGINT) AS max_votes
FROM {POSTS_SQL} p LEFT JOIN ({VOTE_TOTALS_SQL}) v ON v.post_id = p.post_id
WHERE p.post_type IS NOT NULL GROUP BY p.post_type
"""


# The dump rules restated in SQL: one trailing CR removed, split at the first tab, comma
# fields with trailing empty ones dropped, strict integers and real timestamps.
_DUMP_FIELDS_SQL = r"""
(SELECT line, s, tab, id_txt, f, len(f) AS n, f[1] AS type_txt, f[2] AS parent_txt, f[3] AS created_txt,
        f[4] AS comments_txt, array_to_string(list_slice(f, 5, len(f)), ',') AS body
 FROM (SELECT line, s, tab, substr(s, 1, tab - 1) AS id_txt,
              string_split(regexp_replace(substr(s, tab + 1), ',+$', ''), ',') AS f
       FROM (SELECT line, s, strpos(s, chr(9)) AS tab
             FROM (SELECT line, CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS s
                   FROM forum_export_lines) a) b) c)
"""

_DUMP_CHECKED_SQL = rf"""
(SELECT *, CASE
   WHEN s = '' THEN 'empty'
   WHEN tab = 0 THEN 'no_tab'
   WHEN NOT regexp_full_match(id_txt, '[0-9]{{1,19}}') OR TRY_CAST(id_txt AS BIGINT) IS NULL THEN 'bad_id'
   WHEN n < 4 THEN 'too_few_fields'
   WHEN NOT regexp_full_match(type_txt, '[+-]?[0-9]{{1,10}}') OR TRY_CAST(type_txt AS INTEGER) IS NULL THEN 'bad_type'
   WHEN TRY_CAST(type_txt AS INTEGER) = 2 AND (parent_txt IS NULL OR NOT regexp_full_match(parent_txt, '[+-]?[0-9]{{1,19}}')
        OR TRY_CAST(parent_txt AS BIGINT) IS NULL) THEN 'bad_parent'
   WHEN NOT regexp_full_match(created_txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}')
        OR try_strptime(created_txt, '%Y-%m-%dT%H:%M:%S.%g') IS NULL THEN 'bad_created'
   WHEN NOT regexp_full_match(comments_txt, '[+-]?[0-9]{{1,10}}') OR TRY_CAST(comments_txt AS INTEGER) IS NULL THEN 'bad_comments'
 END AS reason
 FROM {_DUMP_FIELDS_SQL} d)
"""

_DUMP_VALID_SQL = f"""
(SELECT *, COUNT(DISTINCT s) OVER (PARTITION BY id_txt) AS variants FROM {_DUMP_CHECKED_SQL} k WHERE reason IS NULL)
"""

FORUM_EXPORT_INGEST_SQL = f"""
SELECT DISTINCT CAST(id_txt AS BIGINT) AS post_id, CAST(type_txt AS INTEGER) AS post_type,
       CASE WHEN CAST(type_txt AS INTEGER) = 2 THEN CAST(parent_txt AS BIGINT) END AS parent_id,
       CAST(strptime(created_txt, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AS created,
       CAST(comments_txt AS INTEGER) AS n_comments, body
FROM {_DUMP_VALID_SQL} v WHERE variants = 1
"""

FORUM_EXPORT_REJECTS_SQL = f"""
SELECT line, reason FROM {_DUMP_CHECKED_SQL} k WHERE reason IS NOT NULL
UNION ALL SELECT line, 'duplicate_id' FROM {_DUMP_VALID_SQL} v WHERE variants > 1
"""


def answer_depth_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and maximum of answers per question for each month of asking."""
    return forum.answer_depth_by_month(_posts(spark, tables_dir))


ANSWER_DEPTH_SQL = f"""
SELECT strftime(q.created, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS questions,
       AVG(COALESCE(a.n, 0)) AS mean_answers, STDDEV_SAMP(COALESCE(a.n, 0)) AS stddev_answers,
       CAST(MAX(COALESCE(a.n, 0)) AS BIGINT) AS max_answers
FROM {POSTS_SQL} q
LEFT JOIN (SELECT parent_id, COUNT(*) AS n FROM {POSTS_SQL} x WHERE post_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id) a
  ON a.parent_id = q.post_id
WHERE q.post_type = 1 AND q.created IS NOT NULL GROUP BY 1
"""

# The combined reports over the posts of the dump instead of the posts table.
DUMP_REPORTS_SQL = f"""
WITH forum_posts AS ({FORUM_EXPORT_INGEST_SQL})
SELECT * FROM ({FORUM_COMBINED_SQL}) c
UNION ALL SELECT 'rejects', reason, COUNT(*) FROM ({FORUM_EXPORT_REJECTS_SQL}) r GROUP BY reason
"""
