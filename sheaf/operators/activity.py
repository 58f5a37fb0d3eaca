"""How a forum is used over time: waiting questions, bursts of answers, vocabulary, votes.

Each report first reduces the posts to one row per thread, hour, month or number of votes.
Running totals then go over these few rows, never over posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.text import long_tokens_in, lower_then_clean, month_key
from sheaf.operators.forum import ANSWER, QUESTION, net_votes, one_copy, posts_once, thread_stats
from sheaf.operators.text import MIN_PAIR_LEN, MIN_PHRASE_COUNT, body_pairs

HOUR = 3_600_000_000  # microseconds


def _asked_questions(posts: DataFrame) -> DataFrame:
    """``started`` and ``first_answer`` (null without one) of every question with a time."""
    return thread_stats(posts).where((F.col("starter_type") == QUESTION) & F.col("started").isNotNull())


def open_questions_by_day(posts: DataFrame) -> DataFrame:
    """``day, asked, answered, open_questions`` for every day from the first question to the last post.

    A question is open from its own time to that of its earliest answer, or not at all if
    that is dated before it. ``open_questions`` counts those open at the end of the day.
    """
    asked = _asked_questions(posts)
    day = lambda c: F.to_date(c)
    moves = asked.select(
        F.inline(F.array(
            F.struct(day(F.col("started")).alias("day"), F.lit(1).alias("asked"), F.lit(0).alias("answered")),
            F.struct(day(F.greatest("started", "first_answer")).alias("day"),
                     F.lit(0).alias("asked"), F.col("first_answer").isNotNull().cast("int").alias("answered")),
        ))
    )
    moves = moves.groupBy("day").agg(F.sum("asked").alias("asked"), F.sum("answered").alias("answered"))
    last = posts.where(F.col("post_type").isNotNull()).agg(F.max(day(F.col("created"))).alias("last"))
    span = moves.agg(F.min("day").alias("first")).join(last)
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(moves, "day", "left").select("day", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("asked", "answered")))
    # One row per day of the calendar.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("open_questions", F.sum(F.col("asked") - F.col("answered")).over(upto))


def answer_share_by_hour(posts: DataFrame, hours: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """``month, questions`` and ``within_Nh``: the share of the month's questions answered within N hours."""
    wait = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("first_answer"))
    shares = [(F.count_if(wait <= h * HOUR).cast("double") / F.count("*")).alias(f"within_{h}h") for h in hours]
    return _asked_questions(posts).groupBy(month_key(F.col("started")).alias("month")).agg(F.count("*").alias("questions"), *shares)


def answer_bursts(posts: DataFrame, gap: int = HOUR) -> DataFrame:
    """``thread_id, started, ended, answers`` of every burst: answers each less than ``gap`` microseconds after the one before.

    Answers in the same slice of ``gap`` always belong together, so each thread is first
    reduced to one row per slice. Only these rows are put in order, at most one for each slice
    of the calendar however many answers a thread has.
    """
    answers = one_copy(posts.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull() & F.col("created").isNotNull()), "parent_id", "created")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created"))
    slices = answers.groupBy(F.col("parent_id").alias("thread_id"), F.floor(micros / gap).alias("slice"))
    slices = slices.agg(F.min("created").alias("started"), F.max("created").alias("ended"), F.count("*").alias("answers"))
    in_order = Window.partitionBy("thread_id").orderBy("started")
    pause = F.timestamp_diff("MICROSECOND", F.lag("ended").over(in_order), F.col("started"))
    slices = slices.withColumn("first", F.coalesce(pause >= gap, F.lit(True)).cast("int"))
    slices = slices.withColumn("burst", F.sum("first").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return slices.groupBy("thread_id", "burst").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("answers").alias("answers")
    ).drop("burst")


def vote_concentration(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """``top_percent, posts, votes, share``: what the most-voted 1 to 100 per cent of posts have of all votes.

    How many posts have each number of votes says everything, since the order among equals
    doesn't matter. These numbers are far fewer than posts (n different ones need n * n / 2
    votes), so the running totals go over a short list.
    """
    counts = votes.where(F.col("vote").isNotNull()).groupBy("post_id").agg(F.count("*").alias("each"))
    each = one_copy(posts, "post_id").join(counts, "post_id", "left").groupBy(F.coalesce("each", F.lit(0)).alias("each")).agg(F.count("*").alias("n"))
    upto = Window.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    steps = each.select(
        "each", F.sum("n").over(upto).alias("upto"), (F.sum("n").over(upto) - F.col("n")).alias("above"), F.sum("n").over(whole).alias("posts_in_all"),
        (F.sum(F.col("n") * F.col("each")).over(upto) - F.col("n") * F.col("each")).alias("votes_above"),
        F.sum(F.col("n") * F.col("each")).over(whole).alias("votes_in_all"),
    )
    # The percentages whose last post has this number of votes.
    low, high = F.expr("100 * above div posts_in_all + 1"), F.expr("100 * upto div posts_in_all")
    steps = steps.where(low <= high).withColumn("top_percent", F.explode(F.sequence(low, high)))
    steps = steps.withColumn("posts", F.expr("(top_percent * posts_in_all + 99) div 100"))
    steps = steps.withColumn("votes", F.col("votes_above") + (F.col("posts") - F.col("above")) * F.col("each"))
    share = F.when(F.col("votes_in_all") > 0, F.col("votes").cast("double") / F.col("votes_in_all"))
    return steps.select(F.col("top_percent").cast("int").alias("top_percent"), "posts", "votes", share.alias("share"))


def thread_vote_concentration(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """``question_id, answer_id, best_upvotes, all_upvotes, share``: the best answer's part of a question's upvotes.

    The best answer has the most net votes, and the smallest id among equals. Only positive
    votes count as upvotes.
    """
    p = one_copy(posts.where(F.col("post_type").isNotNull()), "post_type", "parent_id")
    zero = F.lit(0).cast("bigint")
    totals = votes.groupBy("post_id").agg(F.sum("vote").alias("net"), F.sum(F.greatest("vote", zero)).alias("up"))
    answers = p.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull()).join(totals, "post_id", "left")
    best = F.max(F.struct(F.coalesce("net", zero).alias("net"), (-F.col("post_id")).alias("id"), F.coalesce("up", zero).alias("up"))).alias("best")
    per_question = answers.groupBy("parent_id").agg(best, F.coalesce(F.sum("up"), zero).alias("all_upvotes"))
    questions = p.where(F.col("post_type") == QUESTION).select(F.col("post_id").alias("parent_id"))
    return per_question.join(questions, "parent_id", "left_semi").select(
        F.col("parent_id").alias("question_id"), (-F.col("best.id")).alias("answer_id"), F.col("best.up").alias("best_upvotes"), "all_upvotes",
        F.when(F.col("all_upvotes") > 0, F.col("best.up").cast("double") / F.col("all_upvotes")).alias("share"),
    )


def related_questions(posts: DataFrame, k: int = 5, common: int = MIN_PHRASE_COUNT, min_len: int = MIN_PAIR_LEN) -> DataFrame:
    """``question_id, rank, related_id, shared``: for each question the ``k`` that share most phrases with it.

    Phrases seen ``common`` times or more over all posts say little and are left out. That
    also bounds the work: a phrase that is left has fewer than ``common`` questions.
    """
    bodies = posts_once(posts.where(F.col("body").isNotNull()).select("post_id", "post_type", "body"))
    pairs = body_pairs(F.col("body"), min_len)
    total = bodies.select(F.explode(pairs).alias("phrase")).groupBy("phrase").agg(F.count("*").alias("total"))
    # A phrase of two questions occurs twice at least.
    rare = total.where((F.col("total") > 1) & (F.col("total") < common)).select("phrase")
    asked = bodies.where(F.col("post_type") == QUESTION).select("post_id", F.explode(F.array_distinct(pairs)).alias("phrase"))
    # A phrase's questions gather in one row, once it is known to be rare.
    alike = asked.join(rare, "phrase", "left_semi").groupBy("phrase").agg(F.collect_list("post_id").alias("ids"))
    # Two questions are counted together once, and then listed for either of them.
    met = alike.select("ids", F.explode("ids").alias("one")).select("one", F.explode("ids").alias("other")).where("one < other")
    shared = met.groupBy("one", "other").agg(F.count("*").alias("shared"))
    listed = lambda a, b: F.struct(F.col(a).alias("question_id"), F.col(b).alias("related_id"), "shared")
    both = shared.select(F.inline(F.array(listed("one", "other"), listed("other", "one"))))
    order = Window.partitionBy("question_id").orderBy(F.desc("shared"), "related_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("question_id", "rank", "related_id", "shared")


#: Base-2 logarithm of a vocabulary sketch's size: a standard error of 0.8 per cent in 16 KB.
SKETCH_BITS = 14


def monthly_vocabulary(posts: DataFrame) -> DataFrame:
    """``month, tokens, words`` of post bodies: ``words`` is a sketch of the month's vocabulary that merges with others."""
    bodies = posts_once(posts.where(F.col("created").isNotNull() & F.col("body").isNotNull()).select("post_id", "created", "body"))
    tokens = bodies.select(month_key(F.col("created")).alias("month"), F.explode(long_tokens_in(lower_then_clean(F.col("body")), 1)).alias("word"))
    return tokens.groupBy("month").agg(F.count("*").alias("tokens"), F.hll_sketch_agg("word", F.lit(SKETCH_BITS)).alias("words"))


def vocabulary_by_period(months: DataFrame) -> DataFrame:
    """``period, distinct_words, tokens`` per month, quarter and year, from :func:`monthly_vocabulary` alone."""
    year = F.substring("month", 1, 4)
    quarter = F.concat(year, F.lit("-Q"), F.expr("(int(substring(month, 6, 2)) + 2) div 3"))
    periods = months.select(F.explode(F.array("month", quarter, year)).alias("period"), "tokens", "words")
    merged = periods.groupBy("period").agg(F.hll_union_agg("words").alias("words"), F.sum("tokens").alias("tokens"))
    return merged.select("period", F.hll_sketch_estimate("words").alias("distinct_words"), "tokens")


def thread_pages(posts: DataFrame, votes: DataFrame, page_size: int = 30) -> DataFrame:
    """One row per question and page of ``page_size`` answers, the best-voted answers first.

    ``question_id, page, pages, question_created, question_body, question_votes, answers``
    (``post_id, votes, created, body``; the smaller id first among equals). A question without
    answers has one page without any. Places are found from ids and votes alone; then each
    body goes straight to its page, so a thread's answers never meet in one task.
    """
    from sheaf.operators.ranking import number_rows

    p = one_copy(posts.where(F.col("post_type").isNotNull()), "post_type", "parent_id")
    totals = net_votes(votes)
    with_votes = lambda rows: rows.join(totals, "post_id", "left").withColumn("votes", F.coalesce("votes", F.lit(0).cast("bigint")))
    questions = with_votes(p.where(F.col("post_type") == QUESTION).select("post_id"))
    answers = p.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull()).select("post_id", F.col("parent_id").alias("question_id"))
    answers = answers.join(questions.select(F.col("post_id").alias("question_id")), "question_id", "left_semi")
    placed = number_rows(with_votes(answers), ["question_id"], [F.desc("votes"), F.asc("post_id")], "place")
    sizes = placed.groupBy(F.col("question_id").alias("post_id")).agg(F.max("place").alias("n"))
    pages = F.greatest(F.lit(1), F.ceil(F.coalesce("n", F.lit(0)) / page_size)).cast("int")
    questions = questions.join(sizes, "post_id", "left").select("post_id", F.col("votes").alias("question_votes"), pages.alias("pages"))
    stored = posts.select("post_id", "created", "body")
    text = placed.join(stored, "post_id").dropDuplicates(["post_id"])
    page = (F.floor((F.col("place") - 1) / page_size) + 1).cast("int").alias("page")
    lists = text.groupBy("question_id", page).agg(F.sort_array(F.collect_list(F.struct("place", "post_id", "votes", "created", "body"))).alias("answers"))
    fronts = questions.join(stored, "post_id").dropDuplicates(["post_id"]).select(
        F.col("post_id").alias("question_id"), F.explode(F.sequence(F.lit(1), "pages")).alias("page"), "pages",
        F.col("created").alias("question_created"), F.col("body").alias("question_body"), "question_votes",
    )
    item = lambda a: F.struct(a["post_id"].alias("post_id"), a["votes"].alias("votes"), a["created"].alias("created"), a["body"].alias("body"))
    full = fronts.join(lists, ["question_id", "page"], "left")
    none = F.array().cast("array<struct<post_id: bigint, votes: bigint, created: timestamp_ntz, body: string>>")
    return full.withColumn("answers", F.coalesce(F.transform("answers", item), none))
