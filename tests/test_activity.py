"""Reports on activity over hand-made rows, and those that SQL cannot state exactly."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import activity, instalments, ranking, subjects
from sheaf.plans import activity as plans
from sheaf.plans import forum, prose
from sheaf.sources.tables import table
from sheaf.streaming import jobs
from sheaf.streaming import table as vtable
from tests.oracle import connect

POST = "post_id bigint, post_type int, parent_id bigint, created timestamp_ntz, n_comments int, body string"


def at(hour, minute=0, day=1):
    return dt.datetime(2013, 3, day, hour, minute)


def post(post_id, parent=None, created=None, body="text"):
    return (post_id, 2 if parent else 1, parent, created, 0, body)


def test_bursts_end_after_a_whole_hour(spark):
    times = [at(10), at(10, 50), at(11, 40), at(12, 40)]
    posts = spark.createDataFrame([post(i, 99, t) for i, t in enumerate(times, 1)] + [post(1, 99, times[0])], POST)
    got = sorted(tuple(r) for r in activity.answer_bursts(posts).collect())
    assert got == [(99, at(10), at(11, 40), 3), (99, at(12, 40), at(12, 40), 1)]
    short = activity.answer_bursts(posts, gap=50 * 60_000_000).collect()
    assert len(short) == 4


def test_top_share_of_votes(spark):
    posts = spark.createDataFrame([post(i) for i in range(1, 5)], POST)
    votes = spark.createDataFrame([(1, -1)] * 6 + [(2, 5)] * 3 + [(3, 1), (3, None), (77, 1)], "post_id bigint, vote bigint")
    got = {r["top_percent"]: tuple(r)[1:] for r in activity.vote_concentration(posts, votes).collect()}
    assert sorted(got) == list(range(1, 101)) and got[30] == (2, 9, 0.9) and got[25] == (1, 6, 0.6) and got[100] == (4, 10, 1.0)
    assert activity.vote_concentration(posts.limit(0), votes).count() == 0
    assert all(r["share"] is None for r in activity.vote_concentration(posts, votes.limit(0)).collect())


def test_oldest_debt_is_paid_first(spark):
    day = lambda month: dt.date(2013, month, 1)
    rows = [(7, 1, day(3), 100, day(3), 60), (7, 2, day(4), 100, day(4), 100)]
    payments = spark.createDataFrame([(a, b, c, d, e, f) for a, b, c, d, e, f in rows],
                                     "loan_id bigint, pay_no int, due_date date, due_amount int, received_date date, received_amount int")
    payments = payments.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("due_amount", "received_amount")})
    got = sorted((r["pay_no"], r["settled_date"], r["days_late"]) for r in instalments.instalment_settlement(payments).collect())
    assert got == [(1, day(4), 31), (2, None, None)]


def test_more_payments_are_settled_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(instalments, "SETTLED_TOGETHER", 250)
    payments = spark.range(20_000).selectExpr(
        "id div 10 as loan_id", "cast(id % 10 as int) as pay_no", "date'2013-01-01' as due_date", "cast(5 as decimal(18,2)) as due_amount",
        "date'2013-01-02' as received_date", "cast(5 as decimal(18,2)) as received_amount")
    tasks = instalments.instalment_settlement(payments).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 20_000 and max(t["count"] for t in tasks) < 2 * 250


def test_places_in_a_group_spread_over_tasks(spark):
    rows = spark.range(20000).select(F.expr("if(id % 10 < 7, 1, id % 10)").alias("k"), (F.col("id") * 7919 % 20011).alias("v"))
    got = ranking.number_rows(rows, ["k"], [F.desc("v")], "place")
    wrong = got.withColumn("want", F.expr("row_number() over (partition by k order by v desc)")).where("place <> want")
    assert got.count() == 20000 and wrong.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_vocabulary_within_five_per_cent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = {r[0]: r[1:] for r in connect(tables).sql(plans.VOCABULARY_SQL).fetchall()}
    got = {r["period"]: (r["distinct_words"], r["tokens"]) for r in plans.vocabulary_by_period(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[p][1] == want[p][1] and abs(got[p][0] - want[p][0]) <= 0.05 * want[p][0] for p in want)


def test_ease_of_subjects_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(s, f"school{s % 4}", f"s{j}", int(rng.integers(0, 100))) for s in range(40) for j in rng.integers(0, 5, 4).tolist()]
    rows += [(100 + s, "other", f"t{j}", int(rng.integers(0, 100))) for s in range(9) for j in (0, 1)]  # linked with each other only
    scores = spark.createDataFrame([*rows, (1, None, "s0", 5), (1, "school1", "s0", None)], "student_id bigint, school string, subject string, score bigint")
    students, names = sorted({r[0] for r in rows}), sorted({r[2] for r in rows})
    x = np.zeros((len(rows), len(students) + len(names)))
    for i, (student, _, subject, _) in enumerate(rows):
        x[i, students.index(student)] = x[i, len(students) + names.index(subject)] = 1
    fit = np.linalg.lstsq(x, np.array([r[3] for r in rows], float), rcond=None)[0][len(students) :]
    for letter in "st":
        own = [names.index(r[2]) for r in rows if r[2][0] == letter]
        fit[[i for i, n in enumerate(names) if n[0] == letter]] -= fit[own].mean()
    ease = subjects.subject_ease(scores)
    got = {r["subject"]: r["ease"] for r in ease.collect()}
    assert [got[n] for n in names] == pytest.approx(fit.tolist(), abs=1e-8)
    league = {r["school"]: r for r in subjects.adjusted_league(scores, ease).collect()}
    own = [r for r in rows if r[1] == "school2"]
    assert league["school2"]["adjusted_mean"] == pytest.approx(np.mean([r[3] - got[r[2]] for r in own]))


def test_related_questions_of_odd_posts(spark):
    ask = lambda i, body: (i, 1, None, None, 0, body)
    rows = [ask(1, "Blue whale song, blue whale song"), ask(2, "blue whale SONG"), ask(3, "whale song"), ask(4, "rare bird"), ask(5, None), ask(6, "")]
    rows += [ask(2, "blue whale SONG"), ask(None, "blue whale"), (7, 2, 1, None, 0, "rare bird"), (8, None, None, None, 0, "whale song")]
    posts = spark.createDataFrame(rows, POST)
    related = lambda **kw: sorted(tuple(r) for r in activity.related_questions(posts, **kw).collect())
    assert related() == [(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 1), (3, 1, 1, 1), (3, 2, 2, 1)]
    assert related(k=1) == [(1, 1, 2, 2), (2, 1, 1, 2), (3, 1, 1, 1)]
    # "whale song" occurs five times, "blue whale" four times.
    assert related(common=5) == [(1, 1, 2, 1), (2, 1, 1, 1)] and related(common=4) == []
    assert activity.related_questions(posts.limit(0)).count() == 0


def test_phrases_are_summed_before_they_are_shuffled(spark, sf0001):
    plan = plans.related_questions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    by_phrase = [line for line in plan.splitlines() if "Exchange hashpartitioning(phrase" in line]
    assert len(by_phrase) == 2 and not any("post_id" in line for line in by_phrase)


def test_first_answers_in_any_order_of_arrival(spark, scratch):
    batches = [[post(5, 1, at(9)), post(1, None, at(8))], [post(4, 1, at(7, 30)), post(5, 1, at(9)), post(6, 2, at(9))], [post(3, 1, at(7, 30)), post(2, None, at(9, 30))]]
    want = [{(1, at(8), 5, at(9))}, {(1, at(8), 4, at(7, 30))}, {(1, at(8), 3, at(7, 30)), (2, at(9, 30), 6, at(9))}]
    for rows, expected in zip(batches, want, strict=True):
        frame = spark.createDataFrame(rows, POST)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        updates = jobs.first_answer_updates(jobs.stream_files(spark, f"{scratch}/in", frame.schema))
        jobs.start_upsert(updates, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
        found = vtable.read_table(spark, f"{scratch}/table", updates.schema, ["question_id"])
        assert {tuple(r) for r in found.where("asked is not null and answered is not null").collect()} == expected


def test_lookups_read_what_the_jobs_wrote(spark, sf0001, scratch):
    plans.run_thread_pages(spark, f"{sf0001}/forum_posts.parquet", f"{sf0001}/post_votes.parquet", f"{scratch}/pages", page_size=10)
    pages = plans.read_thread(spark, f"{scratch}/pages", 1).orderBy("page").collect()
    assert len(pages) == pages[0]["pages"] > 1 and all(len(p["answers"]) == 10 for p in pages[:-1])
    prose.run_concordance(spark, f"{sf0001}/text_lines.parquet", f"{scratch}/index")
    one = prose.look_up(spark, f"{scratch}/index", "The")
    lines = table(spark, sf0001, "text_lines").select("source", F.explode(F.split(F.lower("line"), " ")).alias("w")).where("w = 'the'")
    assert one.agg(F.sum("count")).first()[0] >= lines.count() > 0
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,the)]" in one._jdf.queryExecution().toString()


def test_dump_job_writes_every_report(spark, sf0001, scratch):
    forum.run_dump_reports(spark, f"{sf0001}/forum_export_lines.parquet", f"{scratch}/out", f"{scratch}/bad", fmt="parquet")
    reports = forum.forum_reports_from_dump(spark, sf0001)
    sizes = {r["report"]: r["count"] for r in reports.groupBy("report").count().collect()}
    for name in ("months", "unanswered"):
        assert spark.read.text(f"{scratch}/out/{name}").count() == sizes[name] > 0
    assert spark.read.parquet(f"{scratch}/bad").count() == reports.where("report = 'rejects'").agg(F.sum("value")).first()[0]
