"""Job entry points write the same results as the reports, as text lines."""

import os

from sheaf.cli import main
from sheaf.plans import forum, loans, prose
from sheaf.sources.lines import read_key_value, read_lines


def test_word_count_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "wc")
    main(["word-count", f"{sf0001}/text_lines.parquet", out, "--fmt", "parquet"])
    # a word may hold a tab, so a line splits at its last tab
    got = {w: int(c) for w, c in (r["line"].rsplit("\t", 1) for r in read_lines(spark, out).collect())}
    assert got == {r["word"]: r["count"] for r in prose.word_count_report(spark, sf0001).collect()}


def test_word_count_reads_text_folder(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # made-up prose files, one with CRLF line breaks
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("Remarkable things\r\nremarkable!\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("everything remarkable\n")
    out = os.path.join(scratch, "out")
    prose.run_word_count(spark, src, out)
    got = {r["key"]: int(r["value"]) for r in read_key_value(spark, out).collect()}
    assert got == {"remarkable": 3, "everything": 1}


def test_thread_report_modes(spark, sf0001, scratch):
    posts = f"{sf0001}/forum_posts.parquet"
    forum.run_thread_report(spark, posts, os.path.join(scratch, "busy"), mode="20")
    forum.run_thread_report(spark, posts, os.path.join(scratch, "none"), mode="0")
    busy = {int(r["line"]) for r in read_lines(spark, os.path.join(scratch, "busy")).collect()}
    none = {int(r["line"]) for r in read_lines(spark, os.path.join(scratch, "none")).collect()}
    assert busy == {r[0] for r in forum.busy_threads_report(spark, sf0001).collect()}
    assert none == {r[0] for r in forum.unanswered_posts_report(spark, sf0001).collect()}


def test_forum_ingest_job(spark, sf0001, scratch):
    forum.run_forum_ingest(
        spark, f"{sf0001}/forum_export_lines.parquet", os.path.join(scratch, "posts"), os.path.join(scratch, "q"), fmt="parquet"
    )
    assert spark.read.parquet(os.path.join(scratch, "posts")).count() == forum.forum_export_ingest(spark, sf0001).count()
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == forum.forum_export_rejects(spark, sf0001).count()


def test_loan_risk_job(spark, sf0001, scratch):
    m, future = loans.run_loan_risk(
        spark, f"{sf0001}/loan_ratings.parquet", f"{sf0001}/loans.parquet", f"{sf0001}/loan_payments.parquet",
        os.path.join(scratch, "summaries"),
    )
    want = sorted(tuple(r) for r in loans.loan_risk_metrics(spark, sf0001).collect())
    assert sorted(tuple(r) for r in m.collect()) == want
    assert future == loans.future_loan_audit(spark, sf0001).first()[0] > 0


def test_phrase_audit_job(spark, sf0001, scratch):
    counters = forum.run_phrases_audited(
        spark, f"{sf0001}/forum_posts.parquet", os.path.join(scratch, "p"), os.path.join(scratch, "log"), min_count=2
    )
    want = {r["metric"]: r["value"] for r in forum.phrase_audit_counts(spark, sf0001).collect()}
    assert counters == want
    assert spark.read.parquet(os.path.join(scratch, "log")).count() == forum.rejected_j_phrases(spark, sf0001).count()


def test_forum_combined_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    main(["forum-combined", f"{sf0001}/forum_posts.parquet", out])
    months = {r["key"]: int(r["value"]) for r in read_key_value(spark, f"{out}/months").collect()}
    assert months == {r["month"]: r["questions"] for r in forum.questions_by_month_report(spark, sf0001).collect()}
    unanswered = {int(r["line"]) for r in read_lines(spark, f"{out}/unanswered").collect()}
    assert unanswered == {r[0] for r in forum.unanswered_posts_report(spark, sf0001).collect()}


def test_loan_jobs_read_headerless_lines(spark, scratch):
    # made-up rating, loan and payment lines in their positional layouts
    files = {
        "ratings.txt": "1,2\n2,x\n",
        "loans.txt": "1,2007-06-04,3,300\n2,2015-06-04,3,300\n",
        "payments.txt": "1,1,2007-07-04,100,2007-07-04,100\n1,2,2007-08-04,100,2007-08-04,100\n1,3,2007-09-04,100,2007-09-04,100\n",
    }
    for name, body in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)

    def p(name):
        return os.path.join(scratch, name)

    out = os.path.join(scratch, "summaries")
    future = loans.run_loan_summaries(spark, p("ratings.txt"), p("loans.txt"), p("payments.txt"), out, fmt="records")
    rows = spark.read.parquet(out).collect()
    assert future == 1
    assert [(r["loan_id"], r["rating"], float(r["received"]), r["late_payments"], r["status"]) for r in rows] == [(1, 2, 300.0, 0, 0)]


def test_cli_options(spark, sf0001, scratch):
    from sheaf.operators.text import phrase_counts
    from sheaf.plans.forum import _bodies

    out = os.path.join(scratch, "phr")
    main(["phrases", f"{sf0001}/forum_posts.parquet", out, "--mode", "fixpoint", "--min-count", "2"])
    got = {}
    for r in read_lines(spark, out).collect():
        phrase, count = r["line"].rsplit("\t", 1)
        got[phrase] = int(count)
    bodies = _bodies(spark.read.parquet(f"{sf0001}/forum_posts.parquet"))
    assert got == {r[0]: r[1] for r in phrase_counts(bodies, min_count=2, stop_mode="fixpoint").collect()}
    src = os.path.join(scratch, "p.txt")
    with open(src, "w") as f:
        f.write("Coast;10\nCoast;30\n")  # made-up price lines with a chosen separator
    main(["region-prices", src, os.path.join(scratch, "o"), os.path.join(scratch, "q"), "--sep", ";"])
    assert [r["line"] for r in read_lines(spark, os.path.join(scratch, "o")).collect()] == ["Coast\t20.0"]


def test_vote_jobs_chain(spark, sf0001, scratch):
    totals = os.path.join(scratch, "totals")
    main(["vote-totals", f"{sf0001}/post_votes.parquet", totals])
    lines = [r["value"] for r in spark.read.text(totals).collect()]
    ids = [line.split("\t")[0] for line in lines]
    assert ids == sorted(ids)  # ordered by id as text
    want = {r["post_id"]: r["votes"] for r in forum.vote_totals_report(spark, sf0001).collect()}
    assert {int(k): int(v) for k, v in (line.split("\t") for line in lines)} == want
    out = os.path.join(scratch, "popular")
    main(["popular-questions", totals, f"{sf0001}/forum_posts.parquet", out, "--above", "0"])
    got = [r["value"] for r in spark.read.text(out).collect()]
    from sheaf.operators.forum import popular_questions

    pop = popular_questions(
        spark.read.parquet(f"{sf0001}/post_votes.parquet"), spark.read.parquet(f"{sf0001}/forum_posts.parquet"), above=0
    )
    expect = [f"{r['votes']}\t{r['post_id']} - ,{r['body'] or ''}" for r in pop.orderBy("post_id").collect()]
    assert got == expect


def test_forum_jobs_read_raw_lines(spark, sf0001, scratch):
    lines = os.path.join(scratch, "dump")
    spark.read.parquet(f"{sf0001}/forum_export_lines.parquet").select("line").write.text(lines)
    forum.run_questions_by_month(spark, lines, os.path.join(scratch, "months"), fmt="lines")
    got = {r["key"]: int(r["value"]) for r in read_key_value(spark, os.path.join(scratch, "months")).collect()}
    from sheaf.operators.forum import questions_by_month

    assert got == {r[0]: r[1] for r in questions_by_month(forum.forum_export_ingest(spark, sf0001)).collect()} and got


def test_top_school_job_keeps_commas(spark, scratch):
    from sheaf.plans import exams

    # made-up scores
    rows = [(1, "Hill, East", "art, basic", 60), (2, "Lake", "art, basic", 40), (3, "Lake", "art", 50)]
    spark.createDataFrame(rows, "student_id bigint, school string, subject string, score bigint").write.parquet(os.path.join(scratch, "s"))
    for handoff in ("text", "binary"):
        exams.run_top_school(spark, os.path.join(scratch, "s"), os.path.join(scratch, f"h-{handoff}"), os.path.join(scratch, handoff), handoff)
    got = [{r["key"].lower() for r in read_key_value(spark, os.path.join(scratch, h)).collect()} for h in ("text", "binary")]
    assert got == [{"art, basic", "art"}] * 2


def test_ordered_scores_job(spark, sf0001, scratch):
    main(["ordered-scores", f"{sf0001}/exam_scores.parquet", os.path.join(scratch, "o")])
    from sheaf.plans import exams

    assert spark.read.text(os.path.join(scratch, "o")).count() == exams.scores_secondary_sort(spark, sf0001).count()
