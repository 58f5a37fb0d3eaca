"""Command-line entry points for the batch jobs (``spark-submit -m sheaf JOB ...``).

Every job reads its inputs from the given paths and writes its outputs there, replacing
earlier output unless it appends to a database table. Database URLs and credentials are
run-time options (``--url``, ``--user``, ``--password-env``), never part of the code.
"""

from __future__ import annotations

import argparse
import json
import os

from sheaf.plans import activity, exams, forum, instalments, loans, prices, prose, shop, subjects
from sheaf.session import build_session


def _db_props(args) -> dict:
    props = {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    return props


def _db(p):
    p.add_argument("--url", required=True)
    p.add_argument("--user")
    p.add_argument("--password-env", help="name of the environment variable holding the password")
    p.add_argument("--driver")


JOBS = {
    "word-count": (prose.run_word_count, ["input", "output"]),
    "vowel-count": (prose.run_vowel_count, ["input", "output"]),
    "subject-average": (exams.run_subject_average, ["input", "output"]),
    "school-subject-average": (exams.run_school_subject_average, ["input", "output"]),
    "top-school": (exams.run_top_school, ["input", "intermediate", "output"]),
    "top-school-passing": (exams.run_top_school_passing, ["input", "output"]),
    "passing-average-audited": (exams.run_passing_average_audited, ["input", "output", "rejected"]),
    "max-score": (exams.run_max_score, ["input", "output"]),
    "ordered-scores": (exams.run_scores_secondary_sort, ["input", "output"]),
    "forum-ingest": (forum.run_forum_ingest, ["input", "output", "quarantine"]),
    "questions-by-month": (forum.run_questions_by_month, ["input", "output"]),
    "thread-report": (forum.run_thread_report, ["input", "output"]),
    "forum-combined": (forum.run_forum_combined, ["input", "output"]),
    "vote-totals": (forum.run_vote_totals, ["input", "output"]),
    "popular-questions": (forum.run_popular_questions, ["totals", "posts", "output"]),
    "phrases": (forum.run_phrases, ["input", "output"]),
    "phrases-audited": (forum.run_phrases_audited, ["input", "output", "log"]),
    "posts-snapshot": (forum.run_posts_snapshot, ["input", "output"]),
    "loan-summaries": (loans.run_loan_summaries, ["ratings", "loans", "payments", "output"]),
    "loan-risk": (loans.run_loan_risk, ["ratings", "loans", "payments", "summaries"]),
    "cash-forecast": (instalments.run_cash_forecast, ["ratings", "loans", "payments", "output"]),
    "region-prices": (prices.run_region_prices, ["input", "output", "quarantine"]),
    "customer-totals": (shop.run_customer_totals, ["customers", "orders", "output"]),
    "dump-reports": (forum.run_dump_reports, ["input", "output_root", "quarantine"]),
    "monthly-vocabulary": (activity.run_monthly_vocabulary, ["input", "months", "output"]),
    "thread-pages": (activity.run_thread_pages, ["posts", "votes", "output"]),
    "concordance": (prose.run_concordance, ["input", "output"]),
    "adjusted-league": (subjects.run_adjusted_league, ["input", "league", "ease"]),
}

# optional settings per job: flag -> (keyword, type)
OPTIONS = {
    "top-school": {"--handoff": ("handoff", str)},
    "top-school-passing": {"--above": ("above", int)},
    "passing-average-audited": {"--above": ("above", int)},
    "thread-report": {"--mode": ("mode", str)},
    "popular-questions": {"--above": ("above", int)},
    "phrases": {"--mode": ("mode", str), "--min-count": ("min_count", int)},
    "loan-summaries": {"--cutoff": ("cutoff", str)},
    "loan-risk": {"--cutoff": ("cutoff", str)},
    "cash-forecast": {"--cutoff": ("cutoff", str)},
    "region-prices": {"--sep": ("sep", str)},
    "customer-totals": {"--sep": ("sep", str)},
    "thread-pages": {"--page-size": ("page_size", int)},
    "word-count": {"--min-len": ("min_len", int)},
}
FORMATS = {"word-count", "vowel-count", "subject-average", "school-subject-average", "top-school", "top-school-passing", "passing-average-audited",
           "max-score", "vote-totals", "loan-summaries", "loan-risk", "forum-ingest", "ordered-scores", "questions-by-month",
           "thread-report", "forum-combined", "popular-questions", "phrases", "phrases-audited", "posts-snapshot"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sheaf")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, paths) in JOBS.items():
        p = sub.add_parser(name)
        for a in paths:
            p.add_argument(a)
        for flag, (_, typ) in OPTIONS.get(name, {}).items():
            p.add_argument(flag, type=typ)
        if name in FORMATS:
            p.add_argument("--fmt", choices=["parquet", "records", "lines"])
        if name == "loan-risk":
            p.add_argument("--url")
            p.add_argument("--user")
            p.add_argument("--password-env")
            p.add_argument("--driver")
    for name in ("publish-monthly-questions", "region-quantity"):
        p = sub.add_parser(name)
        _db(p)
        if name == "publish-monthly-questions":
            p.add_argument("input")
        else:
            p.add_argument("--table", default="region_sales")
            p.add_argument("--output", help="write region<TAB>quantity lines here instead of table results")
    args = parser.parse_args(argv)
    spark = build_session(f"sheaf-{args.job}")
    if args.job == "publish-monthly-questions":
        forum.run_publish_monthly_questions(spark, args.input, args.url, _db_props(args))
        return
    if args.job == "region-quantity":
        shop.run_region_quantity(spark, args.url, _db_props(args), args.table, args.output)
        return
    fn, paths = JOBS[args.job]
    kwargs = {kw: getattr(args, flag[2:].replace("-", "_")) for flag, (kw, _) in OPTIONS.get(args.job, {}).items()}
    kwargs = {k: v for k, v in kwargs.items() if v is not None}
    if getattr(args, "fmt", None):
        kwargs["fmt"] = args.fmt
    if args.job == "loan-risk" and args.url:
        kwargs["url"], kwargs["properties"] = args.url, _db_props(args)
    result = fn(spark, *[getattr(args, a) for a in paths], **kwargs)
    if args.job == "loan-risk":
        result = {"future_loans": result[1]}
    if isinstance(result, dict):
        print(json.dumps(result))
    elif isinstance(result, int):
        print(result)


if __name__ == "__main__":
    main()
