"""Streaming totals equal the batch reports, also after a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sheaf.operators import forum, loans, text
from sheaf.plans import forum as forum_plans
from sheaf.plans import prose, streams
from sheaf.sources.forum_dump import parse_dump_lines, split_dump
from sheaf.streaming import jobs
from sheaf.streaming import table as vtable
from tests.oracle import assert_same_rows


def _split_into_files(src, folder, parts, reverse=False):
    """Write the rows of one Parquet file as ``parts`` files, to arrive one by one."""
    t = pq.read_table(src)
    n = t.num_rows
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    os.makedirs(folder, exist_ok=True)
    for k, i in enumerate(order):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{k:04d}.parquet"))
    return t.schema


@pytest.mark.parametrize(
    "name,build,keys,batch",
    [
        ("post_votes", jobs.vote_totals_updates, ["post_id"], lambda df: forum.net_votes(df)),
        ("text_lines", jobs.word_count_updates, ["word"], lambda df: text.word_counts(df)),
        ("forum_posts", jobs.questions_by_month_updates, ["month"], lambda df: forum.questions_by_month(df)),
    ],
)
def test_stream_equals_batch_with_restart(spark, sf001, scratch, name, build, keys, batch):
    folder = os.path.join(scratch, "in")
    src_file = os.path.join(sf001, f"{name}.parquet")
    t = pq.read_table(src_file)
    n = t.num_rows
    os.makedirs(folder)
    # first run sees the second half (late rows first), the restart sees the rest
    pq.write_table(t.slice(n // 2, n - n // 2), os.path.join(folder, "part-0000.parquet"))
    schema = spark.read.parquet(src_file).schema
    root = os.path.join(scratch, "out")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_upsert(build(src), f"{root}/table", f"{root}/ck").awaitTermination()
    pq.write_table(t.slice(0, n // 4), os.path.join(folder, "part-0001.parquet"))
    pq.write_table(t.slice(n // 4, n // 2 - n // 4), os.path.join(folder, "part-0002.parquet"))
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_upsert(build(src), f"{root}/table", f"{root}/ck").awaitTermination()
    got = vtable.read_table(spark, f"{root}/table", build(src).schema, keys)
    want = batch(spark.read.parquet(src_file))
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_payment_stream_counts_copies_once(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    src_file = os.path.join(sf001, "loan_payments.parquet")
    _split_into_files(src_file, folder, 3, reverse=True)
    # an exact copy of every row arrives again later, in its own file
    pq.write_table(pq.read_table(src_file), os.path.join(folder, "part-0009.parquet"))
    schema = spark.read.parquet(src_file).schema
    root = os.path.join(scratch, "out")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_upsert(jobs.payment_totals_updates(src), f"{root}/table", f"{root}/ck").awaitTermination()
    got = vtable.read_table(spark, f"{root}/table", jobs.payment_totals_updates(src).schema, ["loan_id"])
    p = loans.distinct_payments(spark.read.parquet(src_file), "due_date", "received_date", "received_amount")
    want = p.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("received_amount").cast("decimal(28,2)").alias("received"),
        F.count_if(F.col("received_date") > F.col("due_date")).alias("late_payments"),
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_dump_stream_equals_batch_ingest(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    src_file = os.path.join(sf001, "forum_export_lines.parquet")
    _split_into_files(src_file, folder, 4, reverse=True)
    schema = spark.read.parquet(src_file).schema
    root = os.path.join(scratch, "out")
    for _ in range(2):  # the second start resumes and finds nothing new
        src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
        jobs.start_dump_ingest(src, f"{root}/t", f"{root}/ck").awaitTermination()
    posts, quarantine = jobs.dump_ingest_results(spark, f"{root}/t", parse_dump_lines(src).schema)
    want_posts, want_rejects = split_dump(spark.read.parquet(src_file))
    assert_same_rows([tuple(r) for r in posts.collect()], [tuple(r) for r in want_posts.collect()])
    assert_same_rows([tuple(r) for r in quarantine.collect()], [tuple(r) for r in want_rejects.collect()])


def test_replayed_batch_replaces_its_rows(spark, scratch):
    root = os.path.join(scratch, "t")
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v long")
    schema = rows((1, 1)).schema
    vtable.start_table(spark, root, schema)
    assert vtable.read_table(spark, root, schema, ["k"]).collect() == []
    vtable.write_batch(rows((1, 5), (2, 7), (None, 1)), root, 0)
    vtable.write_batch(rows((2, 8)), root, 1)
    vtable.write_batch(rows((2, 9), (None, 2)), root, 1)  # the same batch again after a restart
    got = {tuple(r) for r in vtable.read_table(spark, root, schema, ["k"]).collect()}
    assert got == {(1, 5), (2, 9), (None, 2)}


@pytest.mark.parametrize(
    "name,stream,batch",
    [
        ("post_votes", streams.streaming_vote_totals, forum_plans.vote_totals_report),
        ("text_lines", streams.streaming_word_counts, prose.word_count_report),
        ("forum_posts", streams.streaming_questions_by_month, forum_plans.questions_by_month_report),
        ("forum_export_lines", streams.streaming_forum_ingest, forum_plans.forum_export_ingest),
    ],
)
def test_reports_stream_tables_of_several_files(spark, sf001, scratch, name, stream, batch):
    _split_into_files(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"), 3)
    want = batch(spark, sf001)
    assert_same_rows([tuple(r) for r in stream(spark, scratch).select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        p = os.path.join(commits, name)
        if os.path.exists(p):
            os.remove(p)
    return last


def test_batch_replayed_after_crash_is_not_counted_twice(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    src_file = os.path.join(sf001, "post_votes.parquet")
    _split_into_files(src_file, folder, 3)
    schema = spark.read.parquet(src_file).schema
    root = os.path.join(scratch, "out")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_upsert(jobs.vote_totals_updates(src), f"{root}/table", f"{root}/ck").awaitTermination()
    replayed = _drop_last_commit(f"{root}/ck")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_upsert(jobs.vote_totals_updates(src), f"{root}/table", f"{root}/ck").awaitTermination()
    assert os.path.isdir(f"{root}/table/batch={replayed}")
    got = vtable.read_table(spark, f"{root}/table", jobs.vote_totals_updates(src).schema, ["post_id"])
    want = forum.net_votes(spark.read.parquet(src_file))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_dump_batch_replayed_after_crash(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    src_file = os.path.join(sf001, "forum_export_lines.parquet")
    _split_into_files(src_file, folder, 3)
    schema = spark.read.parquet(src_file).schema
    root = os.path.join(scratch, "out")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_dump_ingest(src, f"{root}/t", f"{root}/ck").awaitTermination()
    _drop_last_commit(f"{root}/ck")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_dump_ingest(src, f"{root}/t", f"{root}/ck").awaitTermination()
    posts, quarantine = jobs.dump_ingest_results(spark, f"{root}/t", parse_dump_lines(src).schema)
    want_posts, want_rejects = split_dump(spark.read.parquet(src_file))
    assert_same_rows([tuple(r) for r in posts.collect()], [tuple(r) for r in want_posts.collect()])
    assert_same_rows([tuple(r) for r in quarantine.collect()], [tuple(r) for r in want_rejects.collect()])


def test_dump_stream_conflicts_across_batches(spark, scratch):
    import pyarrow as pa

    # made-up dump lines: id 15 gets a second, different text two files later; id 7 repeats
    files = [
        ["15\t1,0,2011-01-01T00:00:00.000,1,first", "7\t2,6,2011-03-13T19:49:22.470,4,Squats, deadlifts"],
        ["bad line", "7\t2,6,2011-03-13T19:49:22.470,4,Squats, deadlifts", "8\t1,,2012-01-01T00:00:00.000,0,x\r"],
        ["15\t1,0,2011-01-01T00:00:00.000,1,second", "15\t1,0,2011-01-01T00:00:00.000,1,first\r"],
    ]
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for i, rows in enumerate(files):
        pq.write_table(pa.table({"line": rows}), os.path.join(folder, f"part-{i:04d}.parquet"))
    schema = spark.read.parquet(folder).schema
    root = os.path.join(scratch, "out")
    src = jobs.stream_files(spark, folder, schema, max_files_per_trigger=1)
    jobs.start_dump_ingest(src, f"{root}/t", f"{root}/ck").awaitTermination()
    posts, quarantine = jobs.dump_ingest_results(spark, f"{root}/t", parse_dump_lines(src).schema)
    want_posts, want_rejects = split_dump(spark.read.parquet(folder))
    assert_same_rows([tuple(r) for r in posts.collect()], [tuple(r) for r in want_posts.collect()])
    assert_same_rows([tuple(r) for r in quarantine.collect()], [tuple(r) for r in want_rejects.collect()])
    assert sorted(r["post_id"] for r in posts.collect()) == [7, 8]
    assert sum(1 for r in quarantine.collect() if r["reason"] == "duplicate_id") == 3
