"""Round trips and approximate reports against exact answers."""

import os

from pyspark.sql import functions as F

from sheaf.operators import text
from sheaf.plans import exams, prose
from sheaf.sources.lines import read_key_value, read_lines, read_records, write_key_value, write_keys
from tests.oracle import assert_same_rows


def test_binary_handoff_is_exact(spark, sf001):
    back = exams.exam_handoff_roundtrip(spark, sf001)
    want = exams.school_subject_average_report(spark, sf001)
    got = {(r["school"], r["subject"]): (r["key"], r["mean_score"]) for r in back.collect()}
    for r in want.collect():
        key, mean = got.pop((r["school"], r["subject"]))
        assert key == f"{r['school']},{r['subject']}" and mean == r["mean_score"]
    assert not got


def test_text_handoff_jobs(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    exams.run_top_school(spark, f"{sf001}/exam_scores.parquet", os.path.join(scratch, "mid"), out, handoff="text")
    lines = {r["key"]: r["value"] for r in read_key_value(spark, out).collect()}
    want = {r["subject"]: f"{r['school']} - {r['mean_score']}" for r in exams.top_school_report(spark, sf001).collect()}
    assert lines == want
    out2 = os.path.join(scratch, "top2")
    exams.run_top_school(spark, f"{sf001}/exam_scores.parquet", os.path.join(scratch, "mid2"), out2, handoff="binary")
    assert {r["key"]: r["value"] for r in read_key_value(spark, out2).collect()} == want


def test_key_value_and_keys_sinks(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v long")
    write_key_value(df, os.path.join(scratch, "kv"), "k", "v")
    assert sorted(r["line"] for r in read_lines(spark, os.path.join(scratch, "kv")).collect()) == ["a\t1", "b\t"]
    write_keys(df, os.path.join(scratch, "keys"), "k", trailing_tab=True)
    assert sorted(r["line"] for r in read_lines(spark, os.path.join(scratch, "keys")).collect()) == ["a\t", "b\t"]


def test_positional_records(spark, scratch):
    path = os.path.join(scratch, "scores.txt")
    with open(path, "w") as f:
        f.write("17,Hillcrest,botany,64\r\n18,Hillcrest,geology,71,extra\n")
    df = read_records(spark, path, exams.EXAM_SCHEMA)
    assert sorted(tuple(r) for r in df.collect()) == [(17, "Hillcrest", "botany", 64), (18, "Hillcrest", "geology", 71)]


def test_approx_distinct_words_within_five_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = {r[0]: (r[1], r[2]) for r in text.distinct_words_per_source(lines).collect()}
    approx = {r[0]: (r[1], r[2]) for r in prose.approx_distinct_words_per_source(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, (d, n) in exact.items():
        assert approx[k][1] == n and abs(approx[k][0] - d) <= 0.05 * d


def test_fixpoint_phrases_match_plain_python(spark, sf001):
    import re

    from sheaf.functions.substrings import STOP_SUBSTRINGS
    from sheaf.operators.text import phrase_counts
    from sheaf.plans.forum import _bodies

    posts = spark.read.parquet(f"{sf001}/forum_posts.parquet")
    bodies = _bodies(posts)
    got = {r[0]: r[1] for r in phrase_counts(bodies, min_count=2, stop_mode="fixpoint").collect()}
    counts = {}
    for r in bodies.dropDuplicates(["post_id"]).collect():
        t = r["body"].lower()
        for w in STOP_SUBSTRINGS:
            while w in t:
                i = t.find(w)
                t = t[:i] + t[i + len(w):]
        c = re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", t)
        toks = [] if c and not c.strip(" ") else c.rstrip(" ").split(" ")
        for a, b in zip(toks, toks[1:]):
            if len(a) >= 4 and len(b) >= 4:
                counts[a + " " + b] = counts.get(a + " " + b, 0) + 1
    assert got == {p: c for p, c in counts.items() if c >= 2}


def test_row_expansion_after_an_aggregate(spark):
    import pandas as pd

    from sheaf.operators.custom import expand_rows

    agg = spark.createDataFrame([("a", 2), ("b", 0), ("c", 3)], "k string, n long")

    def repeat(pdf):
        return pd.DataFrame({"k": [k for k, n in zip(pdf["k"], pdf["n"]) for _ in range(n)]})

    out = expand_rows(agg, repeat, "k string")
    assert sorted(r[0] for r in out.collect()) == ["a", "a", "c", "c", "c"]


def test_streamed_word_counts_vs_custom(spark, sf001):
    a = prose.user_row_expansion(spark, sf001)
    b = prose.word_counts_by_source(spark, sf001)
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_customer_totals_job_reads_tagged_text(spark, scratch):
    from sheaf.plans.shop import run_customer_totals

    # made-up customer and sale lines
    c, s = os.path.join(scratch, "countries.txt"), os.path.join(scratch, "sales.txt")
    with open(c, "w") as f:
        f.write("1,France\n2,Peru\n3,France\n")
    with open(s, "w") as f:
        f.write("1,10.50\n1,-0.50\n2,3.25\n9,99.00\n")
    out = os.path.join(scratch, "out")
    run_customer_totals(spark, c, s, out)
    got = sorted(r["line"] for r in read_lines(spark, out).collect())
    assert got == ["France\t0.00", "France\t10.00", "Peru\t3.25"]


def test_single_value_sequence_file(spark, scratch):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from sheaf.sources.sequence import read_sequence_file, write_sequence_file

    df = spark.createDataFrame([("a,b", 1.5), ("c", -2.0)], "k string, v double")
    path = os.path.join(scratch, "seq")
    write_sequence_file(df, path, key="k", value="v")
    schema = StructType([StructField("k", StringType()), StructField("v", DoubleType())])
    back = read_sequence_file(spark, path, schema, key="k", value="v")
    assert sorted(tuple(r) for r in back.collect()) == [("a,b", 1.5), ("c", -2.0)]


def test_composite_key_and_order(spark):
    from sheaf.sources.lines import key_ordered, split_composite_key

    df = spark.createDataFrame([("St. Mary, North,art", 1.0)], "key string, v double")
    assert tuple(split_composite_key(df, "key", ["school", "subject"]).first()) == ("St. Mary, North", "art", 1.0)
    ids = spark.createDataFrame([(2,), (10,), (1,), (1000,)], "id long")
    assert [r[0] for r in key_ordered(ids, "id", as_text=True).collect()] == [1, 10, 1000, 2]


def test_loan_date_text(spark):
    import datetime as dt

    from sheaf.functions.loans import loan_date

    df = spark.createDataFrame([("2014-01-31",), ("2014-1-5",), ("bad",)], "s string")
    got = [tuple(r) for r in df.select(loan_date(F.col("s")), loan_date(F.col("s"), legacy_calendar=True)).collect()]
    assert got == [(dt.date(2014, 1, 31), dt.date(2014, 3, 3)), (dt.date(2014, 1, 5), dt.date(2014, 2, 5)), (None, None)]
