"""Tokens, pairs, stop substrings and the text reports on small hand-made rows."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheaf.functions.substrings import STOP_SUBSTRINGS, delete_until_gone, remove_substrings
from sheaf.functions.text import clean_text, lower_then_clean, tokenize
from sheaf.operators import text


def _one(spark, col, value):
    return spark.createDataFrame([(value,)], "s string").select(col(F.col("s")).alias("r")).first()["r"]


def test_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(s,) for s in ["", "   ", "a  b", " a", "a b   ", "proceed\till"]], "s string")
    got = [r["t"] for r in df.select(tokenize(F.col("s")).alias("t")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["a", "b"], ["proceed\till"]]


def test_cleaning_fuses_words_and_drops_accents(spark):
    assert _one(spark, clean_text, "Well-known café, it's") == "wellknown caf its"
    assert _one(spark, lower_then_clean, "ABC déf") == "abc df"


def test_pairs_need_adjacent_long_tokens(spark):
    rows = ["heavy a lifting", "heavy  lifting", "single", "Lanterns glimmered by a red door of oak"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r["p"] for r in df.select(text.body_pairs(F.col("s")).alias("p")).collect()]
    assert got == [[], [], [], ["lanterns glimmered"]]


def test_stop_substrings_single_pass(spark):
    assert _one(spark, lambda c: remove_substrings(c), "Rivers bend that way") == "rivers bend  way"
    assert _one(spark, lambda c: remove_substrings(c), "something like") == "thing like"
    assert _one(spark, lambda c: remove_substrings(c), "ththatat") == "that"


def test_stop_substrings_fixpoint(spark):
    def f(c):
        return remove_substrings(c, mode="fixpoint")

    assert _one(spark, f, "ththatat") == ""
    assert _one(spark, f, "ththatathathat") == "ha"
    assert _one(spark, f, "Something like") == "thing like"


def _leftmost_until_gone(t, words):
    for w in words:
        while w in t:
            i = t.find(w)
            t = t[:i] + t[i + len(w):]
    return t


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="thawenrisomfc ", max_size=40), min_size=1, max_size=20))
def test_fixpoint_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["r"] for r in df.select(remove_substrings(F.col("s"), mode="fixpoint").alias("r")).collect()]
    assert got == [_leftmost_until_gone(t.lower(), STOP_SUBSTRINGS) for t in texts]


def test_delete_until_gone_examples():
    assert delete_until_gone("thathat", "that") == "hat"
    assert delete_until_gone("tthatthathat", "that") == ""
    rnd = random.Random(7)
    for _ in range(2000):
        t = "".join(rnd.choice("tha") for _ in range(rnd.randint(0, 25)))
        assert delete_until_gone(t, "that") == _leftmost_until_gone(t, ["that"])


def _py_tokens(s):
    if s and not s.strip(" "):
        return []
    return s.rstrip(" ").split(" ")


def test_word_counts_on_odd_lines(spark):
    # made-up prose lines: CRLF, tabs, accents, only spaces and punctuation
    lines = ["Remarkable, remarkable!\r", "  \tremarkable\t", "   ", "", "Qu'est-ce? naïvetés everywhere", "everywhere"]
    df = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(lines)], "line_id long, source string, line_no long, line string")
    got = {r["word"]: r["count"] for r in text.word_counts(df).collect()}
    want = {}
    for s in lines:
        s = s[:-1] if s.endswith("\r") else s
        for t in _py_tokens(re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", s).lower()):
            if len(t) >= 7:
                want[t] = want.get(t, 0) + 1
    assert got == want
    assert got["remarkable"] == 2 and got["\tremarkable\t"] == 1


def test_vowels_count_ascii_only(spark):
    df = spark.createDataFrame([("AaEé\r",), ("xyz",), ("oO",)], "line string")
    got = {r["vowel"]: r["count"] for r in text.vowel_counts(df).collect()}
    assert got == {"a": 2, "e": 1, "o": 2}


def test_phrase_audit_on_example(spark):
    # exactly one pair of long words
    df = spark.createDataFrame([(1, "Lanterns glimmered by a red door of oak")], "post_id long, body string")
    got = {r["metric"]: r["value"] for r in text.phrase_audit_counts(df).collect()}
    assert got["short_2"] == 2 and got["short_3"] == 2 and got["short_0"] == 0
    assert got["phrases_removed"] == 6


def test_rejected_j_pairs(spark):
    df = spark.createDataFrame([(5, "jam is a joke jumping"), (6, "")], "post_id long, body string")
    got = sorted(tuple(r) for r in text.rejected_phrases(df).collect())
    assert got == [(5, 1, "jam", "is"), (5, 3, "a", "joke")]


def test_frequent_phrases_equal_exact_heavy_hitters(spark, sf001):
    from sheaf.operators.forum import posts_once

    posts = spark.read.parquet(f"{sf001}/forum_posts.parquet")
    bodies = posts_once(posts.where(F.col("body").isNotNull()))
    support = 0.0005
    got = {r["phrase"]: r["count"] for r in text.frequent_phrases(bodies, support).collect()}
    pairs = bodies.select(F.explode(text.body_pairs(F.col("body"))).alias("p"))
    exact = {r["p"]: r["c"] for r in pairs.groupBy("p").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    assert {p for p, c in exact.items() if c >= support * n} <= set(got)
    assert all(exact[p] >= 0.9 * support * n and exact[p] == c for p, c in got.items())


def test_concordance_of_odd_lines(spark):
    rows = [("a", 1, "The the, end"), ("a", 5000, "the\r"), ("a", 5000, "the end"), ("a", 2, None), ("a", 3, " "), ("a", None, "the"), (None, 1, "the"), ("b", None, "end")]
    lines = spark.createDataFrame(rows, "source string, line_no bigint, line string")
    got = {(r["word"], r["source"]): (r["count"], r["lines"]) for r in text.concordance(lines).collect()}
    assert got == {("the", "a"): (5, [1, 5000]), ("end", "a"): (2, [1, 5000]), ("the", None): (1, [1]), ("end", "b"): (1, [])}


def test_concordance_ships_no_single_lines(spark):
    lines = spark.createDataFrame([("a", 1, "the end")], "source string, line_no bigint, line string")
    plan = text.concordance(lines)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("line_no" in line for line in shuffles)
