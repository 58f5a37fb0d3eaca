"""Repeated runs against a search at every lag."""

import random

import numpy as np
import pytest

from sheaf.llm import repeats, reports


def runs_by_lag(words, min_words=6, min_repeats=4):
    """All runs, found by looking at every lag and place."""
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(min_words, min_repeats * q):
                stretch = words[i : end + q]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    found.append((i, len(stretch), q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_search_at_every_lag(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < 300:
        piece = [rng.randrange(1 + seed % 5) for _ in range(rng.randrange(1, 20))]
        words += piece * rng.choice([1, 1, 2, 3, 4, 5, 9])
    assert repeats.find_runs(np.array(words)) == runs_by_lag(words)
    assert repeats.find_runs(np.array(words), 10, 3) == runs_by_lag(words, 10, 3)


def test_limits_of_runs():
    find = lambda text: repeats.find_runs(np.array([ord(c) for c in text], np.int64))
    assert find("aaaaa") == [] and find("aaaaaa") == [(0, 6, 1)]
    assert find("xabababa") == [] and find("xababababy") == [(1, 8, 2)]
    assert find("") == [] and find("a") == []
    with pytest.raises(ValueError):
        repeats.find_runs(np.zeros(9, np.int64), min_repeats=2)


def test_collapsed_texts(spark):
    line = "the ferry leaves at noon\n"
    rows = [
        (1, "so it goes " + "on and " * 4 + "on", "x"), (2, None, "x"), (3, "", "x"), (4, " \t\n", None), (None, "na " * 6, "x"), (5, line * 5, "x"), (5, line * 5, "x"),
        (6, "word " * 400_000, "x"), (7, "é ö é ö", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(2)
    got = sorted((str(r["doc_id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in repeats.collapse_runs(docs).collect())
    ferry = ("5", 25, [(0, 25, 5)], line.strip())
    assert got == [
        ("1", 12, [(3, 9, 2)], "so it goes on and"), ("2", 0, [], ""), ("3", 0, [], ""), ("4", 0, [], ""), ferry, ferry,
        ("6", 400_000, [(0, 400_000, 1)], "word"), ("7", 2, [], "é ö é ö"), ("None", 6, [(0, 6, 1)], "na"),
    ]
    assert repeats.collapse_runs(docs.limit(0)).count() == 0
    longest = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in reports.repeated_runs(docs).collect()}
    assert longest[1] == (1, 3, 9, 2, 4500) and longest[2] == (0, None, None, None, None)
