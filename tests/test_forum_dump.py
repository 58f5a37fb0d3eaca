"""The dump parser: each rule on a hand-made line, and the whole table against plain Python."""

import datetime as dt
import os
import re

import pytest

from sheaf.sources.forum_dump import split_dump


def _parse(line):
    """Plain-Python statement of the dump rules: (reason, record)."""
    s = line[:-1] if line.endswith("\r") else line
    if s == "":
        return "empty", None
    if "\t" not in s:
        return "no_tab", None
    id_txt, value = s.split("\t", 1)
    if not re.fullmatch(r"[0-9]{1,19}", id_txt) or int(id_txt) > 2**63 - 1:
        return "bad_id", None
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 4:
        return "too_few_fields", None

    def as_int(x, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", x):
            return None
        v = int(x)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    ptype = as_int(fields[0], 32)
    if ptype is None:
        return "bad_type", None
    parent = as_int(fields[1], 64)
    if ptype == 2 and parent is None:
        return "bad_parent", None
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", fields[2]):
            raise ValueError
        created = dt.datetime.strptime(fields[2], "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return "bad_created", None
    comments = as_int(fields[3], 32)
    if comments is None:
        return "bad_comments", None
    body = ",".join(fields[4:])
    return None, (int(id_txt), ptype, parent if ptype == 2 else None, created, comments, body)


def _brute(lines):
    rejects, valid = [], {}
    for line in lines:
        reason, rec = _parse(line)
        if reason:
            rejects.append((line, reason))
        else:
            valid.setdefault(rec[0], []).append((line, rec))
    posts = []
    for pid, items in valid.items():
        texts = {(line[:-1] if line.endswith("\r") else line) for line, _ in items}
        if len(texts) > 1:
            rejects += [(line, "duplicate_id") for line, _ in items]
        else:
            posts.append(items[0][1])
    return posts, rejects


# made-up dump lines, one per rule, plus repeats and a conflicting id
LINES = [
    "7\t2,6,2011-03-13T19:49:22.470,4,Squats, deadlifts, and bench",
    "7\t2,6,2011-03-13T19:49:22.470,4,Squats, deadlifts, and bench",
    "8\t1,,2011-03-13T19:49:22.470,0,Hello,,,\r",
    "",
    "\r",
    "no tab here",
    "x9\t1,0,2011-01-01T00:00:00.000,1,t",
    "10\t1,0,2011-01-01T00:00:00.000",
    "11\tq,0,2011-01-01T00:00:00.000,1,t",
    "12\t2,,2011-01-01T00:00:00.000,1,t",
    "13\t1,0,2011-02-30T00:00:00.000,1,t",
    "14\t1,0,2011-01-01T00:00:00.000,many,t",
    "15\t1,0,2011-01-01T00:00:00.000,1,first",
    "15\t1,0,2011-01-01T00:00:00.000,1,second",
    "16\t3,0,2011-01-01T24:00:00.000,1,t",
    "17\t5,abc,2012-12-31T23:59:59.999,2,",
]


def _collect(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    posts, rejects = split_dump(df)
    return sorted(tuple(r) for r in posts.collect()), sorted(tuple(r) for r in rejects.collect())


def test_each_rule(spark):
    posts, rejects = _collect(spark, LINES)
    reasons = {line: r for line, r in rejects}
    assert reasons["no tab here"] == "no_tab"
    assert reasons["x9\t1,0,2011-01-01T00:00:00.000,1,t"] == "bad_id"
    assert reasons["10\t1,0,2011-01-01T00:00:00.000"] == "too_few_fields"
    assert reasons["11\tq,0,2011-01-01T00:00:00.000,1,t"] == "bad_type"
    assert reasons["12\t2,,2011-01-01T00:00:00.000,1,t"] == "bad_parent"
    assert reasons["13\t1,0,2011-02-30T00:00:00.000,1,t"] == "bad_created"
    assert reasons["16\t3,0,2011-01-01T24:00:00.000,1,t"] == "bad_created"
    assert reasons["14\t1,0,2011-01-01T00:00:00.000,many,t"] == "bad_comments"
    assert [r for line, r in rejects if line.startswith("15")] == ["duplicate_id", "duplicate_id"]
    assert sum(1 for line, r in rejects if r == "empty") == 2
    by_id = {p[0]: p for p in posts}
    assert by_id[7][1:3] == (2, 6) and by_id[7][4:] == (4, "Squats, deadlifts, and bench")
    assert by_id[8][2] is None and by_id[8][5] == "Hello"
    assert by_id[17][2] is None and by_id[17][5] == ""
    assert sorted(by_id) == [7, 8, 17]
    assert len(rejects) + 3 == len(LINES) - 1  # one repeated valid line


def test_lines_match_plain_python(spark):
    got_posts, got_rejects = _collect(spark, LINES)
    want_posts, want_rejects = _brute(LINES)
    assert got_posts == sorted(want_posts)
    assert got_rejects == sorted(want_rejects)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_matches_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder, "forum_export_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no such table")
    lines = [r["line"] for r in spark.read.parquet(path).collect()]
    got_posts, got_rejects = _collect(spark, lines)
    want_posts, want_rejects = _brute(lines)
    assert got_posts == sorted(want_posts)
    assert got_rejects == sorted(want_rejects)
