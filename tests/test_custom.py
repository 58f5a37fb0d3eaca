"""Caller-code operators: groups without a combiner, and ordered groups split across batches."""

import pandas as pd
from pyspark.sql import functions as F

from sheaf.operators.custom import aggregate_groups, scan_ordered_groups


def test_group_reduce_without_combiner(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), ("b", 2)], "k string, v long")

    def spread(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "spread": [int(pdf["v"].max() - pdf["v"].min())]})

    got = sorted(tuple(r) for r in aggregate_groups(df, ["k"], spread, "k string, spread long").collect())
    assert got == [("a", 3), ("b", 0)]


def test_ordered_scan_carries_state_across_batches(spark):
    prev = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [("g", i) for i in range(50)] + [("h", i) for i in range(13)] + [(None, i) for i in range(30)]
        df = spark.createDataFrame(rows, "k string, v long")

        def running(rows, begins, state):
            total, sums = state, []
            for v, first in zip(rows["v"], begins, strict=True):
                total = v if first else total + v
                sums.append(total)
            return rows.assign(running=sums), total

        got = scan_ordered_groups(df, ["k"], [F.asc("v")], running, "k string, v long, running long").collect()
        by = {(r["k"], r["v"]): r["running"] for r in got}
        assert len(by) == 93 and by[(None, 29)] == sum(range(30))
        assert by[("g", 49)] == sum(range(50)) and by[("h", 12)] == sum(range(13))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", prev)


def test_ordered_scan_sees_every_small_group_in_few_calls(spark):
    df = spark.sql("select id div 3 as k, nullif(id % 2, 0) as part, id from range(30000)")

    def count(rows, begins, state):
        return pd.DataFrame({"calls": [1], "groups": [int(begins.sum())], "in_order": [bool((rows["id"].diff()[~begins] > 0).all())]}), None

    got = scan_ordered_groups(df, ["k", "part"], ["id"], count, "calls long, groups long, in_order boolean").collect()
    assert sum(r["groups"] for r in got) == 20000 and len(got) <= 8 and all(r["in_order"] for r in got)
