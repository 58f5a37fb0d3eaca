"""The audit of filters against SQL, and its sketch against exact counts."""

import os

import duckdb
import pytest

from sheaf.llm import filter_audit, reports, sketches
from tests.oracle import assert_same_rows

PROSE = " ".join(f"w{i}" for i in range(210))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_equals_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    got = [tuple(r) for r in reports.filter_interactions(spark, tables).collect()]
    assert_same_rows(got, con.sql(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_failed_filters_of_odd_rows(spark):
    rows = [
        (1, PROSE, "en"), (2, PROSE, "de"), (2, PROSE, "de"), (None, PROSE, None), (3, None, "en"), (4, "", "en"), (5, "A $", "en"), (6, "w " * 300, "en"),
        (None, "alone " * 300, "en"),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, lang string, failed int").repartition(3)
    got = sorted(tuple(map(str, r)) for r in filter_audit.failed_filters(docs).collect())
    # 1: too short, 2: few different words, 4: capitals, 8: symbols, 16: a copy
    want = [(1, "en", 0), (2, "de", 16), (2, "de", 16), (None, "", 16), (3, "en", 1), (4, "en", 17), (5, "en", 13), (6, "en", 2), (None, "en", 2)]
    assert got == sorted(tuple(map(str, r)) for r in want)
    labels = spark.createDataFrame([(2, None, 1), (2, 1, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    audit = filter_audit.audit_filters(docs, labels)
    assert audit.groupBy("part").count().where("count <> 600").count() == 0
    first = audit.where("part = 'de' and filter_order = 'EABCD' and step = 1").collect()
    assert [tuple(r)[3:] for r in first] == [(0, 2, 0, 2, 2, 2, 240)]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    # A sketch far too small lets more texts through, with the same result.
    assert sorted(tuple(map(str, r)) for r in filter_audit.failed_filters(docs, max_cells=8).collect()) == got


def test_sketch_never_clears_a_repeated_key(spark):
    keys = spark.sql("select xxhash64(if(id < 90000, id, id % 1000)) as key, id from range(100000)").repartition(7)
    repeated = sketches.possibly_repeated(keys, "key")
    found = {r["id"] for r in keys.where(repeated(keys["key"])).select("id").collect()}
    assert found >= {*range(1000), *range(90000, 100000)} and len(found) < 11_000 + 0.1 * 89_000
