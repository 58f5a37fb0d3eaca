"""Properties that hold whatever the data: partitioning never changes a result, and
kept plus rejected rows give back every input line."""

from pyspark.sql import functions as F

from sheaf.operators import forum, text
from sheaf.sources.forum_dump import parse_dump_lines, split_dump


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_threads_and_phrases_ignore_partitioning(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/forum_posts.parquet")
    for p in (posts.repartition(3), posts.repartition(29, "body")):
        assert _rows(forum.response_counts(p)) == _rows(forum.response_counts(posts))
        bodies = forum.one_copy(p.where(F.col("body").isNotNull()), "body")
        base = forum.one_copy(posts.where(F.col("body").isNotNull()), "body")
        assert _rows(text.phrase_counts(bodies, min_count=3)) == _rows(text.phrase_counts(base, min_count=3))


def test_dump_lines_kept_plus_rejected_is_all(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/forum_export_lines.parquet")
    posts, rejects = split_dump(lines)
    valid = parse_dump_lines(lines).where(F.col("reason").isNull())
    kept_lines = valid.join(posts.select("post_id"), "post_id", "left_semi").count()
    assert kept_lines + rejects.count() == lines.count()
    assert posts.select("post_id").distinct().count() == posts.count()


def test_vocabulary_growth_ends_at_vocabulary_size(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    growth = text.vocabulary_growth(lines).groupBy("source").agg(F.max("distinct_words").alias("d"))
    exact = text.distinct_words_per_source(lines).select("source", F.col("distinct_words").alias("d"))
    assert _rows(growth.where("d > 0")) == _rows(exact)
