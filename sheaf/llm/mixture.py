"""Mixing sources to target weights.

Sources get shares of a total size in proportion to their weights, but none more than
``max_epochs`` times its own size: what a clamped source cannot take is shared again among
the others, until no source is above its limit. The documents of a source are then taken
as often as its target asks: every document the whole number of times, and a part of them,
chosen by a seeded hash, once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.session import checkpoint_root

#: A source's documents fall into this many slices by their hash; the last, partial
#: repetition takes whole slices, so it misses its size by half a slice at most.
SLICES = 4096
#: Plans of up to this many sources are sent to every executor; larger ones are joined.
BROADCAST_SOURCES = 10_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of space-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` to rows of (``size``, ``weight``): shares of ``total``, clamped.

    A source is clamped when its limit per unit of weight lies under the final level. In
    ascending order of that ratio the clamped ones come first, so running sums give the
    level that results from clamping each prefix. That level rises until the last source
    that has to be clamped and falls after it, so the final one is the highest. Sources of
    size 0 get 0.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    order = "order by _ratio, source nulls last"
    ranked = sources.withColumn("_limit", limit).withColumn("_ratio", F.col("_limit") / F.col("weight"))
    ranked = ranked.withColumn("_total", total.cast("double"))
    before = f"sum({{}}) over ({order} rows between unbounded preceding and 1 preceding)"
    after = f"sum(weight) over ({order} rows between current row and unbounded following)"
    ranked = ranked.withColumn("_level", F.expr(f"(_total - coalesce({before.format('_limit')}, 0D)) / {after}"))
    filled = ranked.withColumn("_level", F.expr("max(_level) over ()"))
    return filled.withColumn("target", F.least("_limit", F.col("_level") * F.col("weight"))).drop("_limit", "_ratio", "_total", "_level")


def mixture_plan(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float
) -> DataFrame:
    """One row per source of ``sizes`` (``source``, ``slice``, ``size``) with what to take of it.

    Weights go to the sources in code-point order of their names, null last, and repeat.
    Returns ``source``, ``source_size``, ``target``, ``whole`` (repetitions of every
    document) and ``slices`` (documents in slices below it are taken once more).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("size"))
    place = F.expr("row_number() over (order by source nulls last) - 1")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    weighted = totals.withColumn("weight", weight)
    everything = F.expr("sum(size) over ()") * F.lit(float(total_share))
    targets = water_fill(weighted, everything, max_epochs)
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    targets = targets.select(
        "source", F.col("size").alias("source_size"), "target", F.floor(epochs).alias("whole"),
        (F.col("target") - F.floor(epochs) * F.col("size")).alias("_rest"),
    )
    # The cut after which the running size of the slices comes nearest to the rest.
    running = F.expr("sum(size) over (partition by source order by slice)")
    cuts = sizes.withColumn("_sum", running).withColumnRenamed("source", "_source")
    cuts = cuts.join(targets.select(F.col("source").alias("_of"), "_rest"), F.col("_source").eqNullSafe(F.col("_of")))
    miss = F.abs(F.col("_sum") - F.col("_rest"))
    cuts = cuts.groupBy("_source").agg(F.min(F.struct(miss.alias("miss"), (F.col("slice") + 1).alias("cut"))).alias("best"))
    found = targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    slices = F.when(F.col("best.miss") < F.col("_rest"), F.col("best.cut")).otherwise(0)
    return found.select("source", "source_size", "target", "whole", slices.alias("slices"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``source`` of
    the document's source, ``repeats`` (0 to ``max_epochs`` rounded up), and the columns
    named in ``carry`` under ``carried``. A null source is a source of its own; null and
    empty texts have size 0. Which documents are taken depends on their id, text and
    ``seed`` alone, so reruns agree and repeated rows share one fate. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(SLICES))
    carried = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.lit(None).cast("string")
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        part.alias("slice"), carried.alias("carried"),
    )
    sizes = sized.groupBy("source", "slice").agg(F.sum("size").alias("size")).checkpoint()
    plan = mixture_plan(sizes, weights, total_share, max_epochs).withColumnRenamed("source", "_source").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    repeats = F.col("whole") + F.when(F.col("slice") < F.col("slices"), 1).otherwise(0)
    mixed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"), "carried")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their own columns."""
    taken = mix_sources(docs, carry=docs.columns, **settings)
    repeated = taken.where("repeats > 0").select("carried", F.explode(F.expr("sequence(1, repeats)")))
    return repeated.select("carried.*")
