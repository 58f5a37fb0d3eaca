"""Quality rules with cutoffs that are safe for good documents.

A rule rejects documents in which some share (of symbols, of repeated lines, ...) exceeds a
cutoff. Cutoffs are chosen on labelled documents, for each stratum of text lengths alone:
from lenient to strict, a cutoff is certified while an exact binomial test shows that it
rejects at most the allowed share of good documents, and the first failure ends the
series. Testing in a fixed order needs no correction within a series; strata and rules
share the allowed error evenly (Bonferroni), so with the given confidence no stratum loses
more good documents than allowed, over all its rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.session import checkpoint_root

#: Good documents that a stratum may lose, and the chance that it loses more.
FALSE_REJECTIONS = 0.02
ERROR = 0.05
#: Word counts at which a new stratum begins.
STRATA = (50, 200, 500, 1000)
#: Cutoffs lie on a grid of this many steps from 0 to 1.
STEPS = 200
LEAST_WORDS = 50
MOST_REPEATED = 0.5

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))

# What each rule looks at, from 0 to 1.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capital_words": "n_capital_words / greatest(n_words, 1)",
}


def measures(text: bytes) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_capital_words."""
    words = text.split()
    letters = b"".join(words)
    chars = len(letters.decode()) if not letters.isascii() else len(letters)
    lines = [x for x in text.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(upto, i)
                upto = i + 3
    symbols = len(text.translate(None, _NOT_SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated, sum(map(bytes.isupper, words))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words")


def measured(text: Column) -> Column:
    """:func:`measures` of a text column, as a struct of bigints; null is an empty text."""
    @F.arrow_udf("struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">")
    def struct(texts: pa.Array) -> pa.Array:
        rows = np.array([measures(t.as_py() or b"") for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(MEASURES))

    return struct(text.cast("binary"))


def at_most(k: int, n: int, share: float) -> float:
    """The exact chance of ``k`` or fewer of ``n`` when each has chance ``share``."""
    i = np.arange(k + 1)
    ways = np.cumsum(np.log(np.r_[1.0, (n - i[1:] + 1) / i[1:]]))
    return min(1.0, float(np.exp(ways + i * np.log(share) + (n - i) * np.log1p(-share)).sum()))


def choose_cutoff(good: dict[int, int], bad: dict[int, int], allowed: float, error: float) -> float | None:
    """The cutoff for one rule in one stratum, or None if none is certified to be safe.

    ``good`` and ``bad`` count labelled documents by grid step. Of the certified cutoffs,
    that with the most bad documents rejected less good ones counts; of equals the most
    lenient.
    """
    total = sum(good.values())
    best, chosen, lost, caught = 0, None, 0, 0
    for step in range(STEPS, 0, -1):
        lost, caught = lost + good.get(step, 0), caught + bad.get(step, 0)
        if lost > allowed * total or at_most(lost, total, allowed) > error:
            break
        if caught - lost > best:
            best, chosen = caught - lost, step / STEPS
    return chosen


def stratum(words: Column, strata: tuple[int, ...] = STRATA) -> Column:
    found = F.lit(0)
    for i, least in enumerate(strata, 1):
        found = F.when(words >= least, i).otherwise(found)
    return found


def learn_cutoffs(
    rows: DataFrame, labels: DataFrame, allowed: float = FALSE_REJECTIONS, error: float = ERROR
) -> dict[tuple[int, str], float]:
    """Cutoffs by (stratum, rule) from measured documents and ``labels.quality``.

    All labelled documents that pass the base rules count. They are counted per grid step
    in Spark, so the driver gets at most strata x rules x steps numbers.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    # A value of exactly step / STEPS isn't above the cutoff of that step.
    step = lambda share: F.greatest(F.ceil(F.expr(share) * STEPS - 1e-9) - 1, F.lit(0)).cast("int")
    table = rows.where(~F.col("base_failed")).join(known, "doc_id").select(
        stratum(F.col("n_words")).alias("stratum"), "good",
        F.inline(F.array(*(F.struct(F.lit(r).alias("rule"), step(share).alias("step")) for r, share in RULES.items()))),
    )
    counts: dict[tuple[int, str, bool], dict[int, int]] = defaultdict(dict)
    for r in table.groupBy("stratum", "rule", "good", "step").count().collect():
        counts[r["stratum"], r["rule"], r["good"]][r["step"]] = r["count"]
    tests = len(RULES) * len(STRATA)
    cutoffs = {}
    for where, rule in {key[:2] for key in counts}:
        cutoff = choose_cutoff(counts[where, rule, True], counts[where, rule, False], allowed / len(RULES), error / tests)
        if cutoff is not None:
            cutoffs[where, rule] = cutoff
    return cutoffs


def apply_rules(docs: DataFrame, labels: DataFrame, allowed: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """``doc_id``, all measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    Documents of under ``LEAST_WORDS`` words, or with over ``MOST_REPEATED`` of their words
    in repeated three-word runs, fail the base rules; null and empty texts do. Others are
    kept unless a share exceeds its cutoff. Where labels are too few to certify a cutoff,
    the rule rejects nothing.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = docs.select("doc_id", measured(F.col("text")).alias("m")).select("doc_id", "m.*").withColumn("base_failed", failed).checkpoint()
    rejected = F.lit(False)
    for (where, rule), cutoff in sorted(learn_cutoffs(rows, labels, allowed, error).items()):
        rejected |= (stratum(F.col("n_words")) == where) & (F.expr(RULES[rule]) > cutoff + 1e-9 / STEPS)
    return rows.withColumn("kept", ~F.col("base_failed") & ~rejected)
