"""Language of a text by prediction by partial matching (PPM) on bytes.

For every language a tree of contexts holds how often each byte followed the three bytes
before it, the two, the one, and none. A byte's probability comes from the longest context
that has seen it; each context that has not costs its escape probability, which is the
number of its different followers against all it has seen. The statistics are frozen after
training, so a text has an exact code length in bits under each language, and the language
with the shortest one wins.

A context with its follower is one number of up to four bytes. The costs of all that
occur are tables sorted by that number, so whole batches of text are priced by lookups.
Followers too rare for a table of bounded size add their counts to their context's escape,
so a text that has them is priced by the shorter contexts instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.common import fold
from sheaf.session import checkpoint_root

#: Bytes of context.
ORDER = 3
#: Followers that the trees hold for contexts of one length, over all languages, at most.
NODES = 5_000_000
FOLDS = 5
#: Text bytes priced or counted at a time.
CHUNK = 1 << 20
UNKNOWN = "und"

_START = b" " * ORDER


class Costs(NamedTuple):
    """Bits by number and language, only for those that occur together."""

    numbers: np.ndarray  # sorted, each once
    begins: np.ndarray  # where each number's entries begin, and where the last one's end
    language: np.ndarray
    bits: np.ndarray

    def put(self, wanted: np.ndarray, table: np.ndarray) -> None:
        """Writes what is known about the ``wanted`` numbers into their rows of ``table`` (wanted x languages)."""
        if not len(self.numbers):
            return
        place = np.minimum(np.searchsorted(self.numbers, wanted), len(self.numbers) - 1)
        row = np.flatnonzero(self.numbers[place] == wanted)
        begin = self.begins[place[row]]
        count = self.begins[place[row] + 1] - begin
        entry = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        table[np.repeat(row, count), self.language[entry]] = self.bits[entry]


class Level(NamedTuple):
    """Contexts of one length: what each follower, and what an escape, costs."""

    followers: Costs
    escapes: Costs


class Trees(NamedTuple):
    languages: list[str]
    levels: list[Level]  # by context length


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ORDER bytes before it as one number, and the texts' lengths.

    Texts are in lower case as far as ASCII goes, and begin after spaces.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(_START + _START.join(texts), np.uint8).astype(np.uint32) if texts else np.zeros(0, np.uint32)
    if not len(data):
        return data, lengths
    runs = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        runs |= data[ORDER - back : len(data) - back] << np.uint32(8 * back)
    own = np.ones(len(runs), bool)
    begins = np.cumsum(lengths + ORDER)[:-1] - ORDER
    own[(begins[:, None] + np.arange(ORDER)).ravel()] = False
    return runs[own], lengths


def _costs(numbers: np.ndarray, language: np.ndarray, bits: np.ndarray) -> Costs:
    order = np.argsort(numbers, kind="stable")
    own, begins = np.unique(numbers[order], return_index=True)
    return Costs(own.astype(np.uint32), np.append(begins, len(order)), language[order], bits[order].astype(np.float32))


def run_bits(trees: Trees, runs: np.ndarray) -> np.ndarray:
    """(runs x languages): bits that the last byte of each run costs after the others."""
    bits = np.full((len(runs), len(trees.languages)), 8.0, np.float32)  # without any context a byte has 8 bits
    for order, level in enumerate(trees.levels):
        followed = runs & np.uint32((1 << 8 * (order + 1)) - 1)
        escape = np.zeros_like(bits)
        level.escapes.put(followed >> np.uint32(8), escape)
        bits += escape
        level.followers.put(followed, bits)
    return bits


def code_lengths(trees: Trees, texts: list[bytes]) -> np.ndarray:
    """(texts x languages): bits that each text takes."""
    found = np.zeros((len(texts), len(trees.languages)))
    step = max(1, CHUNK // len(trees.languages))
    for low, high in _portions(texts):
        runs, lengths = byte_runs([t.lower() for t in texts[low:high]])
        owner = np.repeat(np.arange(low, high), lengths)
        own, place = np.unique(runs, return_inverse=True)
        for first in range(0, len(own), step):
            bits = run_bits(trees, own[first : first + step])
            here = slice(None) if len(own) <= step else (place >= first) & (place < first + step)
            places, whose = place[here] - first, owner[here]
            for at in range(0, len(places), step):
                part = whose[at : at + step]
                begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                found[part[begins]] += np.add.reduceat(bits[places[at : at + step]], begins, axis=0, dtype=np.float64)
    return found


def _portions(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    low, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def learn_languages(docs: DataFrame, nodes: int = NODES) -> Trees:
    """Trees from all rows of (``doc_id``, ``text``, ``lang``) outside the first of ``FOLDS`` parts.

    Rows without text or language are left out; counts cover all others. Each language has
    an equal share of the ``nodes`` followers per context length, so a large one doesn't
    push out those of a small one: it keeps what makes up at least one in that share of its
    own text. Rarer followers count towards their context's escape, and a context that is
    itself as rare is left to the shorter ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                by_language.setdefault(lang.as_py(), []).append(text.as_py().lower())
            for lang, texts in by_language.items():
                known, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
                for low, high in _portions(texts):
                    runs, n = np.unique(byte_runs(texts[low:high])[0], return_counts=True)
                    merged, place = np.unique(np.concatenate([known, runs]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([counts, n]), len(merged)).astype(np.int64)
                    known = merged
                names = pa.array([lang]).take(pa.array(np.zeros(len(known), np.int32)))
                yield pa.RecordBatch.from_arrays([names, pa.array(known.astype(np.int64)), pa.array(counts)], names=["lang", "run", "n"])

    checkpoint_root(docs.sparkSession)
    rows = docs.where((fold("doc_id", FOLDS) != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = rows.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, run bigint, n bigint")
    by_run = counted.groupBy("run", "lang").agg(F.sum("n").alias("n")).checkpoint()
    totals = by_run.groupBy("lang").agg(F.sum("n").alias("all"))
    languages = sorted(r["lang"] for r in totals.collect())
    ending = lambda order: F.col("run").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
    endings = F.array(*(F.struct(F.lit(order).alias("length"), ending(order).alias("ending")) for order in range(ORDER + 1)))
    followers = by_run.select("lang", "n", F.inline(endings)).groupBy("lang", "length", "ending").agg(F.sum("n").alias("n"))
    kept = lambda n: F.col(n) * nodes >= F.col("all") * len(languages)
    # One row per language: as few as there are languages.
    contexts = followers.join(F.broadcast(totals), "lang").groupBy("lang", "length", F.shiftright("ending", 8).alias("context"), "all").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum(F.when(kept("n"), 0).otherwise(F.col("n"))).alias("rare"),
        F.collect_list(F.when(kept("n"), F.struct("ending", "n"))).alias("followers"),
    ).where(kept("total"))
    return _trees(languages, contexts.drop("all").toArrow())


def _trees(languages: list[str], contexts: pa.Table) -> Trees:
    """Costs from counts: a context's different followers, and the rare ones' counts, are its escape's share."""
    language = pc.index_in(contexts["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int32)
    length, context, total, kinds, rare = (contexts[c].to_numpy() for c in ("length", "context", "total", "kinds", "rare"))
    owner = pc.list_parent_indices(contexts["followers"].combine_chunks()).to_numpy()
    followers = pc.list_flatten(contexts["followers"].combine_chunks())
    ending, n = (followers.field(c).to_numpy(zero_copy_only=False) for c in ("ending", "n"))
    levels = []
    for order in range(ORDER + 1):
        own, under = length == order, length[owner] == order
        whole = (total + kinds)[owner[under]]
        levels.append(Level(
            _costs(ending[under], language[owner[under]], np.log2(whole / n[under])),
            _costs(context[own], language[own], np.log2((total + kinds)[own] / (kinds + rare)[own])),
        ))
    return Trees(languages, levels)


def predict_language(text: Column, trees) -> Column:
    """Struct of ``lang`` and ``score`` for a text; ``trees`` is a broadcast :class:`Trees`.

    ``score`` is the winner's share of the probability that all languages give the text.
    A text that is null or has no letter is ``und`` with score 0; of equal languages the
    first by name wins.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        model = trees.value
        given = [t or "" for t in texts.to_pylist()]
        clear = np.array([any(map(str.isalpha, t)) for t in given], bool) & bool(model.languages)
        langs, scores = np.full(len(given), UNKNOWN, object), np.zeros(len(given))
        if clear.any():
            bits = code_lengths(model, [t.encode() for t, c in zip(given, clear, strict=True) if c])
            best = bits.argmin(1)
            langs[clear] = np.array(model.languages, object)[best]
            scores[clear] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    return predicted(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs``.

    Repeated rows are learned and returned as often as they come; without rows the result is
    empty, and without any language to learn from every text is ``und``.
    """
    trees = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))
    found = docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), predict_language(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
