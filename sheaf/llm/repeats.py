"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period: words that many places apart are
identical, as long as the stretch is. Within a run of period q, a piece of (repeats - 1) * q
words or more stands q places further on again, so runs are found from such pieces. Periods are
taken in classes, from a power of two up to the next. All pieces of the length that any run of the
class is sure to repeat are hashed, and each is paired with its next occurrence in the
document. Because the piece is longer than the period less one, that next occurrence is
exactly one period away (a nearer one would give the run a smaller period), so a piece that
occurs a thousand times makes a thousand pairs, not half a million. A pair is then extended
in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words that are searched together; a longer document is searched by itself.
WORDS_AT_ONCE = 1 << 18


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of 64-bit values."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of two arrays of one length are equal."""
    at, size = 0, 64
    while at < len(a):
        differ = np.flatnonzero(a[at : at + size] != b[at : at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, size * 4
    return len(a)


def find_runs(codes: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers, by start, then period.

    A run has at least ``min_words`` words and ``min_repeats`` (3 or more) times its period,
    and no neighbouring word extends it.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    runs, n = [], len(codes)
    width, names = 1, _mixed(codes.astype(np.uint64), np.uint64(1))  # hashes of the pieces of `width` words
    places, low = np.arange(n), 1
    while len(places) and min_repeats * low <= n:
        # What a run of this or any longer period repeats at least.
        sure = min(max(min_words - q, (min_repeats - 1) * q) for q in range(low, max(low, min_words) + 1))
        while 2 * width <= sure:
            names, width = _mixed(names[:-width], names[width:]), 2 * width
        places = places[places <= n - sure]
        pieces = _mixed(names[places], names[places + sure - width])
        order = np.argsort(pieces, kind="stable")
        pieces, places = pieces[order], places[order]
        again = pieces[1:] == pieces[:-1]
        here, lag = places[:-1][again], np.diff(places)[again]
        # A longer piece can only occur again where this one does.
        places = np.union1d(here, places[1:][again])
        seeds = (lag >= low) & (lag < 2 * low)
        here, lag = here[seeds], lag[seeds]
        order = np.lexsort((here, lag))
        here, lag = here[order], lag[order]
        # Of seeds in a row at the same lag, the first leads to all of the stretch.
        leads = np.ones(len(here), bool)
        leads[1:] = (np.diff(here) != 1) | (np.diff(lag) != 0)
        covered: dict[int, int] = {}
        for i, q in zip(here[leads].tolist(), lag[leads].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            end = i + _agreement(codes[i : n - q], codes[i + q :])
            start = i - _agreement(codes[:i][::-1], codes[q : i + q][::-1])
            covered[q] = end
            length = end + q - start
            if length >= max(min_words, min_repeats * q):
                runs.append((start, length, q))
        low *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _looked_through(texts: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[tuple[list[tuple], bytes]]:
    """Each text's runs, and the text without their repetitions."""
    known: dict[bytes, int] = {}
    number = count()
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    codes = np.empty(ends[-1], np.int64)
    for words, end in zip(texts, ends.tolist(), strict=True):
        codes[end - len(words) - 1 : end - 1] = list(map(known.setdefault, words, number))
        codes[end - 1] = -end  # a word of its own between two texts
    runs = find_runs(codes, min_words, min_repeats)
    keep = np.ones(len(codes), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    owner = np.searchsorted(ends, [r[0] for r in runs], "right").tolist()
    own: dict[int, list[tuple]] = {}
    for text, (start, length, period) in zip(owner, runs, strict=True):
        own.setdefault(text, []).append((start - int(ends[text] - sizes[text]), length, period))
    for text, words in enumerate(texts):
        if text in own:
            words = compress(words, keep[ends[text] - sizes[text] : ends[text] - 1].tolist())
        yield own.get(text, []), b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The runs of every text of ``docs``, and the text with each run cut down to one period.

    Returns per row ``doc_id``, ``n_words``, ``runs`` (``start``, counted in words from 0,
    ``length`` and ``period``; by start, then period) and ``collapsed``, the words that no
    run repeats, joined by single spaces. Words stand between ASCII white space and are compared
    by their bytes. A null text has no words. Repeated rows come back as often as
    they came, other columns are ignored, and an empty table gives an empty result.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for last, doc_id, text in zip(range(batch.num_rows - 1, -1, -1), *batch.columns, strict=True):
                ids.append(doc_id)
                texts.append(text.as_buffer().to_pybytes().split() if text.is_valid else [])
                held += len(texts[-1])
                if held < WORDS_AT_ONCE and last:
                    continue
                runs, collapsed = zip(*_looked_through(texts, min_words, min_repeats), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py() for i in ids], pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
                     pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs], pa.list_(run_type)),
                     pa.array(collapsed, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )
                ids, texts, held = [], [], 0

    schema = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
