"""Deleting stop substrings from lower-cased text, once or to a fixed point.

The words are deleted as substrings, in order, with the surrounding spaces kept, so
``something like`` becomes ``thing like``.

* ``single_pass``: each word's non-overlapping occurrences, found left to right, are
  deleted once (Spark's ``replace``, like Java's ``String.replace``).
* ``fixpoint``: for each word in turn, the leftmost occurrence is deleted again and again
  until the word no longer occurs. Plain ``replace`` gives the same text unless
  deletions join pieces into a new occurrence: a proper prefix of the word, whole words, and
  the word's remaining letters with whole words between them (``ththatat``). Rows where that
  happens at any step are recomputed exactly by a small vectorised helper; every other row
  stays on the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The stop substrings, in the order they are deleted.
STOP_SUBSTRINGS = ("from", "have", "some", "that", "then", "this", "what", "when", "where")


def remove_once(col: Column, words: Sequence[str] = STOP_SUBSTRINGS) -> Column:
    """Delete each word's occurrences once, word after word (``single_pass``)."""
    out = col
    for w in words:
        out = F.replace(out, F.lit(w), F.lit(""))
    return out


def delete_until_gone(text: str, word: str) -> str:
    """Delete the leftmost ``word`` until none is left.

    Nothing before a deleted occurrence contained the word, so the next search can start
    just before the junction the deletion made.
    """
    n = len(word)
    i = text.find(word)
    while i >= 0:
        text = text[:i] + text[i + n:]
        i = text.find(word, max(0, i - n + 1))
    return text


def _junction_pattern(word: str) -> str:
    whole = f"(?:{re.escape(word)})"
    splits = (re.escape(word[:k]) + whole + "+" + f"{whole}*".join(map(re.escape, word[k:])) for k in range(1, len(word)))
    return "|".join(splits)


def _exact_fixpoint(words: Sequence[str]):
    words = tuple(words)

    @F.pandas_udf("string")
    def fixpoint_exact(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return None
            for w in words:
                t = delete_until_gone(t, w)
            return t

        return texts.map(one)

    return fixpoint_exact


def remove_to_fixpoint(col: Column, words: Sequence[str] = STOP_SUBSTRINGS) -> Column:
    """Delete each word to a fixed point, word after word (``fixpoint``)."""
    out = col
    needs_exact = F.lit(False)
    for w in words:
        needs_exact = needs_exact | F.coalesce(out.rlike(_junction_pattern(w)), F.lit(False))
        out = F.replace(out, F.lit(w), F.lit(""))
    exact = _exact_fixpoint(words)(F.when(needs_exact, col))
    return F.when(needs_exact, exact).otherwise(out)


def remove_substrings(col: Column, words: Sequence[str] = STOP_SUBSTRINGS, mode: str = "single_pass") -> Column:
    """Lower-case, then delete the stop substrings in ``mode`` ``single_pass`` or ``fixpoint``."""
    lowered = F.lower(col)
    if mode == "single_pass":
        return remove_once(lowered, words)
    if mode == "fixpoint":
        return remove_to_fixpoint(lowered, words)
    raise ValueError(f"unknown removal mode {mode!r}")
