"""Text cleaning, tokens and word pairs as native Column expressions.

Tokens follow Java's ``String.split(" ")``: pieces between single spaces, inner empty
pieces kept, trailing empty pieces dropped; an empty text is one empty token and a text of
spaces only has none. Cleaning deletes (never replaces) every character that is not an
ASCII letter or white space, so punctuation fuses words and accented letters vanish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it: space, tab, line feed, vertical tab, form feed, CR.
_NOT_LETTER_OR_SPACE = r"[^A-Za-z \t\n\x0B\f\r]"


def strip_line_break(col: Column) -> Column:
    """Remove one trailing carriage return, the rest of a CRLF line break."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def clean_text(col: Column) -> Column:
    """Delete non-letters other than white space, then lower-case (the word-count order)."""
    return F.lower(F.regexp_replace(col, _NOT_LETTER_OR_SPACE, ""))


def lower_then_clean(col: Column) -> Column:
    """Lower-case, then delete non-letters other than white space (the phrase order)."""
    return F.regexp_replace(F.lower(col), _NOT_LETTER_OR_SPACE, "")


def tokenize(col: Column) -> Column:
    """Split at single spaces with Java semantics (see module docstring)."""
    trimmed = F.rtrim(col)
    return (
        F.when((col != "") & (trimmed == ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def month_key(ts: Column) -> Column:
    """Calendar month of a timestamp or date as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def long_tokens_in(text: Column, min_len: int) -> Column:
    """Tokens of at least ``min_len`` characters, found by one regex pass over the text.

    Same tokens as filtering :func:`tokenize` by length: a token is a run of non-space
    characters between single spaces or the ends of the text.
    """
    return F.regexp_extract_all(text, F.lit(rf"(?<=^| )[^ ]{{{min_len},}}(?= |\z)"), 0)


def long_pairs_in(text: Column, min_len: int) -> Column:
    """``first second`` phrases of adjacent tokens both of at least ``min_len`` characters.

    Tokens are those of :func:`tokenize`; a short or empty one separates its neighbours. A
    zero-width lookahead at every token start captures the pair that begins there, so pairs
    overlap.
    """
    pattern = rf"(?<=^| )(?=([^ ]{{{min_len},}} [^ ]{{{min_len},}})(?: |\z))"
    return F.regexp_extract_all(text, F.lit(pattern), 1)
