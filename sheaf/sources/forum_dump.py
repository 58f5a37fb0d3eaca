"""Parsing a raw forum dump into the typed posts table, with a quarantine of bad lines.

A dump line is ``ID<TAB>TYPE,PARENT,CREATED,COMMENTS,TEXT``. The text runs to the end of the
line and may hold commas; trailing empty fields are dropped, as Java's ``split`` does. The
parent is read only for answers (type 2). Every rule is a Column expression, so a line is
classified in one pass with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.fields import parse_int, parse_long, unsigned_number
from sheaf.functions.text import strip_line_break

POST_COLUMNS = ("post_id", "post_type", "parent_id", "created", "n_comments", "body")

_CREATED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def parse_created(txt: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` to ``timestamp_ntz``; null unless a real time of that form."""
    sec = txt.substr(18, 6).try_cast("decimal(9,3)")
    ts = F.try_make_timestamp_ntz(
        txt.substr(1, 4).try_cast("int"),
        txt.substr(6, 2).try_cast("int"),
        txt.substr(9, 2).try_cast("int"),
        txt.substr(12, 2).try_cast("int"),
        txt.substr(15, 2).try_cast("int"),
        sec,
    )
    return F.when(txt.rlike(_CREATED_SHAPE) & (sec < 60), ts)


def parse_dump_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its parsed fields and ``reason``: null when valid, else the first rule failed.

    The duplicate-id rule needs all lines of an id and is applied by :func:`split_dump`.
    """
    raw = F.col(line_col)
    s = strip_line_break(raw)
    halves = F.split(s, "\t", 2)
    has_tab = F.size(halves) == 2
    id_txt = halves.getItem(0)
    value = F.regexp_replace(F.coalesce(F.get(halves, 1), F.lit("")), r",+\z", "")
    fields = F.split(value, ",", 5)
    n_fields = F.size(fields)
    type_txt, parent_txt, created_txt, comments_txt = (F.get(fields, i) for i in range(4))

    post_id = unsigned_number(id_txt)
    post_type = parse_int(type_txt)
    parent = parse_long(parent_txt)
    created = parse_created(created_txt)
    n_comments = parse_int(comments_txt)

    reason = (
        F.when(s == "", "empty")
        .when(~has_tab, "no_tab")
        .when(post_id.isNull(), "bad_id")
        .when(n_fields < 4, "too_few_fields")
        .when(post_type.isNull(), "bad_type")
        .when((post_type == 2) & parent.isNull(), "bad_parent")
        .when(created.isNull(), "bad_created")
        .when(n_comments.isNull(), "bad_comments")
    )
    return lines.select(
        raw.alias("line"),
        s.alias("clean_line"),
        reason.alias("reason"),
        post_id.alias("post_id"),
        post_type.alias("post_type"),
        F.when(post_type == 2, parent).alias("parent_id"),
        created.alias("created"),
        n_comments.alias("n_comments"),
        F.coalesce(F.get(fields, 4), F.lit("")).alias("body"),
    )


def resolve_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) from the rows of :func:`parse_dump_lines`.

    An id whose valid lines (CR removed) all have one text gives one post; an id with
    several different texts sends all its lines to the rejects. The smallest and the largest
    text of an id tell which it is, so an id's lines never meet in one place.
    """
    bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    valid = parsed.where(F.col("reason").isNull())
    low = F.min(F.struct("clean_line", *POST_COLUMNS[1:])).alias("low")
    ids = valid.groupBy("post_id").agg(low, F.max("clean_line").alias("high"))
    one_text = F.col("low.clean_line") == F.col("high")
    posts = ids.where(one_text).select("post_id", *(F.col(f"low.{c}") for c in POST_COLUMNS[1:]))
    several = valid.join(ids.where(~one_text).select("post_id"), "post_id", "left_semi")
    return posts, bad.unionByName(several.select("line", F.lit("duplicate_id").alias("reason")))


def split_dump(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) of a dump.

    posts: one row per distinct valid line (repeats once), keyed by post id.
    rejects: ``line, reason`` per failing line, repeats as often as they occur; a valid line
    whose id another different valid line also has is rejected as ``duplicate_id``.
    """
    return resolve_parsed(parse_dump_lines(lines, line_col))
