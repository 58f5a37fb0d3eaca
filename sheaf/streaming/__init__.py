"""Incremental versions of the counting reports, as Structured Streaming queries.

Running totals live in Spark's state store, which the checkpoint makes exactly-once; each
micro-batch writes only the keys it changed into a merge-on-read result table. Stopping
and restarting from the same checkpoint neither loses nor repeats an input row.
"""
