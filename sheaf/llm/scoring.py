"""Log-probabilities of documents under a language model of the corpus itself.

Words are counted over all training documents. A log-bilinear model (:mod:`sheaf.llm.lblm`)
predicts rows of its vocabulary. The most frequent words have a row each; all others share
the remaining rows by their hash, and a word's part of its row comes from its count. So the model
grows with the corpus up to a fixed number of rows, and every word is predicted from what
stands before it. Every partition trains a copy of the model on its documents. The copies are
averaged row by row, each weighted by how often the partition used the row.

Frequent words' counts go to every executor; those of rarer words, of which there is no
bound, meet the documents' rare words in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sheaf.llm import lblm
from sheaf.llm.common import fold
from sheaf.session import checkpoint_root

#: Words with a row of their own, and rows that all other words share, at most.
OWN_ROWS = 24_000
SHARED_ROWS = 8_000
#: Every executor holds the counts of words that make up at least one in so many tokens,
#: of which there can't be more than this.
FREQUENT = 1_000_000
#: Of this many parts of the ids, the first is never learned from.
FOLDS = 10
#: What is added to every count.
EXTRA = 0.1
#: The end of a document, as a word: no other word holds white space.
END = b"\n"
#: Different words that a task counts before it passes the counts on.
COUNTED = 1_000_000
#: Rows of trained parameters that are averaged together.
BLOCK = 256
#: Tokens that a task looks up before it learns from them, or scores them.
HELD = 1 << 18
HASH_SEED = 42
#: How rows of the model are written: there are fewer than 65,536.
ROW = np.dtype("<u2")


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over the binary column ``text``, with an end for every row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or b"").lower().split())
                found[END] += 1
                if len(found) >= COUNTED:
                    yield flushed()
        if found:
            yield flushed()

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Where words stand in the model."""

    places: dict[bytes, int]  # frequent words, by frequency
    rows: np.ndarray  # the row of each frequent word
    shared: np.ndarray  # the rows that other words share, by hash

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and row of each word and an end, and the hashes of the words without a place."""
        words.append(END)
        rare = len(self.places)
        place = np.fromiter(map(self.places.get, words, repeat(rare)), np.int32, len(words))
        unknown = np.flatnonzero(place == rare)
        hashes = np.fromiter((xxh64_intdigest(words[i], HASH_SEED) for i in unknown.tolist()), np.uint64, len(unknown)).view(np.int64)
        row = self.rows[np.minimum(place, rare - 1)] if rare else np.zeros(len(words), np.int32)
        row[unknown] = self.shared[hashes % len(self.shared)]
        return place, row, hashes


def _unpacked(rows: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(rows.as_buffer(), ROW).astype(np.int32)


def _train(texts: DataFrame, begin: lblm.Parameters) -> lblm.Parameters:
    """The average of the models that all partitions of ``texts``, as rows of the model, train from one beginning."""
    sent = texts.sparkSession.sparkContext.broadcast(begin)
    n = len(begin.rows)

    def packed(trainer: lblm.Trainer) -> Iterator[pa.RecordBatch]:
        for table, (values, uses) in enumerate(zip(trainer.parameters, trainer.uses, strict=True)):
            blocks = range(0, len(values), BLOCK)
            yield pa.RecordBatch.from_pydict({
                "part": [table] * len(blocks), "first": list(blocks), "uses": [uses[b : b + BLOCK].tobytes() for b in blocks],
                "parameters": [values[b : b + BLOCK].tobytes() for b in blocks],
            })

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = lblm.Trainer(sent.value, seed=TaskContext.get().partitionId())
        words, held = [], 0

        def learn() -> None:
            trainer.learn(*(np.concatenate(x) for x in zip(*words, strict=True)))

        for batch in batches:
            for text in batch.column(0):
                row = _unpacked(text)
                words.append((*lblm.contexts(row, n), row))
                held += len(row)
                if held >= HELD:
                    learn()
                    words, held = [], 0
        if words:
            learn()
        if trainer.uses[0].any():
            yield from packed(trainer)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = weight = 0.0
        for batch in batches:
            for part, first, uses, values in zip(*batch.columns, strict=True):
                used = np.frombuffer(uses.as_buffer(), np.float32)[:, None]
                total = total + used * np.frombuffer(values.as_buffer(), np.float32).reshape(len(used), -1)
                weight = weight + used
        mean = (total / np.maximum(weight, 1)).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"part": [part.as_py()], "first": [first.as_py()], "uses": [weight.astype(np.float32).tobytes()], "parameters": [mean.tobytes()]})

    schema = "part bigint, first bigint, uses binary, parameters binary"
    means = texts.mapInArrow(train, schema).groupBy("part", "first").applyInArrow(merge, schema).toArrow()
    found = lblm.Parameters(*(p.copy() for p in begin))
    for part, first, uses, values in zip(*means.columns, strict=True):
        used = np.frombuffer(uses.as_py(), np.float32) > 0
        table = found[part.as_py()][first.as_py() :][:BLOCK]
        table[used] = np.frombuffer(values.as_py(), np.float32).reshape(len(used), -1)[used]
    return found


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores all rows of ``docs`` (``doc_id``, ``text``), learning from all but one fold.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by counts alone,
    ``EXTRA`` added to each) and ``score`` (the model's log10 probability). A null text is
    an empty one: just an end. Repeated rows are scored, and learned from, as often as
    they come. Rare words are matched by 64-bit hashes.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    held_out = fold("doc_id", FOLDS) == 0
    texts = docs.where(~held_out).select(F.col("text").cast("binary").alias("text"))
    counts = count_words(texts).checkpoint()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * FREQUENT >= tokens).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    frequent, known = top["n"].to_numpy().astype(np.float64), top["word"].to_pylist()

    own, shared = min(OWN_ROWS, len(known)), max(1, min(SHARED_ROWS, kinds - OWN_ROWS))
    groups, row_of = lblm.dealt(own + shared)
    # Words that share a row: what each row has in all, with room for one unseen word.
    alone = spark.createDataFrame([(w,) for w in known[:own]], "word binary")
    sharing = counts.join(alone, "word", "left_anti").groupBy(F.pmod(F.xxhash64("word"), F.lit(shared)).alias("row"))
    in_row = np.zeros((2, shared))
    for row, n, words in sharing.agg(F.sum("n"), F.count("*")).toLocalIterator():
        in_row[:, row] = n, words
    hashes = np.fromiter((xxh64_intdigest(w, HASH_SEED) for w in known[own:]), np.uint64, len(known) - own).view(np.int64) % shared
    rows = np.concatenate([row_of[:own], row_of[own + hashes]]).astype(np.int32)
    vocabulary = spark.sparkContext.broadcast(Vocabulary({w: i for i, w in enumerate(known)}, rows, row_of[own : own + shared].astype(np.int32)))

    frequencies = np.zeros(len(row_of))
    frequencies[row_of[:own]], frequencies[row_of[own : own + shared]] = frequent[:own], in_row[0]
    # Log10 of what a word's count gives it, and of what its row has in all; rare words get
    # their counts from the join below.
    logs = np.append(np.log10(frequent + EXTRA), 0.0)
    row_logs = np.zeros(len(row_of))
    row_logs[row_of[own : own + shared]] = np.log10(in_row[0] + EXTRA * (in_row[1] + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, hashes = [], []
            for text in batch.column(2):
                place, found, unknown = vocabulary.value.look_up((text.as_py() or b"").lower().split())
                # A word with a row of its own has all of it.
                within = logs[place[place >= own]].sum() - row_logs[found].sum()
                rows.append((row, len(place), float(logs[place].sum()), float(within), found.astype(ROW).tobytes()))
                hashes.append(unknown)
                row += 1
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * len(kinds), kinds, strict=True)]
            ends = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *hashes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns, lists],
                names=["doc_id", "held_out", "row", "n_tokens", "by_count", "within", "rows", "rare"],
            )

    # Words are looked up once, for training and for scores.
    ids = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary")).mapInArrow(
        encode, f"doc_id {ids}, held_out boolean, row bigint, n_tokens bigint, by_count double, within double, rows binary, rare array<bigint>"
    ).checkpoint()
    model = spark.sparkContext.broadcast(_train(encoded.where("not held_out").select("rows"), lblm.start(frequencies, groups)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = lblm.Scorer(model.value)
        for batch in batches:
            texts, modelled, held = [], [], 0
            for i, text in enumerate(batch["rows"], 1):
                texts.append(_unpacked(text))
                held += len(texts[-1])
                if held >= HELD or i == len(batch):
                    begins = np.cumsum([0, *map(len, texts[:-1])])
                    modelled.append(np.add.reduceat(scorer.log_probabilities(*texts), begins) / np.log(10))
                    texts, held = [], 0
            total = np.concatenate([np.zeros(0), *modelled]) + batch["within"].to_numpy()
            yield batch.drop_columns(["within", "rows"]).append_column("modelled", pa.array(total))

    scored = encoded.select("doc_id", "held_out", "row", "n_tokens", "by_count", F.size("rare").alias("n_rare"), "within", "rows").mapInArrow(
        score, f"doc_id {ids}, held_out boolean, row bigint, n_tokens bigint, by_count double, n_rare int, modelled double")
    words = encoded.select("row", F.explode("rare").alias("hash"))
    hashed = counts.select(F.xxhash64("word").alias("hash"), "n")
    met = words.join(hashed, "hash").groupBy("row").agg(F.sum(F.log10(F.col("n") + EXTRA)).alias("rare_log"), F.count("*").alias("rare_known"))
    known = F.coalesce("rare_known", F.lit(0))
    unseen = F.col("n_rare") - known
    rare_log = F.coalesce("rare_log", F.lit(0.0)) + unseen * F.log10(F.lit(EXTRA))
    everything = float(np.log10(tokens + EXTRA * (kinds + 1)))
    return scored.join(met, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - unseen).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("by_count") + rare_log - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("modelled") + rare_log).alias("score"),
    )
