"""Token ids of documents in binary files, in ascending order of document id.

A file is a sequence of segments. A segment has, little-endian:

    4 bytes   "TIDS"
    5 x int64 documents, ids, blocks, words, escapes
    int64     id of each document
    uint8     for each document, 1 if it has an id
    int64     number of token ids of each document
    int64     first word of each block of packed ids, and the number of words
    uint64    the words and escapes of :mod:`sheaf.llm.simple8b`
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheaf.llm.files import create_file, open_file
from sheaf.llm.simple8b import Packed, pack, unpack
from sheaf.session import broadcast_within, checkpoint_root, shared_dir

MAGIC = b"TIDS"
#: A segment is closed once it has this many ids.
SEGMENT_IDS = 1 << 20
#: Encoded words that a Python worker remembers; it begins anew when they are more.
REMEMBERED = 1_000_000
BROADCAST_FILES = 1_000_000

# A text is encoded in one go if one of its pieces between spaces is empty, begins with white
# space, or holds any but the usual. Such pieces are never remembered.
_UNUSUAL = re.compile(r"^(\s|$)|[^\S \n\t\r]")
_LINE_END = re.compile(r"([\n\t\r]+)")
# The characters that stand for bytes in a byte-level vocabulary: printable ones for
# themselves, the others for those from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word only once.

    Such a tokenizer cuts a text before it looks for merges: always before white space,
    after the white space that ends a line, and between a letter or digit and the
    punctuation after it. So the ids of these parts make up the ids of the text, and
    natural text repeats most of its words. Texts that hold an added token of the tokenizer,
    such as an end-of-text mark, are encoded in one go.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model = self._tokenizer.model
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
        self._after_space: dict[str, bytes] = {}
        self._elsewhere: dict[str, bytes] = {}
        self._white: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if not text or self._added.search(text) or (first and _UNUSUAL.search(first)):
            return self._plain(text)
        found = list(map(self._after_space.get, rest))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    if _UNUSUAL.search(rest[i]):
                        return self._plain(text)
                    found[i] = self._piece(rest[i], self._after_space)
        return b"".join((self._piece(first, self._elsewhere), *found))

    def _plain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str, known: dict[str, bytes]) -> bytes:
        """Ids of what stands between two spaces, without these."""
        if piece.isalpha():
            return self._word(piece, known)
        lead, *more = _LINE_END.split(piece)
        if more and not (lead and more[-1]):
            return self._plain(" " + piece if known is self._after_space else piece)
        ids = self._marked(lead, known)
        if not more:
            self._remember(piece, ids, known)
        for white, word in zip(more[::2], more[1::2], strict=True):
            if white not in self._white:
                self._white[white] = self._plain(white + "a")[:-4]
            ids += self._white[white] + self._marked(word, self._elsewhere)
        return ids

    def _marked(self, word: str, known: dict[str, bytes]) -> bytes:
        """Ids of a word with the punctuation after it."""
        core = word.rstrip(punctuation)
        if core and core != word and core[-1].isalnum():
            return self._word(core, known) + self._word(word[len(core) :], self._elsewhere)
        return self._word(word, known)

    def _word(self, word: str, known: dict[str, bytes]) -> bytes:
        ids = known.get(word)
        if ids is None:
            spaced = " " + word if known is self._after_space else word
            if word.isalpha():
                spelled = spaced.encode().decode("latin-1").translate(_SPELLING)
                ids = np.array([t.id for t in self._model.tokenize(spelled)], "<u4").tobytes()
            else:
                ids = self._plain(spaced)
            self._remember(word, ids, known)
        return ids

    def _remember(self, piece: str, ids: bytes, known: dict[str, bytes]) -> None:
        if len(known) >= REMEMBERED:
            known.clear()
        if len(piece) < 100:
            known[piece] = ids


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer)


def format_segment(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A segment of documents with their token ids (as :meth:`WordEncoder.encode` gives them)."""
    packed = pack(np.frombuffer(b"".join(ids), "<u4"))
    sizes = np.array([len(doc_ids), sum(map(len, ids)) // 4, len(packed.offsets) - 1, len(packed.words), len(packed.escapes)], "<i8")
    parts = (
        sizes, np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], np.uint8),
        np.array([len(i) // 4 for i in ids], "<i8"), packed.offsets.astype("<i8"), packed.words.astype("<u8"), packed.escapes.astype("<u8"),
    )
    return MAGIC + b"".join(p.tobytes() for p in parts)


def read_segments(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, whether each has one, token counts, token ids) of each segment."""
    def array(kind: str, n: int) -> np.ndarray:
        data = stream.read(n * np.dtype(kind).itemsize)
        if len(data) != n * np.dtype(kind).itemsize:
            raise ValueError("the file ends inside a segment")
        return np.frombuffer(data, kind)

    while magic := stream.read(len(MAGIC)):
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        docs, ids, blocks, words, escapes = array("<i8", 5).tolist()
        doc_ids, known, counts = array("<i8", docs), array("u1", docs).astype(bool), array("<i8", docs)
        offsets = array("<i8", blocks + 1)
        values = unpack(Packed(array("<u8", words), offsets, array("<u8", escapes)))
        if len(values) != ids or counts.sum() != ids:
            raise ValueError("a segment's ids don't match its header")
        yield doc_ids, known, counts, values.astype("<u4")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Encodes ``text`` of ``docs`` and writes the ids in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on the driver; every
    document ends with ``end_id``. ``folder`` must be shared by the cluster; without it, a
    new one in the checkpoint folder is used. Returns one row per file: ``part`` (its
    place in the order), ``file``, ``documents`` and ``ids``. A null text is an empty one;
    documents without an id come last, and those with the same id in order of a hash of
    their text. An empty table gives no file.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = folder or shared_dir(spark, "tokens")
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = word_encoder(definition.value), None
        documents = total = held = 0
        doc_ids, ids = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if out is None:
                    name, out = create_file(folder, ".tids")
                if held >= SEGMENT_IDS:
                    out.write(format_segment(doc_ids, ids))
                    documents, total, held = documents + len(ids), total + held, 0
                    doc_ids, ids = [], []
        if out is not None:
            if ids:
                out.write(format_segment(doc_ids, ids))
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [documents + len(ids)], "ids": [total + held]})

    order = [F.col("doc_id").asc_nulls_last(), F.col("_tie").asc()]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return ordered.mapInArrow(write, "part bigint, file string, documents bigint, ids bigint").checkpoint()


def read_token_files(files: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Per document of the files that :func:`write_token_files` returned.

    ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers) and ``ids`` (null
    unless ``keep_ids``).
    """
    before = "sum(ids) over (order by part rows between unbounded preceding and 1 preceding)"
    starts = files.select(F.col("part").alias("_part"), F.expr(f"coalesce({before}, 0L)").alias("start"))
    placed = files.join(broadcast_within(starts, BROADCAST_FILES), F.col("part") == F.col("_part")).select("file", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open_file(name) as stream:
                    for doc_ids, known, counts, ids in read_segments(stream):
                        ends = np.cumsum(counts)
                        data = memoryview(ids.tobytes())
                        sums = [crc32(data[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                        if keep_ids:
                            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids.astype(np.int64)))
                        else:
                            lists = pa.nulls(len(ends), pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=~known), pa.array(start + ends - counts), pa.array(counts), pa.array(sums, pa.int64()), lists],
                            names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                        )
                        start += int(ends[-1])

    return placed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<bigint>")
