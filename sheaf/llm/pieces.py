"""Token ids of SentencePiece models of the merging kind, and texts from ids.

Such a model joins neighbouring pieces, the best-scored pair first, until no two neighbours
make a piece of the vocabulary. The result is the only sequence of pieces in which every two
neighbours, merged anew by themselves, come out as they are: a merge across their border would
happen with or without the rest of the text. So it can be found from left to right. At each
place the longest piece is tried first, then shorter ones; a piece that doesn't get on with the
one before it is passed over, and places from which no way leads on are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
#: Words, and pairs of pieces, that a Python worker remembers; it begins anew when they are more.
REMEMBERED = 1_000_000


class PieceCoder:
    """Encodes and decodes texts as the library does with the same model."""

    def __init__(self, model: bytes):
        spec = ModelProto.FromString(model)
        normal = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only merging models with byte pieces are supported")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        if any(p.type in (p.USER_DEFINED, p.UNUSED) for p in spec.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        # Whether a space is put before every text, and taken away again by decoding.
        self._prefix = SPACE if normal.add_dummy_prefix else ""
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == p.NORMAL}
        self._scores = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == p.BYTE}
        surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()} | {i: bytes([b]) for b, i in self._bytes.items()}
        surface[library.unk_id()] = spec.trainer_spec.unk_surface.encode()
        self._surface = [surface.get(i, b"") for i in range(len(spec.pieces))]
        self._longest = ahocorasick.Automaton()
        for piece in self._ids:
            self._longest.add_word(piece, piece)
        self._longest.make_automaton()
        # No merge crosses a border that no piece holds, so what stands between such borders
        # is encoded by itself.
        apart = not any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._parts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s:.+)")
        self._known: dict[str, bytes] = {}
        self._agree: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best-scored pair first, the leftmost among equals."""
        pieces = list(text)
        while True:
            pairs = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)) if a + b in self._scores]
            if not pairs:
                return pieces
            i = min(pairs)[1]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        """Whether two neighbours stay as they are when merged anew (``before`` may be empty)."""
        found = self._agree.get((before, piece))
        if found is None:
            if len(self._agree) >= REMEMBERED:
                self._agree.clear()
            found = self._agree[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def split(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are written as the model writes them."""
        longest = list(text)  # a character without a piece stands for itself
        for last, piece in self._longest.iter(text):
            longest[last + 1 - len(piece)] = piece
        found: list[str] = []
        failed = bytearray(len(text) // 8 + 1)  # a bit for each place from which no way leads on
        at, piece = 0, longest[0] if text else ""
        while piece:
            after = at + len(piece)
            if not failed[after >> 3] >> (after & 7) & 1 and self._fits(found[-1] if found else "", piece):
                found.append(piece)
                at, piece = after, longest[after] if after < len(text) else ""
                continue
            shorter = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self._ids), "")
            if shorter:
                piece = shorter
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found

    def _part(self, part: str) -> bytes:
        ids = []
        for piece in self.split(part):
            known = self._ids.get(piece)
            ids += [self._bytes[b] for b in piece.encode()] if known is None else [known]
        found = np.array(ids, "<u4").tobytes()
        if len(part) < 100:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids, begin and end included, as little-endian unsigned 32-bit integers."""
        parts = self._parts.findall(self._prefix + text.replace(" ", SPACE)) if text else []
        found = list(map(self._known.get, parts))
        if None in found:
            found = [self._part(part) if ids is None else ids for part, ids in zip(parts, found, strict=True)]
        return b"".join((np.uint32(self.begin).tobytes(), *found, np.uint32(self.end).tobytes()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that make no character become replacement characters."""
        found = list(map(self._surface.__getitem__, ids.tolist()))
        first = next((i for i, part in enumerate(found) if part), None)
        if self._prefix and first is not None and ids[first] not in self._bytes.values():
            found[first] = found[first].removeprefix(b" ")
        return b"".join(found).decode(errors="replace")


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """One coder per Python worker, which keeps its words from task to task."""
    return PieceCoder(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Token ids of every text of ``docs``, and the text that they decode to.

    ``model`` is the path of a model file on the driver. Returns per row ``doc_id``,
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers, begin and end included) and
    ``decoded``. A null text is an empty one. Repeated rows come back as often as they came,
    other columns are ignored, and an empty table gives an empty result.
    """
    with open(model or default_model(), "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [coder.encode(text.as_py() or "") for text in rows.column(1)]
                decoded = [coder.decode(np.frombuffer(i, "<u4")) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id bigint, n_tokens bigint, ids binary, decoded string")
