"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word are its selector: how many values the other 60 bits hold and
how wide each is. Small values go up to sixty to a word. A value beyond 60 bits is
escaped: its word has selector 0 and names a place in a list of full values.

Values are packed in blocks that begin on a word of their own. The places of these words
are kept, so any block can be decoded alone, and all blocks are packed side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Values a word holds under selectors 1 to 14; each value then has 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BLOCK = 1024
_HELD = np.array([1, *COUNTS], np.int64)


class Packed(NamedTuple):
    words: np.ndarray  # uint64
    offsets: np.ndarray  # int64: the first word of each block, and the number of words
    escapes: np.ndarray  # uint64


def pack(values: np.ndarray) -> Packed:
    """Packs unsigned values."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return Packed(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint64))
    # The widest of the next 1, 2, 4, ... values from each place on, as a row per block; the
    # room after a block's end counts as too wide for anything.
    blocks = (n + BLOCK - 1) // BLOCK
    width = np.full((blocks, BLOCK + COUNTS[0]), 127, np.int8)
    width[:, :BLOCK] = np.pad(np.frexp(values.astype(np.float64))[1].astype(np.int8), (0, blocks * BLOCK - n), constant_values=127).reshape(blocks, BLOCK)
    widest = {1: width}
    while 2 * (last := max(widest)) <= COUNTS[0]:
        widest[2 * last] = np.maximum(widest[last], np.pad(widest[last][:, last:], ((0, 0), (0, last)), constant_values=127))
    # The selector with the most values that fits from each place on.
    selector = np.zeros((blocks, BLOCK), np.uint8)
    for s in range(len(COUNTS), 0, -1):
        count, power = COUNTS[s - 1], 1 << COUNTS[s - 1].bit_length() - 1
        part = widest[power]
        fits = np.maximum(part[:, :BLOCK], part[:, count - power : count - power + BLOCK]) <= 60 // count
        np.copyto(selector, np.uint8(s), where=fits)
    selector = selector.ravel()[:n]
    # From word to word in all blocks at once.
    place = np.arange(0, n, BLOCK)
    end = np.minimum(place + BLOCK, n)
    block = np.arange(len(place))
    firsts, owners = [], []
    while len(place):
        firsts.append(place)
        owners.append(block)
        place = place + _HELD[selector[place]]
        open_ = place < end
        place, end, block = place[open_], end[open_], block[open_]
    first, owner = np.concatenate(firsts), np.concatenate(owners)
    first.sort()
    offsets = np.zeros((n + BLOCK - 1) // BLOCK + 1, np.int64)
    np.cumsum(np.bincount(owner), out=offsets[1:])
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS, 1):
        mine = np.flatnonzero(chosen == s)
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(60 // count)
        words[mine] |= np.bitwise_or.reduce(values[first[mine][:, None] + np.arange(count)] << shifts, axis=1)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return Packed(words, offsets, values[first[escaped]])


def unpack(packed: Packed, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The values of blocks ``first_block`` up to, not including, ``last_block`` (default: all)."""
    last_block = len(packed.offsets) - 1 if last_block is None else last_block
    words = packed.words[packed.offsets[first_block] : packed.offsets[last_block]]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    if len(chosen) and chosen.max() > len(COUNTS):
        raise ValueError("unknown selector")
    ends = np.cumsum(_HELD[chosen])
    starts = ends - _HELD[chosen]
    values = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for s, count in enumerate(COUNTS, 1):
        mine = np.flatnonzero(chosen == s)
        bits = 60 // count
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
        values[starts[mine][:, None] + np.arange(count)] = (words[mine][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(chosen == 0)
    values[starts[escaped]] = packed.escapes[words[escaped].astype(np.int64)]
    return values
