"""Simple-8b: non-negative integers packed into 64-bit words, a varying number to each.

The top four bits of a word select how many values it holds and how wide they
are. Values of more than 60 bits stand in a list of their own, and a word points
to each. Words are built and read block by block with whole-array operations:
a block of values starts with a new word, so it can be read by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits of a value by selector; a word holds as many as fit into its 60 low bits.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
#: The selector of a word that holds a position in the list of wide values.
ESCAPE = 15
BLOCK_VALUES = 1024


@dataclass
class Packed:
    """``n`` values: their words, the first word of each block and one past the last, and the values over 60 bits."""

    n: int
    words: np.ndarray
    offsets: np.ndarray
    wide: np.ndarray


def selectors(values: np.ndarray) -> np.ndarray:
    """For each place of each block, a row each, the selector of the word that holds most values from there on."""
    blocks, most = -(-len(values) // BLOCK_VALUES), int(COUNTS.max())
    need = np.zeros(blocks * BLOCK_VALUES, np.uint8)  # the narrowest selector for each value; none is needed past the end
    for width in WIDTHS.tolist():
        wider = values >> np.uint64(width) != 0
        if not wider.any():
            break
        need[: len(values)] += wider
    need = np.pad(need.reshape(blocks, BLOCK_VALUES), ((0, 0), (0, most)))
    ahead = {1: need}  # the greatest need among the next 1, 2, 4, ... places
    for span in (1, 2, 4, 8, 16):
        ahead[2 * span] = np.maximum(ahead[span][:, :-span], ahead[span][:, span:])
    chosen = np.full((blocks, BLOCK_VALUES), ESCAPE, np.uint8)
    for s in reversed(range(len(WIDTHS))):
        count = int(COUNTS[s])
        span = 1 << count.bit_length() - 1
        greatest = np.maximum(ahead[span][:, :BLOCK_VALUES], ahead[span][:, count - span : count - span + BLOCK_VALUES])
        chosen[greatest <= s] = s
    return chosen.ravel()[: len(values)]


def pack(values: np.ndarray) -> Packed:
    """Pack unsigned integers of up to 64 bits."""
    values, n = np.ascontiguousarray(values, np.uint64), len(values)
    starts = np.arange(0, n, BLOCK_VALUES)
    ends = np.minimum(starts + BLOCK_VALUES, n)
    selector, counts = selectors(values), np.append(COUNTS, [0, 1])
    begins, at, left = [], starts, ends
    while len(at):  # one word of every unfinished block at a time
        begins.append(at)
        at = at + counts[selector[at]]
        at, left = at[at < left], left[at < left]
    begin = np.sort(np.concatenate([np.zeros(0, np.int64), *begins]))
    kind, words = selector[begin], np.zeros(len(begin), np.uint64)
    length = np.diff(np.append(begin, n))
    for s, (width, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist(), strict=True)):
        mine = np.flatnonzero(kind == s)
        for i in range(count if len(mine) else 0):
            held = mine[length[mine] > i]
            words[held] |= values[begin[held] + i] << np.uint64(i * width)
    escaped = kind == ESCAPE
    wide = values[begin[escaped]]
    words[escaped] = np.arange(len(wide), dtype=np.uint64)
    words |= kind.astype(np.uint64) << np.uint64(60)
    return Packed(n, words, np.append(np.searchsorted(begin, starts), len(begin)).astype(np.uint64), wide)


def unpack(packed: Packed) -> np.ndarray:
    """The values again."""
    kind = (packed.words >> np.uint64(60)).astype(np.int64)
    length = np.append(COUNTS, [0, 1])[kind]
    # The last word of a block may hold fewer values than its selector says.
    offsets = packed.offsets.astype(np.int64)
    sizes = np.diff(np.append(np.arange(0, packed.n, BLOCK_VALUES), packed.n))
    total = np.concatenate(([0], np.cumsum(length)))
    length[offsets[1:] - 1] -= total[offsets[1:]] - total[offsets[:-1]] - sizes
    begin, values = np.cumsum(length) - length, np.zeros(packed.n, np.uint64)
    for s, (width, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist(), strict=True)):
        mine = np.flatnonzero(kind == s)
        for i in range(count if len(mine) else 0):
            held = mine[length[mine] > i]
            values[begin[held] + i] = packed.words[held] >> np.uint64(i * width) & np.uint64((1 << width) - 1)
    escaped = np.flatnonzero(kind == ESCAPE)
    values[begin[escaped]] = packed.wide[(packed.words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values
