"""Hashes of all word windows of a text, by polynomial prefix sums modulo 2**64."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash

#: Odd multipliers of the two independent window hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MAX_REMEMBERED_WORDS = 1_000_000
#: Texts are hashed together up to so many bytes, which a processor's cache holds.
GROUP_BYTES = 250_000
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: Keep the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, computed once per word and worker."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        if len(self) > MAX_REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Each number scattered over all 64 bits; different numbers stay different."""
    for shift, factor in zip((30, 27), BASES, strict=True):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(31))


def _group_hashes(texts: list[bytes]) -> list[np.ndarray]:
    joined = b" ".join([b"", *texts, b" " * 8])
    letters = np.frombuffer(joined, np.uint8)
    space = (letters == 32) | (letters - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))  # the eight bytes from each position on
    hashes = _mixed((eight[starts] & FIRST_BYTES[np.minimum(sizes, 8)]) ^ (sizes.astype(np.uint64) * np.uint64(BASES[0])))
    for done in range(8, LONG_WORD, 8):
        rest = np.flatnonzero(sizes > done)
        if not len(rest):
            break
        hashes[rest] = _mixed(hashes[rest] ^ (eight[starts[rest] + done] & FIRST_BYTES[np.minimum(sizes[rest] - done, 8)]))
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(joined[starts[i] : starts[i] + sizes[i]])
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def text_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """64-bit hashes of the words of each text, in their order; words are what ``split`` gives."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > GROUP_BYTES:
            yield from _group_hashes(group)
            group, size = [], 0
    if group:
        yield from _group_hashes(group)


class Powers:
    """Powers of a base and of its inverse, grown to the longest text seen."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 2 * n
            start = np.ones(size, np.uint64)
            self.up, self.down = start.copy(), start.copy()
            self.up[1:], self.down[1:] = np.uint64(self.base), np.uint64(self.inverse)
            self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)
        return self.up[:n], self.down[:n]


def window_hashes(word_hashes: np.ndarray, length: int, powers: Powers, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """One hash per window of ``length`` words, or per window that starts ``at`` given places; equal windows have equal hashes wherever they stand."""
    n = len(word_hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    up, down = powers.to(n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word_hashes * up)))
    return (sums[length:][at] - sums[:-length][at]) * down[: n - length + 1][at]
