"""Byte-level BPE of whole texts at the speed of a dictionary.

A byte-level vocabulary splits text before a space that a visible character
follows, so what stands between two such spaces can be encoded by itself. Texts
repeat these chunks: each worker encodes a chunk once and then looks it up.
"""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from livearrivals.llm.columns import ragged

#: Chunks remembered by a worker before it keeps only the more frequent half.
MOST_CHUNKS = 800_000
#: First bytes of characters that can be white space: ASCII ones, and those of U+0085, U+1680, U+2028, U+3000 and the like.
MAYBE_SPACE = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

#: The parts of an ASCII text that byte-level vocabularies merge separately.
ASCII_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level piece stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Chunks(dict):
    """Numbers of the chunks met so far, and the token ids of each: ``ids[starts[n]:][:lengths[n]]``."""

    def __init__(self) -> None:
        self.new: list[bytes] = []
        self.ids, self.starts, self.lengths, self.uses = (np.zeros(0, np.int64) for _ in range(4))

    def __missing__(self, chunk: bytes) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Token ids of the new chunks, in their order."""
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
        self.uses = np.concatenate([self.uses, np.zeros(len(lengths), np.int64)])
        self.new = []

    def frequent(self, most: int) -> Chunks:
        """The chunks used most often, ``most`` at most."""
        kept, often = Chunks(), self.uses > np.partition(self.uses, -most - 1)[-most - 1]
        kept.update((chunk, number) for number, chunk in enumerate(chunk for chunk, used in zip(self, often.tolist(), strict=True) if used))
        kept.add(self.ids[ragged(self.starts[often], self.lengths[often])], self.lengths[often])
        return kept


class ByteVocabulary:
    """A byte-level BPE file of the tokenizers library, sent to workers as its text.

    With ``plain`` the strings of special tokens in a text are ordinary text, else
    they become those tokens.
    """

    def __init__(self, path: str, plain: bool = False):
        with open(path, encoding="utf-8") as f:
            self.data = f.read()
        self.plain = plain
        self.known = Chunks()

    def __getstate__(self) -> dict:
        return {"data": self.data, "plain": self.plain, "known": Chunks()}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        tokenizer = Tokenizer.from_str(self.data)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    @cached_property
    def joined(self) -> np.ndarray:
        """For each byte, whether a space before it may stand inside a chunk: before white space and special tokens."""
        joined = np.zeros(256, bool)
        joined[list(MAYBE_SPACE)] = True
        joined[[token.content.encode()[0] for token in self.tokenizer.get_added_tokens_decoder().values()]] = True
        return joined

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of every token id."""
        letters, special = byte_letters(), self.tokenizer.get_added_tokens_decoder()
        pieces = [b""] * (max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1)
        for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            pieces[i] = piece.encode() if i in special else bytes(letters[c] for c in piece)
        return pieces

    @cached_property
    def special(self) -> re.Pattern:
        """The strings of special tokens; matches nothing where these are ordinary text."""
        special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        return re.compile(b"(?!)" if self.plain or not special else b"|".join(map(re.escape, special)))

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of each token id."""
        return np.array([len(piece) for piece in self.pieces], np.int64)

    def chunks(self, text: bytes) -> list[bytes]:
        """The text parted at each space that a visible character follows; the space itself is left out."""
        letters = np.frombuffer(text, np.uint8)
        inside = (letters[:-1] == 32) & self.joined[letters[1:]]
        if not inside.any() and not text.endswith(b" "):
            return text.split(b" ")
        cuts = np.flatnonzero((letters[:-1] == 32) & ~self.joined[letters[1:]]).tolist()
        return [text[a:b] for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(text)], strict=True)]

    def chunk_tokens(self, chunks: list[bytes]) -> list[list[int]]:
        """Token ids of each chunk with its space.

        ASCII chunks go straight to the merges of the vocabulary, which spares most
        of the time; others go through the library's own splitting, all in one text.
        """
        merge, letters = self.tokenizer.model.tokenize, {b: c for c, b in byte_letters().items()}
        done = [[token.id for part in ASCII_PARTS.findall(b" " + chunk) for token in merge(part.decode().translate(letters))]
                if chunk.isascii() and not self.special.search(chunk) else [] for chunk in chunks]
        rest = [i for i, ids in enumerate(done) if not ids]
        if rest:
            ids = self.tokenizer.encode(" " + b" ".join(chunks[i] for i in rest).decode(), add_special_tokens=False).ids
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(chunks[i]) + 1 for i in rest])) + 1
            for i, begin, end in zip(rest, [0, *ends[:-1]], ends, strict=True):
                done[i] = ids[begin:end]
        return done

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each UTF-8 text, those that the library gives for the whole text."""
        if len(self.known) > MOST_CHUNKS:
            self.known = self.known.frequent(MOST_CHUNKS // 2)
        known, found, heads = self.known, [], []
        for text in texts:
            head, *rest = self.chunks(text)
            heads.append(head.decode())
            found.append(np.fromiter(map(known.__getitem__, rest), np.int64, len(rest)))
        if known.new:
            learned = self.chunk_tokens(known.new)
            known.add(np.fromiter(chain.from_iterable(learned), np.int64), np.array([len(ids) for ids in learned], np.int64))
        firsts = self.tokenizer.encode_batch(heads, add_special_tokens=False)
        known.uses += np.bincount(np.concatenate([np.zeros(0, np.int64), *found]), minlength=len(known))
        return [np.concatenate([np.array(first.ids, np.int64), known.ids[ragged(known.starts[x], known.lengths[x])]])
                for first, x in zip(firsts, found, strict=True)]
