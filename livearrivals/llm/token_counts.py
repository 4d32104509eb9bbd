"""Tokens per section of a document, counted from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the model
will see. Here each document is encoded once; the byte span of each token is
joined to the spans of the sections, and a token that crosses an edge is given
to one section by a stated rule, so that the counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from livearrivals.llm.columns import Shared, id_and_text, map_batches, utf8
from livearrivals.sources.tables import read_table

#: Where words, numbers, punctuation and white space part before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Rule = Literal["first", "most"]


class RankFile:
    """A byte-pair vocabulary in tiktoken's rank format, sent to the workers as its bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = f.read()

    def __getstate__(self) -> dict:
        return {"data": self.data}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.data.splitlines())}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of each token, by its id."""
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = [len(piece) for piece in self.ranks]
        return sizes

    def token_starts(self, text: bytes) -> np.ndarray:
        """Byte offset of each token of the text, and the length of the text at the end."""
        ids = np.array(self.encoding.encode_ordinary(text.decode()), np.int64)
        return np.concatenate(([0], np.cumsum(self.sizes[ids])))


def section_starts(text: bytes, mark: bytes) -> np.ndarray:
    """Byte offsets at which sections start: 0 and after each ``mark``; the mark belongs to the section it ends."""
    starts, at = [0], text.find(mark)
    while at >= 0:
        starts.append(at + len(mark))
        at = text.find(mark, at + len(mark))
    if len(starts) > 1 and starts[-1] == len(text):
        starts.pop()
    return np.array(starts, np.int64)


def attribute(tokens: np.ndarray, starts: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Per section, the tokens given to it and those among them that also reach into another section.

    "first": a token belongs to the section that holds its first byte. "most": to
    the section that holds most of its bytes, the earliest of equals.
    """
    begin, end = tokens[:-1], tokens[1:]
    first = np.searchsorted(starts, begin, side="right") - 1
    last = np.searchsorted(starts, end - 1, side="right") - 1
    owner = first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        edges = np.append(starts, tokens[-1])
        for i in crossing.tolist():
            inside = np.arange(first[i], last[i] + 1)
            held = np.minimum(edges[inside + 1], end[i]) - np.maximum(edges[inside], begin[i])
            owner[i] = inside[np.argmax(held)]
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[crossing], minlength=len(starts))


def section_tokens(docs: DataFrame, ranks: str, mark: str = "\n", rule: Rule = "first", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, section, start_char, n_chars, n_tokens, n_crossing) for each section of each row's text.

    ``ranks`` is the path of a tiktoken rank file. Sections are numbered from 0 and
    end with ``mark``; start_char counts code points. An empty or null text is one
    section without tokens. Repeated rows each give their sections.
    """
    vocabulary, end_mark = Shared(docs.sparkSession, RankFile(ranks)), mark.encode()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[list[np.ndarray]] = [[] for _ in range(5)]
        for text in utf8(batch["text"]):
            starts = section_starts(text, end_mark)
            counts, crossing = attribute(vocabulary.value.token_starts(text), starts, rule)
            begins = np.frombuffer(text, np.uint8) & 0xC0 != 0x80  # bytes at which a character starts
            chars = np.concatenate(([0], np.cumsum(begins)))[np.append(starts, len(text))]
            for into, values in zip(found, (np.arange(len(starts)), chars[:-1], np.diff(chars), counts, crossing), strict=True):
                into.append(values)
        ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in found[0]])))
        names = ("section", "start_char", "n_chars", "n_tokens", "n_crossing")
        empty = np.zeros(0, np.int64)
        return pa.record_batch({"doc_id": ids} | {n: np.concatenate([empty, *x]).astype(np.int64) for n, x in zip(names, found, strict=True)})

    return map_batches(id_and_text(docs, id_col, text_col), work,
                       "doc_id long, section long, start_char long, n_chars long, n_tokens long, n_crossing long")


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document; ``tokenizers`` is the vocabulary folder, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return section_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
