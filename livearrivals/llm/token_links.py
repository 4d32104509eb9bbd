"""Which tokens of one vocabulary stand for which tokens of another, over a whole corpus.

Both vocabularies encode each document whole. Where tokens of both end at one byte
and both next tokens start with a space, the document parts into windows, short
sequences of token ids that a corpus repeats: each distinct window is aligned once.
Documents are packed into blocks of window numbers. The id pairs of all blocks are
counted together, and the counts go back to the blocks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.llm.byte_tokens import ByteVocabulary
from livearrivals.llm.columns import Numbers, Shared, id_and_text, packed, ragged, unpacked, utf8
from livearrivals.sources.tables import read_table

#: Bytes of text after which a block is closed, and those encoded together.
BLOCK_BYTES, BYTES_AT_ONCE = 16_000_000, 1_000_000
#: Marks the ids of the second vocabulary in a window's key.
SECOND = np.uint32(1 << 31)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = "block long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
BLOCK += "lengths array<long>, windows binary, sizes binary, links binary, a array<int>, b array<int>, n array<long>"


class PieceVocabulary:
    """A sentencepiece model, sent to workers as its bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = f.read()

    def __getstate__(self) -> dict:
        return {"data": self.data}

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.data)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of every token id: byte pieces as their byte, the space mark as a space."""
        model = self.model
        texts = map(model.id_to_piece, range(model.get_piece_size()))
        return [bytes.fromhex(re.fullmatch("<0x(..)>", x)[1]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(texts)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode([x.decode() for x in texts], out_type=int, num_threads=1)]


class Side:
    """Sizes, starts and printed ids of one vocabulary's tokens."""

    def __init__(self, vocabulary: ByteVocabulary | PieceVocabulary, end: str):
        self.vocabulary, self.pieces = vocabulary, pa.array(vocabulary.pieces, pa.large_binary())
        self.sizes = np.array([len(x) for x in vocabulary.pieces], np.int64)
        self.spaced = np.array([x.startswith(b" ") for x in vocabulary.pieces])
        n = range(len(vocabulary.pieces))
        self.printed = [f"{i}," for i in n] + [f"{i}{end}" for i in n]  # inside a group, and at its end

    def encode(self, texts: list[bytes], whole: list[bytes]) -> list[np.ndarray]:
        """The tokens of each text, none where their bytes are not those of ``whole``."""
        tokens = self.vocabulary.encode(texts)
        joined = self.pieces.take(pa.array(np.concatenate(tokens))) if tokens else self.pieces.slice(0, 0)
        data, at = memoryview(joined.buffers()[2] or b"").cast("B"), 0
        for i, text in enumerate(whole):
            size = int(self.sizes[tokens[i]].sum())
            if data[at : at + size] != text:
                tokens[i] = tokens[i][:0]
            at += size
        return tokens


@dataclass
class Sides:
    """Both vocabularies; the first encodes a space before the text, which the second adds itself."""

    first: ByteVocabulary
    second: PieceVocabulary

    def __getstate__(self) -> dict:
        return {"first": self.first, "second": self.second}

    @cached_property
    def a(self) -> Side:
        return Side(self.first, "|")

    @cached_property
    def b(self) -> Side:
        return Side(self.second, ";")

    @cached_property
    def printed(self) -> pa.Array:
        return pa.array([*self.a.printed, *self.b.printed], pa.large_string())

    def windows(self, texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The windows of all texts as keys, and per text its windows, first tokens and second tokens."""
        whole = [b" " + x if x else b"" for x in texts]
        first, second = self.a.encode(whole, whole), self.b.encode(texts, whole)
        for i, (x, y) in enumerate(zip(first, second, strict=True)):
            if not len(x) or not len(y):
                first[i], second[i] = x[:0], y[:0]
        n_a, n_b = (np.array([len(x) for x in tokens], np.int64) for tokens in (first, second))
        a, b = (np.concatenate([np.zeros(0, np.int64), *tokens]) for tokens in (first, second))
        a_end, b_end = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        last = np.zeros(len(a) + 1, bool)
        last[np.cumsum(n_a)] = True  # the first token of a text starts a window
        at = np.flatnonzero(np.isin(a_end, b_end, assume_unique=True))
        other = np.searchsorted(b_end, a_end[at])
        anchor = last[at + 1] | (self.a.spaced[np.append(a, 0)[at + 1]] & self.b.spaced[np.append(b, 0)[other + 1]])
        a_to, b_to = at[anchor] + 1, other[anchor] + 1
        a_size, b_size = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        ids = np.zeros(len(a) + len(b), np.uint32)  # window by window, first tokens before second ones
        ids[np.arange(len(a)) + np.repeat(b_to - b_size, a_size)] = a
        ids[np.arange(len(b)) + np.repeat(a_to, b_size)] = b.astype(np.uint32) | SECOND
        data, ends = ids.tobytes(), (4 * (a_to + b_to)).tolist()
        keys = [data[s:e] for s, e in zip([0, *ends], ends, strict=False)]
        ended = np.searchsorted(a_to, np.cumsum(n_a), side="right")
        return keys, np.diff(ended, prepend=0), n_a, n_b

    def align(self, keys: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each distinct window its printed groups, number of groups and number of links; then the links, as first and second ids."""
        ids = np.frombuffer(b"".join(keys), np.uint32)
        window = np.repeat(np.arange(len(keys)), [len(x) // 4 for x in keys])
        is_b = ids >= SECOND
        a, b = ids[~is_b].astype(np.int64), (ids[is_b] ^ SECOND).astype(np.int64)
        a_end, b_end = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends = np.union1d(a_end, b_end)  # between two of these ends, one token of each side overlaps
        of_a, of_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        groups = np.bincount(window[~is_b][np.searchsorted(a_end, shared)], minlength=len(keys))
        links = np.bincount(window[~is_b][of_a], minlength=len(keys))
        # Print the first tokens of a group, then its second ones.
        order = np.argsort(np.concatenate([2 * np.searchsorted(shared, a_end), 2 * np.searchsorted(shared, b_end) + 1]), kind="stable")
        a_print = a + len(self.a.sizes) * np.isin(a_end, shared)
        b_print = b + len(self.b.sizes) * np.isin(b_end, shared) + len(self.a.printed)
        texts = self.printed.take(pa.array(np.concatenate([a_print, b_print])[order]))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[np.append(0, np.cumsum([len(x) // 4 for x in keys]))].tolist() if keys else [0]
        data = texts.buffers()[2].to_pybytes() if keys else b""
        return [data[s:e] for s, e in zip(offsets, offsets[1:], strict=False)], groups, links, a[of_a], b[of_b]

    def block(self, ids: list[int | None], found: list[tuple[np.ndarray, ...]], keys: Numbers) -> dict:
        """One block of documents: all that does not depend on the rest of the corpus, and its counts of linked ids."""
        printed, groups, links, a, b = self.align(list(keys))
        windows, lengths, n_a, n_b = (np.concatenate(x) for x in zip(*found, strict=True))
        pairs, pair = np.unique(a << 32 | b, return_inverse=True)
        uses = np.repeat(np.bincount(windows, minlength=len(keys)), links)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, pair, uses)
        ends, numbers = np.cumsum(lengths), windows.tolist()
        digests = [hashlib.sha256(b"".join(map(printed.__getitem__, numbers[e - n : e]))[:-1]).hexdigest() if n else "" for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
        row = {"ids": ids, "n_a": n_a, "n_b": n_b, "n_groups": sums(groups[windows], lengths), "n_links": sums(links[windows], lengths), "groups": digests, "lengths": lengths,
               "windows": packed(windows), "sizes": packed(links), "links": packed(pair), "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": counts}
        name = xxhash.xxh64(repr(ids).encode() + row["windows"] + "".join(digests).encode()).intdigest() - (1 << 63)
        return {"block": name} | row


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of values."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def pack_blocks(docs: DataFrame, sides: Shared) -> DataFrame:
    types = {"block": pa.int64(), "groups": pa.list_(pa.string()), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}
    types |= dict.fromkeys(("windows", "sizes", "links"), pa.binary())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            return pa.record_batch({k: pa.array([v], types.get(k, pa.list_(pa.int64()))) for k, v in sides.value.block(ids, found, keys).items()})

        def encode() -> None:
            new, *rest = sides.value.windows(texts)
            found.append((np.fromiter(map(keys.__getitem__, new), np.int64, len(new)), *rest))

        ids, found, keys, texts, size, waiting = [], [], Numbers(), [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                ids.append(doc_id)
                texts.append(text)
                size, waiting = size + len(text), waiting + len(text)
                if waiting > BYTES_AT_ONCE:
                    encode()
                    texts, waiting = [], 0
                if size > BLOCK_BYTES:
                    if texts:
                        encode()
                    yield closed()
                    ids, found, keys, texts, size, waiting = [], [], Numbers(), [], 0, 0
        if texts:
            encode()
        if ids:
            yield closed()

    return docs.mapInArrow(work, BLOCK)


def with_counts(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """A row per document of one block, from the corpus-wide counts of its id pairs."""
    out = []
    at = counts["pair"].to_numpy()
    total, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    total[at], best[at] = counts["total"].to_numpy(), counts["best"].to_numpy()
    for row in blocks.to_batches(max_chunksize=1):
        sizes, pair, windows = (unpacked(row[c][0].as_py()).astype(np.int64) for c in ("sizes", "links", "windows"))
        lengths = row["lengths"].flatten().to_numpy()
        count_sum, n_best = (sums(sums(x[pair], sizes)[windows], lengths) for x in (total, best))
        out.append(pa.table({"doc_id": row["ids"].flatten()} | {c: row[c].flatten() for c in COUNTS} | {"n_best": n_best, "count_sum": count_sum, "groups_sha256": row["groups"].flatten()}))
    return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.string() if c == "groups_sha256" else pa.int64()) for c in ("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")})


def token_links(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies line up in each row's whole text.

    ``first`` is a byte-level vocabulary file, which encodes the text after a space,
    ``second`` a sentencepiece model that adds this space itself. Bytes at which tokens
    of both end part the tokens into groups; tokens that share bytes are linked. Gives
    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): tokens by
    vocabulary, groups, links, links whose id pair is the most frequent for its second
    id in the corpus, the sum of the corpus counts of all links, and a digest of the groups.

    Null and empty texts, and those that a vocabulary does not give back byte by byte,
    have no tokens: zeros and an empty digest. Repeated rows each give a row and count
    each time; an empty table gives no rows.
    """
    sides = Shared(docs.sparkSession, Sides(ByteVocabulary(first, plain=True), PieceVocabulary(second)))
    blocks = pack_blocks(id_and_text(docs, id_col, text_col), sides).repartition("block")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                a = row["a"].flatten()
                yield pa.record_batch({"block": row["block"].take(pa.array(np.zeros(len(a), np.int32))), "pair": np.arange(len(a), dtype=np.int32),
                                       "a": a, "b": row["b"].flatten(), "n": row["n"].flatten()})

    # A function over whole rows keeps the shuffled blocks one shared exchange.
    held = blocks.mapInArrow(pairs, "block long, pair int, a int, b int, n long").repartition("a", "b")
    counts = held.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))  # at most one row per id of the vocabulary
    judged = counts.join(F.broadcast(highest), "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    sent = held.join(judged, ["a", "b"]).select("block", "pair", "total", "best")
    return blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_token_links(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document under two vocabularies; ``tokenizers`` is their folder, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
