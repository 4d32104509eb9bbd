"""Byte-pair encoding of a corpus through a table of its distinct words.

A corpus repeats its words: encoding each distinct word once saves most of the
work. Documents are packed into blocks that hold, per document, the positions of
its words in the block's own word list. Each list parts by a hash of the words, so that
all blocks' uses of a word meet in one task, which encodes it once. The token ids go
back to the blocks in the order of the list, where every position takes the ids of
its word. Tokens never cross white space in the
vocabularies this is for, which makes the result that of encoding whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from livearrivals.llm.columns import Numbers, Shared, id_and_text, map_batches, packed, ragged, unpacked, unzipped, utf8, zipped
from livearrivals.sources.tables import read_table

#: Bytes of text after which a block is closed.
BLOCK_BYTES = 32_000_000
#: Rows whose pieces are joined at once; Arrow's short strings hold 2 GB together.
ROWS_AT_ONCE = 256
#: Parts of the table of distinct words for each shuffle partition, so that partitions come out even.
PARTS_PER_PARTITION = 4
BLOCK = pa.schema({"block": pa.int64(), "ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
                   "positions": pa.binary(), "words": pa.list_(pa.binary())})
WORDS = pa.schema({"block": pa.int64(), "part": pa.int32(), "sizes": pa.binary(), "tokens": pa.binary()})


class TokenizerFile:
    """A vocabulary file of the tokenizers library, sent to the workers as its text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.data = f.read()

    def __getstate__(self) -> dict:
        return {"data": self.data}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        tokenizer = Tokenizer.from_str(self.data)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def pieces(self) -> pa.Array:
        """The piece of every token id, special tokens included."""
        pieces = {i: piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        return pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.string())

    def texts(self, tokens: pa.ListArray) -> pa.Array:
        """The pieces of each row's token ids, looked up by id and joined by spaces."""
        done = [pa.array([], pa.string())]
        for at in range(0, len(tokens), ROWS_AT_ONCE):
            part = tokens.slice(at, ROWS_AT_ONCE)
            ends = np.cumsum(np.concatenate(([0], pc.list_value_length(part).fill_null(0).to_numpy(zero_copy_only=False))))
            done.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.pieces.take(part.flatten())), " "))
        return pa.concat_arrays(done)


def pack_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Documents as blocks of word positions, each with its word list in ``parts`` parts; named by their content."""

    def block(ids: list[int | None], found: list[np.ndarray], numbers: Numbers) -> pa.RecordBatch:
        words = list(numbers)
        part = np.fromiter((xxhash.xxh32_intdigest(word) % parts for word in words), np.int64, len(words))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        ends = np.cumsum(np.bincount(part, minlength=parts)).tolist()
        words = [words[i] for i in order.tolist()]
        lists = [zipped(b" ".join(words[a:b])) if a < b else None for a, b in zip([0, *ends], ends, strict=False)]
        positions = packed(place[np.concatenate(found)])
        lengths = [len(x) for x in found]
        digest = xxhash.xxh64(positions)
        for part in (repr(ids).encode(), repr(lengths).encode(), *filter(None, lists)):
            digest.update(part)
        row = {"block": digest.intdigest() - (1 << 63), "ids": ids, "lengths": lengths, "positions": positions, "words": lists}
        return pa.RecordBatch.from_pylist([row], BLOCK)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, numbers, size = [], [], Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                words = text.split()
                ids.append(doc_id)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(text)
                if size > BLOCK_BYTES:
                    yield block(ids, found, numbers)
                    ids, found, numbers, size = [], [], Numbers(), 0
        if ids:
            yield block(ids, found, numbers)

    return docs.mapInArrow(work, "block long, ids array<long>, lengths array<long>, positions binary, words array<binary>")


def encode_words(lists: DataFrame, vocabulary: Shared) -> DataFrame:
    """Token ids for the word lists (block, part, words) in their order; a task has all lists of a part and encodes a word once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for block, part, held in zip(batch["block"].to_pylist(), batch["part"].to_pylist(), batch["words"], strict=True):
                words = unzipped(held.as_py()).split()
                new = [word for word in words if word not in known]
                encoded = vocabulary.value.tokenizer.encode_batch([word.decode() for word in new], add_special_tokens=False)
                known.update((word, np.array(e.ids, np.uint32).tobytes()) for word, e in zip(new, encoded, strict=True))
                ids = [known[word] for word in words]
                row = {"block": block, "part": part, "sizes": packed(np.array([len(x) // 4 for x in ids])), "tokens": packed(np.frombuffer(b"".join(ids), np.uint32))}
                yield pa.RecordBatch.from_pylist([row], WORDS)

    return lists.mapInArrow(work, "block long, part int, sizes binary, tokens binary")


def fill_block(blocks: pa.Table, words: pa.Table) -> Iterator[pa.Table]:
    """(doc_id, tokens) of the documents of one block, some at a time, from the token ids of its words."""
    words, none = words.sort_by("part"), np.zeros(0, np.uint32)
    sizes, tokens = (np.concatenate([none, *(unpacked(x.as_py()) for x in words[c])]) for c in ("sizes", "tokens"))
    sizes = sizes.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    for row in blocks.to_batches(max_chunksize=1):
        positions, docs = unpacked(row["positions"][0].as_py()), row["ids"].flatten()
        if len(positions) and positions.max() >= len(sizes):
            raise RuntimeError("a block lacks words of its own list: the documents changed between two reads")
        ends = np.concatenate(([0], np.cumsum(row["lengths"].flatten().to_numpy())))
        for at in range(0, len(docs), ROWS_AT_ONCE):
            to = min(at + ROWS_AT_ONCE, len(docs))
            word = positions[ends[at] : ends[to]]
            bounds = np.concatenate(([0], np.cumsum(sizes[word])))[ends[at : to + 1] - ends[at]]
            ids = pa.array(tokens[ragged(starts[word], sizes[word])].astype(np.int32))
            yield pa.table({"doc_id": docs[at:to], "tokens": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)})


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(doc_id, tokens): the token ids of every row's whole text, without special tokens being added.

    With ``decoded``, a third column holds the ids decoded again, which saves a later ``decode`` the way to Python.

    ``tokenizer`` is the path of a tokenizers file whose tokens don't cross white
    space. Strings of special tokens in a text become those tokens, as the library
    does. Null and empty texts have no tokens; repeated rows each give a row.
    ``docs`` must read alike each time (a table or a checkpoint).
    """
    vocabulary = Shared(docs.sparkSession, TokenizerFile(tokenizer))
    parts = PARTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = pack_blocks(id_and_text(docs, id_col, text_col), parts).repartition("block")

    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lists in zip(batch["block"].to_pylist(), batch["words"], strict=True):
                held = [(part, words) for part, words in enumerate(lists.as_py()) if words]
                yield pa.record_batch({"block": pa.array([block] * len(held), pa.int64()), "part": pa.array([part for part, _ in held], pa.int32()),
                                       "words": pa.array([words for _, words in held], pa.binary())})

    # A function over whole rows keeps the shuffled blocks one shared exchange.
    lists = blocks.mapInArrow(word_lists, "block long, part int, words binary")
    encoded = encode_words(lists.repartition("part"), vocabulary)

    def fill(block: pa.Table, tokens: pa.Table) -> pa.Table:
        done = [pa.table({"doc_id": pa.array([], pa.int64()), "tokens": pa.array([], pa.list_(pa.int32()))}), *fill_block(block, tokens)]
        if decoded:
            done = [part.append_column("decoded", pa.chunked_array([vocabulary.value.texts(x) for x in part["tokens"].chunks], pa.string())) for part in done]
        return pa.concat_tables(done)

    schema = "doc_id long, tokens array<int>" + ", decoded string" * decoded
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(fill, schema)


def decode(encoded: DataFrame, tokenizer: str, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with a column ``decoded``: the pieces of each row's token ids, joined as the library's decoder-less files do.

    The table of pieces has one row per vocabulary entry, so each task holds it and
    looks ids up in it. No ids give the empty text, a null list too.
    """
    vocabulary = Shared(encoded.sparkSession, TokenizerFile(tokenizer))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"row": batch["row"], "decoded": vocabulary.value.texts(batch["tokens"])})

    row = F.struct(*[F.col(c) for c in encoded.columns])
    done = map_batches(encoded.select(row.alias("row"), F.col(tokens_col).alias("tokens")), work,
                       StructType([StructField("row", encoded.schema), StructField("decoded", StringType())]))
    return done.select("row.*", "decoded")


def encoded_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded: token counts and digests of ids and text.

    ``tokenizers`` is the vocabulary folder, by default $TOKENIZER_DIR.
    """
    return digests(read_table(spark, tables_dir, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document."""
    done = encode(docs, tokenizer, decoded=True)
    return done.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
