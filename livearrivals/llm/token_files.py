"""A corpus as binary files of token ids, in document order, and the reader for them.

A file is a run of records of 64-bit little-endian words. Each record holds whole
documents: their ids and token counts, and all their tokens in Simple-8b blocks
with an offset to each block. Spark's own writer puts the files in place, so any
file system works and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livearrivals.llm.byte_tokens import ByteVocabulary
from livearrivals.llm.columns import Shared, checkpointed, id_and_text, small_batches, utf8
from livearrivals.llm.simple8b import Packed, pack, unpack
from livearrivals.session import run_dir
from livearrivals.sources.tables import read_table

#: A record is closed when its texts reach this many bytes; a file holds so many records.
RECORD_BYTES, RECORDS_IN_FILE = 4_000_000, 4
#: Texts sent to a worker at once.
BATCH_TEXTS = 500
#: Ends each record; eight bytes, so that the words after it stay aligned.
END_OF_RECORD = "\n-ids8b-"
#: Words at the head of a record: all its words, documents, documents without an id, tokens, packed words, blocks, wide values.
HEAD = 7
WORD = np.dtype("<u8")


def record(ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """Documents and their tokens as one record; those without an id come first."""
    packed = pack(np.concatenate(tokens))
    named = [i for i in ids if i is not None]
    parts = [np.array(named, "<i8").view(WORD), np.array([len(x) for x in tokens], WORD), packed.offsets, packed.words, packed.wide]
    size = HEAD + sum(map(len, parts))
    head = [size, len(ids), len(ids) - len(named), packed.n, len(packed.words), len(packed.offsets) - 1, len(packed.wide)]
    return np.concatenate([np.array(head, WORD), *parts]).astype(WORD).tobytes()


def records(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Of each record of a file, its document ids, their token counts and all its tokens."""
    words, at = np.frombuffer(content, WORD), 0
    while at < len(words):
        size, docs, unnamed, n, packed, blocks, wide = words[at : at + HEAD].tolist()
        ends = at + HEAD + np.cumsum([docs - unnamed, docs, blocks + 1, packed, wide])
        ids, lengths, offsets, held, values = np.split(words[at + HEAD : at + size], ends[:-1] - at - HEAD)
        yield [None] * unnamed + ids.view("<i8").tolist(), lengths.astype(np.int64), unpack(Packed(n, held, offsets, values))
        at += size + 1  # and the mark


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every row's whole text and write the token ids to ``folder``, in ascending order of the rows' ids.

    ``tokenizer`` is the path of a byte-level vocabulary file; ``end_id`` is added
    after each document. Null and empty texts have no other token. Rows without an id
    come first, rows that share an id keep the order in which they are read. An empty
    table gives a folder without documents.
    """
    vocabulary = Shared(docs.sparkSession, ByteVocabulary(tokenizer))
    end = np.array([] if end_id is None else [end_id], np.int64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > RECORD_BYTES:
                    yield pa.record_batch({"record": [record(ids, [np.append(x, end) for x in vocabulary.value.encode(texts)])]})
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.record_batch({"record": [record(ids, [np.append(x, end) for x in vocabulary.value.encode(texts)])]})

    # The place in the input tells equal ids apart and spreads an id that many rows share.
    order = ["doc_id", "place"]
    placed = id_and_text(docs, id_col, text_col).withColumn("place", F.monotonically_increasing_id())
    packed = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(work, "record binary")
    # The text writer puts bytes down as they are.
    writer = packed.select(F.col("record").cast("string")).write.option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", RECORDS_IN_FILE)
    with small_batches(docs.sparkSession, BATCH_TEXTS):
        writer.text(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(file, before, doc_id, tokens) of every document in ``folder``.

    ``tokens`` are little-endian unsigned 32-bit ids; ``before`` counts the ids of
    earlier documents in the same file. The numbers in the files' names ascend with the documents.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
                before = 0
                for ids, lengths, tokens in records(content.as_py()):
                    ends = np.cumsum(lengths)
                    held = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.append(0, 4 * ends).astype("<i8")), pa.py_buffer(tokens.astype("<u4"))])
                    yield pa.record_batch({"file": [file] * len(ids), "before": before + ends - lengths, "doc_id": pa.array(ids, pa.int64()), "tokens": held.cast(pa.binary())})
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(work, "file string, before long, doc_id long, tokens binary")


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``folder``; ``start`` counts the ids of all documents before it."""
    found = read_tokens(spark, folder).select("file", "before", "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
    found = checkpointed(spark, found)
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))  # a row per file
    task, part = (F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)"))
    earlier = Window.orderBy(task, part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return found.join(starts, "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_places(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document written as token ids, each ended by id 2, and read back from the files.

    ``tokenizers`` is the vocabulary folder, by default $TOKENIZER_DIR.
    """
    folder = run_dir(spark, "token-files")
    write_tokens(read_table(spark, tables_dir, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, end_id=2)
    return token_places(spark, folder)
