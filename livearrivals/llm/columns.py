"""Small helpers shared by the operators: narrow inputs and Arrow batches.

A word is a run of characters other than the six ASCII white-space characters;
splitting UTF-8 bytes on white space gives exactly these runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from livearrivals.session import ensure_checkpoint_dir


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, so that other columns can't clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py() or b""


#: ASCII punctuation and control characters as spaces.
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text, parted by white space and ASCII punctuation."""
    return text.decode().lower().encode().translate(SEPARATORS).split()


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to each Arrow batch; batches for which it returns None are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside sends at most ``rows`` rows to a Python worker at once; long texts else fill its memory and Spark's."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint()


class Shared:
    """An object sent once to each Python worker, which need not have this package installed.

    Spark names the class of a broadcast object by its module; here the object
    travels as bytes that hold its class too.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self.sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        held = self.sent.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held["pickled"])
        return held["value"]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def zipped(data: bytes) -> bytes:
    """Compressed bytes after their length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd").compress(data, asbytes=True)


def unzipped(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers under 2**32 as compressed bytes, high and low bytes apart."""
    return zipped(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(unzipped(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()
