"""How the sources of a corpus differ in their words, language by language.

Partitions fold whole documents into stripes: per language and term, the number of
documents that hold it and its count in each source. Stripes meet by term, where
their entries add up. The merged stripes then give, term by term, what each term
adds to the divergence between sources, and the terms that mark a source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livearrivals.llm.columns import checkpointed, utf8
from livearrivals.sources.tables import read_table

#: Entries that a task holds before it sends its stripes on.
MOST_ENTRIES = 1_000_000
#: Counts looked at together when stripes are compared.
COUNTS_AT_ONCE = 2_000_000
#: Shares of a group's words are whole parts of this many.
PARTS = 1_000_000_000
#: Letters stay, A-Z in lower case, and so does all beyond ASCII; the rest parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))

Counts = defaultdict[tuple[str, str], Counter[bytes]]


def stripes(frequency: dict[str, Counter[bytes]], counts: Counts) -> Iterator[pa.RecordBatch]:
    """(lang, term, documents, sources): one stripe for each term of each language."""
    for lang, documents in frequency.items():
        if not documents:
            continue
        number = {term: i for i, term in enumerate(documents)}
        sources = [source for of, source in counts if of == lang]
        found = [counts[lang, source] for source in sources]
        terms = np.concatenate([np.fromiter(map(number.__getitem__, c), np.int64, len(c)) for c in found])
        order = np.argsort(terms, kind="stable")
        source = pa.array(sources, pa.string()).take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found)))[order]))
        n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in found])[order]
        ends = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(number)))))
        held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([source, pa.array(n)], ["source", "n"]))
        yield pa.record_batch({"lang": [lang] * len(number), "term": pa.array(list(documents), pa.binary()).cast(pa.string()),
                               "documents": np.fromiter(documents.values(), np.int64, len(number)), "sources": held})


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stripes of a partition's documents, sent on whenever the tables grow too large."""
    frequency: dict[str, Counter[bytes]] = defaultdict(Counter)
    counts: Counts = defaultdict(Counter)
    read = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"]), strict=True):
            terms = text.translate(TERM_BYTES).split()
            frequency[lang].update(set(terms))
            counts[lang, source].update(terms)
            read += len(terms)
            if read > MOST_ENTRIES:
                read = sum(map(len, counts.values()))
                if read > MOST_ENTRIES // 2:
                    yield from stripes(frequency, counts)
                    frequency, counts, read = defaultdict(Counter), defaultdict(Counter), 0
    yield from stripes(frequency, counts)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * (count + 1) / total), exact for totals up to 2**53, three digits at a time."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return 1 + whole


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare(sizes: dict[str, tuple[int, dict[str, int]]], top: int):
    """From merged stripes to (lang, source, part, item, value), values of a partition's terms added up.

    ``sizes`` gives, by language, its number of terms and the words of each source.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, np.ndarray] = {}
        marks: dict[tuple[str, str], list[tuple[int, bytes]]] = defaultdict(list)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                vocabulary, words = sizes[lang]
                names, totals = list(words), np.array(list(words.values())) + vocabulary
                rows = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, COUNTS_AT_ONCE // len(names))
                for part in (rows.slice(at, step) for at in range(0, rows.num_rows, step)):
                    held = part["sources"]
                    counts = np.zeros((part.num_rows, len(names)), np.int64)
                    row = np.repeat(np.arange(part.num_rows), pc.list_value_length(held).to_numpy())
                    counts[row, pc.index_in(held.flatten().field("source"), pa.array(names)).to_numpy()] = held.flatten().field("n").to_numpy()
                    p, q = shares(counts, totals), shares(counts.sum(axis=1), totals.sum() - vocabulary * (len(names) - 1))
                    into = pairs.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                    for i in range(len(names)):
                        into[i] += gap(p[:, i : i + 1], p).sum(axis=0)
                        marking = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                        found = zip((-gap(p[marking, i], q[marking])).tolist(), utf8(part["term"].take(pa.array(marking))), strict=True)
                        marks[lang, names[i]] = sorted([*marks[lang, names[i]], *found])[:top]
        out = [(lang, a, "pair", b, int(v)) for lang, sums in pairs.items() for a, row in zip(sizes[lang][1], sums, strict=True)
               for b, v in zip(sizes[lang][1], row, strict=True) if a != b]
        out += [(lang, source, "term", term.decode(), -v) for (lang, source), found in marks.items() for v, term in found]
        if out:
            yield pa.record_batch(dict(zip(("lang", "source", "part", "item", "value"), map(pa.array, zip(*out, strict=True)), strict=True)))

    return work


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language, and by which terms.

    Terms are runs of letters and of characters beyond ASCII, in at least
    ``least_documents`` documents of the language. With p and q the smoothed shares of
    a term in billionths, it adds floor((p - q)**2 / q). Part "pair" sums this over all
    terms against each other source; part "term" ranks the ``top`` terms that a source
    uses more than its language does.

    Null texts, languages and sources are read as ''. A source without terms still has
    its pairs; a source alone in its language has none. An empty table gives no rows.
    Ties rank by name. The counts of words of all sources go through Spark's driver:
    one number for each source, where the result has one for each pair of them.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    parts = docs.mapInArrow(fold, "lang string, term string, documents long, sources array<struct<source: string, n: long>>")
    # All sums by term need the rows of a term together, so one shuffle serves them.
    entries = parts.repartition("lang", "term").select("lang", "term", F.posexplode("sources").alias("at", "entry"), "documents")
    entries = entries.groupBy("lang", "term", "entry.source").agg(F.sum("entry.n").alias("n"), F.sum(F.when(F.col("at") == 0, F.col("documents"))).alias("documents"))
    merged = entries.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
    merged = checkpointed(docs.sparkSession, merged.where(F.col("documents") >= least_documents).drop("documents"))

    words = merged.select("lang", F.explode("sources").alias("entry")).groupBy("lang", "entry.source").agg(F.sum("entry.n").alias("words"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").fillna(0, ["words"])
    vocabulary = {row["lang"]: row["count"] for row in merged.groupBy("lang").count().toLocalIterator()}
    sizes: dict[str, tuple[int, dict[str, int]]] = {}
    for row in groups.toLocalIterator():
        sizes.setdefault(row["lang"], (vocabulary.get(row["lang"], 0), {}))[1][row["source"]] = row["words"]

    other = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = merged.mapInArrow(compare(sizes, top), "lang string, source string, part string, item string, value long")
    summed = none.unionByName(found).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ, by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
