"""Secrets in texts, with weak candidates reported only beside their counterparts.

Some parts of a credential are telling by themselves: assignments to a password or
token, access identifiers, long hexadecimal strings. Others are not: a 40-character
string may be a secret key, a URL may be the endpoint that accepts it. These weak
candidates are joined to the strong ones by position and count only if their
counterparts stand within the same scope. All steps are built-in functions over one
row, so the scan needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.sources.tables import read_table

#: Kind, pattern, group that must be long enough, and its least length; in the order of equal starts.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}
WEAK = {
    "key": (r"((?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))", 1, 40),
    "endpoint": (r"(https?://[A-Za-z0-9.-]+(?::[0-9]+)?)", 1, 8),
}
#: Characters between the starts of two parts of one credential.
SCOPE = 400
SPANS = "array<struct<start:int,stop:int>>"


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """(start, stop) in characters of each match whose ``group`` has at least ``least`` characters."""
    lengths = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                         lambda match, part: F.struct(F.length(match).alias("match"), F.length(part).alias("part")))
    pieces = F.zip_with(F.split(text, pattern, -1), lengths,
                        lambda gap, found: F.struct(F.length(gap).alias("gap"), found["match"].alias("match"), found["part"].alias("part")))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        stop = start + F.coalesce(piece["match"], F.lit(0))
        found = F.array_append(done["spans"], F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(piece["part"] >= least, found).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def beside(weak: Column, *parts: Column) -> Column:
    """The spans of ``weak`` that have a span of each of ``parts`` within their scope."""
    def near(span: Column, part: Column) -> Column:
        return F.exists(part, lambda other: F.abs(other["start"] - span["start"]) <= SCOPE)

    def all_near(span: Column) -> Column:
        found = near(span, parts[0])
        for part in parts[1:]:
            found = found & near(span, part)
        return found

    return F.filter(weak, all_near)


def described(found: dict[str, Column]) -> Column:
    """Spans as kind:start:stop, by start and then in the order of ``found``, joined by commas."""
    def numbered(column: Column, i: int) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["stop"].alias("stop")))

    kinds = F.array(*[F.lit(kind) for kind in found])
    rows = F.concat(*[numbered(column, i) for i, column in enumerate(found.values())])
    return F.array_join(F.transform(F.array_sort(rows), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as (row, found): each row whole, and its spans per kind (assign, access, hex, key, endpoint).

    A key counts beside an access identifier; an endpoint beside an access
    identifier and a secret (an assignment or a key). Spans count characters, the
    stop excluded, and kinds may overlap. Null and empty texts have none.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    strong = rows.select("row", "text", *[spans(F.col("text"), *how).alias(kind) for kind, how in STRONG.items()])
    paired = F.size("access") > 0
    weak = strong.select("*", *[F.when(paired, spans(F.col("text"), *how)).otherwise(F.array().cast(SPANS)).alias(kind) for kind, how in WEAK.items()])
    linked = weak.withColumn("key", beside(F.col("key"), F.col("access")))
    linked = linked.withColumn("endpoint", beside(F.col("endpoint"), F.col("access"), F.concat("assign", "key")))
    return linked.select("row", F.struct(*STRONG, *WEAK).alias("found"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span found in ``text_col`` replaced by ``mark``; overlapping spans are replaced as one."""
    found = find_secrets(docs, text_col)
    text = F.col(f"row.`{text_col}`")
    ordered = F.array_sort(F.concat(*[F.col(f"found.{kind}") for kind in (*STRONG, *WEAK)]))

    def step(done: Column, span: Column) -> Column:
        before = text.substr(done["at"] + 1, span["start"] - done["at"])
        text_so_far = F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), text_so_far.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, step, lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text))))
    return found.select("row", ordered.alias("spans")).select(
        *[F.when(F.size("spans") > 0, clean).otherwise(text).alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    strong, every = ({kind: F.col(f"found.{kind}") for kind in kinds} for kinds in (STRONG, (*STRONG, *WEAK)))
    return found.select(F.col("row.doc_id").alias("doc_id"), *[F.size(c).cast("long").alias(f"n_{kind}") for kind, c in strong.items()],
                        F.sha2(described(strong), 256).alias("base_sha256"), described(every).alias("spans"))
