"""The stored arrivals table: rows kept by expiry time, and a file for each version.

The table is inserted into by every micro-batch and purged of expired rows every
few minutes. Its folder holds:

- ``rows-<token>/slot=<n>``: rows written together that expire in one slot of
  ``SLOT_SECONDS``;
- ``versions/<number>-<name>.json``: which of these folders make up the table, how
  many rows each has, and what the purges of this version did.

A purge leaves out the folders whose rows have all expired and rewrites only a
slot that the instant cuts in two, so its work does not grow with the table. A
version appears whole or not at all, together with its counts: a batch or purge
repeated after a crash finds its name and changes nothing. Nothing is deleted or
overwritten; ``superseded`` lists what an operator may remove. One writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from livearrivals.functions.times import as_of_literal
from livearrivals.operators.store import max_seq, retained_after_purge
from livearrivals.schema import TABLE_COLUMNS, TABLE_SCHEMA
from livearrivals.sources.folders import COMMIT_MARKER_OPTION, child_names, read_text, token, write_text

SLOT_SECONDS = 300
SLOT_US = SLOT_SECONDS * 1_000_000
# Slot of rows without an expiry time, later than any instant.
NEVER = 2**40
# Folders of one slot, written by as many batches, before they are put together.
MAX_FOLDERS = 32
PURGE_FIELDS = "tick_id long, as_of_us long, inserted long, deleted long, remaining long"


class Part(NamedTuple):
    """A folder of rows; an existing table given by path has no slot and unknown rows."""

    path: str
    slot: int | None
    rows: int | None


class Purge(NamedTuple):
    """What the purge of one tick did; ``inserted`` counts rows added since the tick before."""

    tick_id: int | None
    as_of_us: int
    inserted: int | None
    deleted: int | None
    remaining: int | None


class Version(NamedTuple):
    number: int
    parts: list[Part]
    purges: list[Purge]
    inserted: int  # rows added since the last purge

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class ArrivalsTable:
    def __init__(self, spark: SparkSession, root: str, initial: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    # -- versions -------------------------------------------------------------
    @property
    def versions_root(self) -> str:
        return f"{self.root}/versions"

    def _load(self, file: str) -> Version:
        found = json.loads(read_text(self.spark, f"{self.versions_root}/{file}"))
        parts, purges = [Part(**p) for p in found["parts"]], [Purge(**p) for p in found["purges"]]
        return Version(found["number"], parts, purges, found["inserted"])

    def current(self) -> Version:
        files = child_names(self.spark, self.versions_root)
        if files:
            return self._load(files[-1])
        return Version(0, [Part(self.initial, None, None)] if self.initial else [], [], 0)

    def counted(self) -> Version:
        """The current version with the rows of every folder known."""
        now = self.current()
        return now._replace(parts=[p if p.rows is not None else p._replace(rows=self._rows([p]).count()) for p in now.parts])

    def version_named(self, name: str) -> Version | None:
        files = [f for f in child_names(self.spark, self.versions_root) if f.endswith(f"-{name}.json")]
        return self._load(files[-1]) if files else None

    def committed_batch(self, batch_id: int) -> bool:
        return self.version_named(batch_name(batch_id)) is not None

    def purges(self) -> DataFrame:
        """What each purge tick did, over all versions: tick_id, as_of, inserted, deleted and remaining."""
        schema = f"purges array<struct<{PURGE_FIELDS.replace(' long', ': long')}>>"
        if child_names(self.spark, self.versions_root):
            versions = self.spark.read.schema(schema).json(self.versions_root)
        else:
            versions = self.spark.createDataFrame([], schema)
        done = versions.select(F.inline("purges")).where("tick_id is not null")
        return done.select("tick_id", F.timestamp_micros("as_of_us").alias("as_of"), "inserted", "deleted", "remaining")

    # -- reading --------------------------------------------------------------
    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        written = [p.path for p in parts if p.slot is not None]
        given = [self.spark.read.parquet(p.path).select(*TABLE_COLUMNS) for p in parts if p.slot is None]
        if written or not given:
            stored = self.spark.read.schema(TABLE_SCHEMA).parquet(*written) if written else self.spark.createDataFrame([], TABLE_SCHEMA)
            given.append(stored.select(*TABLE_COLUMNS))
        return given[0] if len(given) == 1 else given[0].unionByName(given[1])

    def read(self) -> DataFrame:
        """The current rows, in table column order."""
        return self._rows(self.current().parts)

    # -- writing --------------------------------------------------------------
    def _write(self, rows: DataFrame) -> list[Part]:
        path = f"{self.root}/rows-{token()}"
        slot = F.coalesce(F.floor(F.unix_micros("expires_at") / F.lit(SLOT_US)), F.lit(NEVER)).cast("bigint")
        # A slot's rows go to few files; Spark splits a slot with very many rows.
        slotted = rows.select(*TABLE_COLUMNS, slot.alias("slot")).hint("rebalance", F.col("slot"))
        slotted.write.mode("errorifexists").options(**COMMIT_MARKER_OPTION).partitionBy("slot").parquet(path)
        written = self.spark.read.schema("seq long, slot long").parquet(path).groupBy("slot").count()
        return [Part(f"{path}/slot={r['slot']}", r["slot"], r["count"]) for r in written.collect()]  # a row per slot

    def commit(
        self, name: str, rows: DataFrame | None = None, purge_us: int | None = None, tick_id: int | None = None, purges: Sequence[Purge] = ()
    ) -> Version:
        """Make the next version: purge at ``purge_us`` (microseconds), then add ``rows``.

        Where the caller has settled several ticks together with ``rows``, ``purges`` says
        what each of them did and ``purge_us`` is the last of them.
        """
        now = self.counted()
        live = [p for p in now.parts if purge_us is None or p.slot is None or (p.slot + 1) * SLOT_US > purge_us]
        folders = Counter(p.slot for p in live)
        cut = [p for p in live if purge_us is not None and (p.slot is None or p.slot * SLOT_US < purge_us)]
        anew = [p for p in live if p in cut or folders[p.slot] > MAX_FOLDERS]
        parts = [p for p in live if p not in anew]
        if anew:
            kept = self._rows(anew)
            parts += self._write(retained_after_purge(kept, F.timestamp_micros(F.lit(purge_us))) if cut else kept)
        remaining = sum(p.rows for p in parts)
        added = self._write(rows) if rows is not None else []
        inserted = sum(p.rows for p in added)
        if purge_us is None:
            inserted += now.inserted
        else:
            purges = purges or [Purge(tick_id, purge_us, now.inserted, now.rows - remaining, remaining)]
            inserted += remaining - purges[-1].remaining
        return self._save(Version(now.number + 1, parts + added, list(purges), inserted), name)

    def _save(self, version: Version, name: str) -> Version:
        text = json.dumps({
            "number": version.number, "inserted": version.inserted,
            "purges": [p._asdict() for p in version.purges], "parts": [p._asdict() for p in version.parts],
        })
        write_text(self.spark, f"{self.versions_root}/{version.number:012d}-{name}.json", text)
        return version

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append ``rows`` for ``batch_id``; False if that batch is already in."""
        if self.committed_batch(batch_id):
            return False
        self.commit(batch_name(batch_id), rows)
        return True

    def purge(self, as_of, tick_id: int | None = None) -> Purge:
        """Delete rows that expired strictly before ``as_of``: an instant, or its microseconds.

        The purge of a tick is done once; repeated, it returns what it did then.
        """
        us = as_of if isinstance(as_of, int) else self.spark.range(1).select(F.unix_micros(as_of_literal(as_of))).first()[0]
        name = f"purge-{us}" if tick_id is None else f"purge-{us}-tick-{tick_id}"
        done = self.version_named(name) if tick_id is not None else None
        return (done or self.commit(name, purge_us=us, tick_id=tick_id)).purges[0]

    def superseded(self) -> list[str]:
        """Folders of rows that the current version does not use. The table never deletes
        them itself; an operator may remove them once no reader uses them."""
        used = {p.path for p in self.current().parts}
        written = [f"{self.root}/{name}" for name in child_names(self.spark, self.root, "rows-")]
        return [path for folder in written for path in (f"{folder}/{slot}" for slot in child_names(self.spark, folder, "slot=")) if path not in used]

    def max_seq(self) -> int:
        return max_seq(self.read())
