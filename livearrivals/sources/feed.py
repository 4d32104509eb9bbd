"""The arrivals HTTP feed as a Spark data source, one partition per line.

``spark.dataSource.register(ArrivalsFeed)`` makes ``format("arrivals_feed")``
available for batch reads (one poll of every line) and streams (one poll of
every line per micro-batch, e.g. with a 30-second processing-time trigger).
Each line is fetched by its own task, so a slow or failing line never holds
up the others. Rows: ``line``, ``fetched_at``, ``payload`` (the response
body, or the text ``null`` when the poll failed) and ``error`` (NULL, or the
failure with credentials redacted). A poll fails without an answer, with an
error status, and with a body that is not JSON. ``recorded_polls`` gives the
same rows for recorded answers.

Options: ``lines`` (comma-separated), ``url`` (template with ``{line}``),
``app_id`` and ``app_key`` (added as query parameters when given) and
``timeout`` in seconds (default 10). Any URL scheme urllib reads works, so a
``file://`` template replays recorded responses.

A response cannot be fetched again, and a retried task gets a different one:
land the payloads first (the raw topic) and derive everything from them.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from livearrivals.functions.payload import decode_payload, is_json
from livearrivals.functions.text import CREDENTIAL_PATTERN, redact_credentials

FEED_SCHEMA = "line string, fetched_at timestamp, payload binary, error string"


def redact(text: str) -> str:
    """The same credential redaction as the column expression, for Python text."""
    return re.sub(CREDENTIAL_PATTERN, r"\1=***", text)


class LinePoll(InputPartition):
    def __init__(self, line: str, poll: int):
        self.line = line
        self.poll = poll


def _url(options: dict, line: str) -> str:
    url = options["url"].format(line=urllib.parse.quote(line, safe=""))
    params = {k: options[k] for k in ("app_id", "app_key") if options.get(k)}
    if params:
        url += ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    return url


def fetch_line(options: dict, line: str) -> tuple:
    """Poll one line once; failures become a ``null`` payload and an error."""
    fetched_at = dt.datetime.now(dt.timezone.utc)
    url = _url(options, line)
    try:
        with urllib.request.urlopen(url, timeout=float(options.get("timeout", 10))) as response:
            body = response.read()
        json.loads(body)
        return line, fetched_at, body, None
    except Exception as exc:
        return line, fetched_at, b"null", redact(f"{type(exc).__name__}: {exc} url={url}")


def recorded_polls(responses: DataFrame) -> DataFrame:
    """Recorded answers of the endpoint as polls, under the rules of a live one.

    ``responses`` has line_name, fetched_at, status, body and error. Batch or stream.
    """
    refused = F.concat(F.lit("HTTP status "), F.col("status").cast("string"))
    answered = F.col("status").isNotNull() & F.col("body").isNotNull()
    error = (
        F.when(~answered, F.coalesce(redact_credentials(F.col("error")), F.lit("no answer")))
        .when(F.col("status") >= 400, refused)
        .when(~is_json(decode_payload(F.col("body"))), F.lit("the body is not JSON"))
    )
    polls = responses.select(F.col("line_name").alias("line"), "fetched_at", "body", error.alias("error"))
    payload = F.when(F.col("error").isNull(), F.col("body")).otherwise(F.lit(b"null"))
    return polls.select("line", "fetched_at", payload.alias("payload"), "error")


def _lines(options: dict) -> list[str]:
    return [x.strip() for x in options.get("lines", "").split(",") if x.strip()]


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [LinePoll(line, 0) for line in _lines(self.options)]

    def read(self, partition: LinePoll) -> Iterator[tuple]:
        yield fetch_line(self.options, partition.line)


class FeedStreamReader(DataSourceStreamReader):
    """Each micro-batch is one poll of every line; the offset is its time, so that it rises across restarts."""

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def latestOffset(self) -> dict:
        return {"poll": time.time_ns() // 1_000_000}

    def partitions(self, start: dict, end: dict):
        return [LinePoll(line, int(end["poll"])) for line in _lines(self.options)]

    def read(self, partition: LinePoll) -> Iterator[tuple]:
        yield fetch_line(self.options, partition.line)

    def commit(self, end: dict) -> None:
        return None


class ArrivalsFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrivals_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(dict(self.options))

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(dict(self.options))
