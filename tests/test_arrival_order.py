"""Stored rows and boards are the same whether a topic comes whole or one partition after the other."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from livearrivals import stream_jobs
from livearrivals.streaming.arrival_order import ArrivalOrder
from tests.compare import spark_rows

TOPICS = ("clean_messages", "feed_messages")


@pytest.fixture(scope="module")
def by_partition(spark, sf0001, tmp_path_factory):
    """The same tables, each topic partition a file of its own, the last partition delivered first."""
    folder = tmp_path_factory.mktemp("partitions")
    for name in os.listdir(sf0001):
        table = name.removesuffix(".parquet")
        if table not in TOPICS:
            (folder / name).symlink_to(f"{sf0001}/{name}")
            continue
        messages = spark.read.parquet(f"{sf0001}/{name}")
        partitions = sorted((row[0] for row in messages.select("topic_partition").distinct().collect()), reverse=True)
        assert len(partitions) > 1
        for age, partition in enumerate(partitions):
            messages.where(messages.topic_partition == partition).coalesce(1).write.mode("append").parquet(str(folder / name))
            for file in (folder / name).glob("part-*"):
                if not file.stat().st_mtime < 1_000_000_000:  # files are read oldest first
                    os.utime(file, (900_000_000 + age, 900_000_000 + age))
    return str(folder)


@pytest.mark.parametrize("job", [stream_jobs.store_clean_stream, stream_jobs.stream_dedup, stream_jobs.store_with_expiry, stream_jobs.stream_feed_to_board])
def test_partition_by_partition_equals_one_batch(spark, sf0001, by_partition, job):
    whole, parts = job(spark, sf0001), job(spark, by_partition, files_per_batch=1)
    columns = [c for c in whole.columns if c != "seq"]
    expected = Counter(spark_rows(whole.select(columns)))
    assert expected and Counter(spark_rows(parts.select(columns))) == expected


def test_an_idle_partition_lets_others_go_on(spark, tmp_path):
    start = dt.datetime(2026, 10, 25, tzinfo=dt.timezone.utc)
    batch = lambda rows: spark.createDataFrame([(p, start + dt.timedelta(seconds=s)) for p, s in rows], "topic_partition int, published_at timestamp")
    for idle, expected in ((None, [0, 0, 3]), (60, [1, 1, 3])):
        seen: list[int] = []
        order = ArrivalOrder(lambda rows, batch_id: seen.append(rows.count()), str(tmp_path / str(idle)), [0, 1], idle)
        order.handle(batch([(0, 0), (0, 100)]), 0)
        order.handle(batch([(0, 0), (0, 100)]), 0)  # replayed
        order.handle(batch([(1, 105), (0, 110), (1, 120)]), 1)
        assert seen == [*expected[:2], 5 - 2 - seen[0]]
        order.flush(spark)
        assert seen[0] + seen[2] + seen[3] == 5
