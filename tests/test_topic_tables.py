"""The number topic's jobs on a message table that is stored as a folder of several files."""

from __future__ import annotations

from datetime import datetime

import pytest

from tabmine.plans import numbers
from tabmine.streaming.topics import MESSAGE_SCHEMA


@pytest.fixture()
def topic_dir(spark, scratch) -> str:
    """Made-up messages, one of them without a number, in three files."""
    values = [b'{"number": 1}', b'{"number": 2}', b'{"number": 6}', b'{"num": 3}']
    rows = [("numtest", 0, i, datetime(2021, 9, 1, i), None, bytearray(v)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{scratch}/messages.parquet")
    return scratch


def test_ingest_reads_all_files_of_the_table(spark, topic_dir):
    got = numbers.number_stream_ingest(spark, topic_dir).select("offset", "number").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (1, 2), (2, 6)]


def test_traffic_counts_all_files_of_the_table(spark, topic_dir):
    got = numbers.topic_traffic_by_hour(spark, topic_dir).select("hour", "messages", "rejected").collect()
    assert sorted(map(tuple, got)) == [(datetime(2021, 9, 1, i), 1, int(i == 3)) for i in range(4)]


def test_quarantine_holds_rejected_messages_of_all_files(spark, topic_dir):
    got = numbers.number_quarantine(spark, topic_dir).select("offset", "value", "reject_reason").collect()
    assert [tuple(r) for r in got] == [(3, b'{"num": 3}', "missing key number")]


def test_gaps_over_all_files_of_the_table(spark, topic_dir):
    assert [tuple(r) for r in numbers.number_gaps(spark, topic_dir).collect()] == [(3, 5)]


def test_even_numbers_of_all_files_of_the_table(spark, topic_dir):
    assert [r.number for r in numbers.even_numbers(spark, topic_dir).collect()] == [6, 2]
