"""Merging the feed into the flight table is idempotent and keeps every flight row."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tarmac.streaming.feed import read_feed
from tarmac.streaming.merge import apply_updates_to_flights, clean_messages, feed_violations


def test_merge_twice_changes_nothing(spark, sample_dir):
    flights = spark.read.parquet(os.path.join(sample_dir, "flights.parquet"))
    feed = read_feed(spark, sample_dir)
    once = apply_updates_to_flights(flights, feed)
    once_rows = Counter(map(tuple, once.collect()))
    twice = Counter(map(tuple, apply_updates_to_flights(once, feed).collect()))
    assert once_rows == twice
    assert sum(once_rows.values()) >= flights.count()


def test_clean_and_quarantined_messages_partition_the_feed(spark, sample_dir):
    feed = read_feed(spark, sample_dir)
    carriers = spark.read.parquet(os.path.join(sample_dir, "carriers.parquet"))
    airports = spark.read.parquet(os.path.join(sample_dir, "airports.parquet"))
    violations = feed_violations(feed, carriers, airports)
    bad = violations.select("update_id").distinct()
    clean = clean_messages(feed, violations)
    distinct = feed.select("update_id").distinct().count()
    assert clean.count() + bad.count() == distinct
    assert clean.join(bad, "update_id").count() == 0
    assert clean.where(F.upper(F.trim("status")) != F.col("status")).count() == 0
