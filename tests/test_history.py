"""The flight history keeps its laws: no repeats, and redelivery, replays and reruns change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.report import flight_history
from tarmac.streaming.feed import read_feed

from compare import rows_of, same_rows


def test_history_is_stable(spark, odd_dir, tmp_path):
    table = lambda name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
    lines, feed, names = table("ontime_csv"), read_feed(spark, odd_dir), (table("carriers"), table("airports"))
    first = rows_of(flight_history(spark, lines, feed, *names, str(tmp_path / "a")))
    assert first and len(set(first)) == len(first)
    again = lines.unionByName(lines.withColumn("file_name", F.concat(F.lit("again-"), "file_name")))
    for _ in range(2):
        got = rows_of(flight_history(spark, again, feed.unionByName(feed), *names, str(tmp_path / "b")))
        assert same_rows(got, first) is None
