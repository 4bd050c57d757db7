"""Exactly-once loading of CSV flight deliveries as files keep arriving.

The input is the table of raw delivered lines; a delivered file is all lines
of one ``file_name``.  Each run:

1. finds file names that no committed run has loaded (an anti-join on the
   distinct names, one row per file);
2. parses only those files' lines, once, exactly as the one-shot loader
   does, and writes them and the list of files to partitions named after the
   run;
3. appends the run to the ledger: this write of one row is the commit.

Readers see only runs present in the ledger.  A run stopped between steps 2
and 3 leaves an uncommitted partition that nobody reads, and the next run
loads those files again under a new run id: no duplicates, no gaps.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.raw_lines import parse_flight_lines, quarantined_lines, valid_flights
from tarmac.sources.tables import read_if_written


def committed_runs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The ledger: one row per committed run."""
    return read_if_written(spark, f"{table_dir}/ledger")


def _committed(spark: SparkSession, table_dir: str, table: str) -> DataFrame | None:
    """The rows that committed runs wrote to ``table``; None before the first run."""
    ledger = committed_runs(spark, table_dir)
    if ledger is None:
        return None
    return spark.read.parquet(f"{table_dir}/{table}").join(ledger, "run_id", "left_semi")


def loaded_flights(spark: SparkSession, table_dir: str, empty_like: DataFrame) -> DataFrame:
    """The typed flight table of all committed runs (with file_name and line_no)."""
    parsed = _committed(spark, table_dir, "parsed")
    if parsed is None:
        return valid_flights(parse_flight_lines(empty_like.limit(0)))
    return valid_flights(parsed)


def loaded_quarantine(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Quarantined lines of all committed runs."""
    parsed = _committed(spark, table_dir, "parsed")
    return None if parsed is None else quarantined_lines(parsed)


def load_new_files(spark: SparkSession, lines: DataFrame, table_dir: str,
                   max_files: int | None = None) -> DataFrame:
    """Load the files of ``lines`` not loaded before; return the whole loaded table.

    ``max_files`` caps how many new files one run takes (the smallest names
    first); later runs take the rest.
    """
    loaded = _committed(spark, table_dir, "files")
    names = lines.select("file_name").distinct()
    if loaded is not None:
        names = names.join(loaded.select("file_name"), "file_name", "left_anti")
    if max_files is not None:
        names = names.orderBy("file_name").limit(max_files)
    run_id = f"r{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    # Fix this run's file set once, so the parse and the file list agree on it.
    todo = names.checkpoint()
    if todo.isEmpty():
        return loaded_flights(spark, table_dir, lines)
    parsed = parse_flight_lines(lines.join(todo, "file_name", "left_semi"))
    parsed.write.mode("overwrite").partitionBy("valid").parquet(f"{table_dir}/parsed/run_id={run_id}")
    todo.write.mode("overwrite").parquet(f"{table_dir}/files/run_id={run_id}")
    spark.createDataFrame([(run_id,)], "run_id string").write.mode("append").parquet(f"{table_dir}/ledger")
    return loaded_flights(spark, table_dir, lines)
