"""Incremental CSV loading equals the one-shot parse, across runs and a failed run."""

from __future__ import annotations

import os
import tempfile

from tarmac.sources.incremental import load_new_files, loaded_quarantine
from tarmac.sources.raw_lines import parse_flight_lines, valid_flights

from compare import rows_of, same_rows


def test_runs_and_failed_run_give_one_shot_result(spark, mid_dir):
    lines = spark.read.parquet(os.path.join(mid_dir, "ontime_csv.parquet"))
    want = rows_of(valid_flights(parse_flight_lines(lines)))
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    table_dir = tempfile.mkdtemp(prefix="incr-")

    first = lines.where(lines.file_name.isin(names[:2]))
    load_new_files(spark, first, table_dir).count()

    # A run that stopped after writing its parse but before committing.
    orphan = parse_flight_lines(lines.where(lines.file_name == names[2]))
    orphan.write.partitionBy("valid").parquet(f"{table_dir}/parsed/run_id=r-stopped")

    # Files 0-2 delivered again plus the rest, taken one file per run.
    for _ in range(len(names)):
        got = rows_of(load_new_files(spark, lines, table_dir, max_files=1))
    assert same_rows(got, want) is None, same_rows(got, want)
    # Nothing new: the table does not change.
    assert same_rows(rows_of(load_new_files(spark, lines, table_dir)), want) is None
    quarantine = loaded_quarantine(spark, table_dir)
    assert quarantine.count() > 0 and quarantine.where(quarantine.file_name.isNull()).count() == 0
