"""Jobs over the flight status feed, written as Structured Streaming queries.

The feed is a folder of Parquet files that grows as messages are
delivered; each micro-batch takes the files not yet read (the file source
records them in the query's checkpoint).  Every job:

* drops replayed messages (same ``update_id``) with streaming deduplication,
  whose state remembers every id across micro-batches and restarts;
* keeps its progress and state in a checkpoint under the session's shared
  work folder, so a stopped job resumes without loss or double counting;
* writes to an exactly-once sink: the file sink for appends, and for
  upserts a ``foreachBatch`` writer that stores each micro-batch under its
  batch id, so a replayed batch overwrites itself.

The aggregations are plain functions of a DataFrame and run unchanged on a
static DataFrame, which is how the batch checks and the end-of-input step of
the windowed jobs reuse them.
"""
