"""tarmac: airline on-time analytics on Apache Spark.

Every analytic is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark built-ins, so Catalyst can push filters into the scan, prune columns and
plan partial aggregation.  Loaders live in :mod:`tarmac.sources`, reusable
column expressions in :mod:`tarmac.functions`, table-agnostic operators in
:mod:`tarmac.operators`, the flight analytics in :mod:`tarmac.plans` and the
status-feed jobs in :mod:`tarmac.streaming`.  :mod:`tarmac.jobs` wires each
analytic to tables stored as Parquet in one folder.
"""

__version__ = "0.2.0"
