"""Exact deduplication of texts with streaming state that never expires.

Every text is reduced to a digest.  A streaming aggregation keeps one state
row per digest on the executors' disks (RocksDB): how many documents had it,
and the largest document id, which is both the stable identifier of the group
and the locator of its content.  Wherever a digest was met more than once, the
full texts are compared, so that a digest collision never merges two texts.

Only Spark's own expressions touch the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.columns import unused
from tarmac.session import work_root
from tarmac.sources import read_table

# State lives in RocksDB on the executors' disks.  Each partition has a store of
# its own, so the stores must not reserve disk space that they may never use.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

DIGEST_SCHEMA = "doc_id bigint, text_sha256 string"
GROUP_SCHEMA = "text_sha256 string, keep_id bigint, group_size bigint, batch bigint"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # For a text of ASCII letters only, lower() changes A-Z alone and is much faster.
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)


def update_groups(spark: SparkSession, digests: str, groups: str, checkpoint: str) -> DataFrame:
    """Feed digest files that arrived since the last call into the keyed state.

    ``digests`` is a folder of Parquet files with :data:`DIGEST_SCHEMA`.  Each
    micro-batch writes the groups it changed to ``groups``, in a folder of its
    own number, so a batch that runs again after a failure replaces itself.
    Returns the current row of every group: ``text_sha256``, ``keep_id`` and
    ``group_size``.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        changed = (
            spark.readStream.schema(DIGEST_SCHEMA).parquet(digests)
            .groupBy("text_sha256")
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        )

        def write(batch: DataFrame, number: int) -> None:
            (batch.withColumn("batch", F.lit(number).cast("bigint"))
             .write.mode("overwrite").parquet(f"{groups}/batch-{number:09d}"))

        (changed.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    latest = F.max(F.struct("batch", "keep_id", "group_size")).alias("latest")
    return (
        spark.read.schema(GROUP_SCHEMA).option("recursiveFileLookup", "true").parquet(groups)
        .groupBy("text_sha256").agg(latest)
        .select("text_sha256", "latest.keep_id", "latest.group_size")
    )


def find_copies(docs: DataFrame, digest=text_digest, folder: str | None = None) -> DataFrame:
    """Which document stays for every document of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``.  Texts are
    equal when they match after lower-casing A-Z; a null text is an empty one.
    Rows that repeat a ``doc_id`` with the same text are counted each and get
    the same answer.  A null ``doc_id`` stays only where no equal text has an
    id.  An empty table gives an empty result; other columns are ignored.

    With ``folder``, a shared path, state is kept there and later calls continue
    it: their groups then cover the texts of all calls, while rows are returned
    for ``docs`` only.  The bytes behind a digest are compared within ``docs``.
    """
    spark = docs.sparkSession
    root = work_root(spark)
    folder = folder or f"{root}/exact-dedup/{uuid.uuid4().hex}"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text")).alias("norm"))
    arrived = f"{folder}/digests/{uuid.uuid4().hex}"
    texts.select("doc_id", digest(F.col("norm")).alias("text_sha256")).write.parquet(arrived)
    groups = update_groups(spark, f"{folder}/digests/*", f"{folder}/groups", f"{folder}/state")
    # Read from files, the groups are shuffled like the documents, so Spark can split a text with very many copies.
    latest = f"{folder}/latest/{uuid.uuid4().hex}"
    groups.write.parquet(latest)
    groups = spark.read.parquet(latest)
    found = spark.read.schema(DIGEST_SCHEMA).parquet(arrived).join(groups, "text_sha256")

    # Two texts under one digest differ in their smallest and largest bytes.
    # Repeated rows in ``hits`` do no harm; removing them would hold all copies of a text in one task.
    hits = found.where("group_size > 1").select("doc_id")
    texts_of_hits = texts.join(hits, texts["doc_id"].eqNullSafe(hits["doc_id"]), "left_semi").select(
        "doc_id", "norm", digest(F.col("norm")).alias("text_sha256"))
    collided = (
        texts_of_hits.groupBy("text_sha256")
        .agg((F.min("norm") != F.max("norm")).alias("differ")).where("differ")
        .select("text_sha256").checkpoint()
    )
    if not collided.isEmpty():
        found = _split_collisions(found, texts_of_hits.join(collided, "text_sha256", "left_semi"))
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def _split_collisions(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``found`` with the documents of ``texts`` grouped by their whole text."""
    by_text = texts.groupBy("text_sha256", "norm").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    regrouped = texts.join(by_text, ["text_sha256", "norm"]).select(
        "text_sha256", "doc_id", "keep_id", "group_size")
    untouched = found.join(texts.select("text_sha256").distinct(), "text_sha256", "left_anti")
    return untouched.select(regrouped.columns).unionByName(regrouped)


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, the one that :func:`find_copies` keeps."""
    row = lambda digest: F.concat_ws(" ", F.col("doc_id").cast("string"), digest)
    name = unused(docs, "row_key")
    kept = find_copies(docs).where("kept").select(row(F.col("text_sha256")).alias(name))
    keyed = docs.withColumn(name, row(text_digest(normalised(F.col("text")))))
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The exact copies among all ``documents``: one row per document."""
    return find_copies(read_table(spark, folder, "documents"))
