"""Reading stored tables and naming relations in the session catalog."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (Parquet, schema from the files)."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path.

    Any other failure to read is raised: a table that can't be read just now is
    not an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def register(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as temporary view ``name``, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing its content; return it read back.

    Overwriting the whole path makes a rerun idempotent.  With
    ``partition_by`` the rows of a partition are brought together first, so
    that it gets few files; adaptive execution splits large partitions.
    """
    writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if partition_by else df
    writer = (
        writer_df.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
