"""Writers of the stores: partitioned Parquet tables with dynamic partition overwrite.

A rerun replaces only the partitions it writes, so jobs are idempotent on
restart and leave other months alone. Paths always come from the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dryspell import session


def keep(df: DataFrame) -> DataFrame:
    """Materialise a table that several products of one job read, cutting its lineage.

    The rows are written once as Parquet under the shared folder
    (``spark.checkpoint.dir``) and read back. A lost executor then costs a
    re-read rather than a recompute of the upstream job, later plans start
    from a small scan with real file sizes (so join planning sees the true
    size), and no plan has to re-optimise the whole upstream graph.
    """
    spark = df.sparkSession
    path = f"{session.shared_dir(spark)}/dryspell-stage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], scope: DataFrame | None = None) -> None:
    """Overwrite just the partitions present in ``df`` (dynamic mode), and those that `scope` lists.

    A partition of `scope` without rows is emptied: it gets a mark, a row with
    nothing but its partition columns, which ``read_partitions`` leaves out. Rows are
    brought together by partition to write few files; adaptive execution splits a
    large partition over several tasks. Where it is off, as in the batches of a stream
    with state, that hint counts for nothing, and a plain exchange brings them together.
    """
    if scope is not None:
        df = df.unionByName(scope.select(*partition_by).distinct(), allowMissingColumns=True)
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    (
        (df.hint("rebalance", *map(F.col, partition_by)) if adaptive else df.repartition(*partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, partition_by: list[str], schema: StructType | str | None = None) -> DataFrame:
    """Rows that ``write_partitions`` stored, without the marks of emptied partitions."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return rows.dropna("all", subset=[column for column in rows.columns if column not in partition_by])


def write_table(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace the whole table at `path` by ``df`` and return it as written."""
    rows = df.hint("rebalance", *map(F.col, partition_by))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def finished(spark: SparkSession, folder: str) -> str | None:
    """A table directly below `folder` whose write was completed, if there is one."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None
