"""Intermediate tables in the cluster's shared folder.

A step whose result is read more than once writes it there as Parquet and reads
it back. The table survives lost executors, cuts lineage and has a known size,
so Spark can choose joins by it. Tables are deleted when the session ends, or
earlier by ``discard``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing

#: Groups with more than one in this many of all rows are joined by broadcast, so there are at most this many.
HOT_GROUPS = 500


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder (``spark.checkpoint.dir``)."""
    return f"{ensure_checkpointing(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    spark, path = df.sparkSession, shared_path(df.sparkSession, name)
    df.write.parquet(path)
    folder, fs = _folder(spark, path)
    fs.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    table.made_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` returned, once nothing reads them any more."""
    for table in tables:
        folder, fs = _folder(table.sparkSession, table.made_at)
        fs.delete(folder, True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with one row per group, whose column ``size`` counts the group's rows.

    Groups above a share of all rows are few, so they are broadcast; no key
    shuffled for the others holds more than that share. ``groups`` is read three
    times and should be a stored table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > max(total // HOT_GROUPS, 1)
    hot = F.broadcast(groups.where(large))
    return (rows.join(hot, key)
            .unionByName(rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key)))
