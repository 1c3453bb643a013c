"""The daily store: enriched events as Parquet, one partition per day.

Layout: ``<root>/daily/<entity>/date=YYYY-MM-DD/part-*.parquet``. A load
replaces exactly the days it has rows for (dynamic partition overwrite), so
other days and months stay untouched and a rerun, also after a failed run,
leaves the same store. Reads of a period prune partitions by date range.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.config import session_conf
from activity_lake.entities import Entity, entity
from activity_lake.functions.periods import Period, period


def daily_path(root: str, name: str | Entity) -> str:
    return f"{root.rstrip('/')}/daily/{entity(name).name}"


def write_daily(df: DataFrame, root: str, name: str | Entity) -> None:
    """Store enriched events by day, replacing only the days present in ``df``.

    Rows with a NULL date have no day and are not stored. Rows are rebalanced
    by day: a day normally lands in one file, and adaptive execution splits a
    large day over several tasks and files. Coalescing of the rebalanced
    partitions is off for this write: it would merge many small days into one
    task that then writes every day's file in turn.
    """
    e = entity(name)
    out = df.where(F.col("date").isNotNull()).select(*e.columns)
    with session_conf(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (out.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(daily_path(root, e)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def _matches(spark: SparkSession, pattern: str) -> bool:
    hpath, fs = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def read_period(spark: SparkSession, root: str, name: str | Entity,
                when: str | Period | None = None) -> DataFrame:
    """Read the stored events of a period (all days when ``when`` is None).

    Columns come back in the enriched order; the day filter is a partition
    filter, so only that period's folders are listed and read.
    """
    e = entity(name)
    schema = e.enriched_schema
    path = daily_path(root, e)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    if when is None:
        df = spark.read.schema(schema).parquet(path)
    else:
        p = period(when)
        # Globs limit the folder listing to the period; the date filter then
        # prunes partitions exactly (a glob may cover a little more).
        globs = [g for g in (f"{path}/date={d}*" for d in _day_globs(p)) if _matches(spark, g)]
        if not globs:
            return spark.createDataFrame([], schema)
        df = (spark.read.schema(schema).option("basePath", path)
              .parquet(*globs).where(p.contains("date")))
    return df.select(*e.columns)


def _day_globs(p: Period) -> list[str]:
    if p.kind == "year":
        return [p.start.strftime("%Y-")]
    if p.kind in ("month", "day"):
        return [p.start.strftime("%Y-%m-%d" if p.kind == "day" else "%Y-%m-")]
    return [m.start.strftime("%Y-%m-") for m in p.months()]


def source_state(*tables: DataFrame) -> str | None:
    """A digest of the files behind some tables with their sizes and times; None if a table has no files."""
    files = []
    for table in tables:
        paths = table.inputFiles()
        if not paths:
            return None
        for path in paths:
            hpath, fs = _fs(table.sparkSession, path)
            status = fs.getFileStatus(hpath)
            files.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def _mark(root: str, name: str | Entity, month: Period) -> str:
    return f"{root.rstrip('/')}/loaded/{entity(name).name}/{month.label}"


def months_to_load(spark: SparkSession, root: str, name: str | Entity, when: Period, state: str | None) -> list[Period]:
    """The months of a period that the store does not hold as loaded from sources in this state."""
    def held(month: Period) -> bool:
        hpath, fs = _fs(spark, _mark(root, name, month))
        if not fs.exists(hpath):
            return False
        stream = fs.open(hpath)
        try:
            return stream.readUTF() == state
        finally:
            stream.close()

    return [m for m in when.months() if state is None or not held(m)]


def mark_loaded(spark: SparkSession, root: str, name: str | Entity, months: list[Period], state: str | None) -> None:
    """Note which state of the sources the store now holds for some months."""
    for month in months:
        hpath, fs = _fs(spark, _mark(root, name, month))
        stream = fs.create(hpath, True)
        stream.writeUTF(state or "")
        stream.close()
