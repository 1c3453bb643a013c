"""Serving: one table over the batch store and the live store, and SQL views.

Live rows carry no id shared with batch rows, so the two layers are merged by
whole days: a day held by the batch store is served from it alone, other days
come from the live store. When a month is loaded into the batch store its
days switch over from live to batch in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.entities import ENTITIES
from activity_lake.sources.daily_store import _exists, daily_path


def serving_view(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Batch rows, plus live rows of days the batch rows do not cover; ``layer`` says which.

    The set of batch days is bounded by the calendar (366 per year), so it is
    broadcast to the anti-join and the live rows are never shuffled.
    """
    cols = [c for c in batch.columns]
    days = batch.select("date").where(F.col("date").isNotNull()).distinct()
    recent = live.select(*cols).join(F.broadcast(days), "date", "left_anti")
    return (batch.select(*cols, F.lit("batch").alias("layer"))
            .unionByName(recent.select(*cols, F.lit("live").alias("layer"))))


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every store under ``root`` as a temporary SQL view; returns the names.

    Views: ``daily_<entity>``, ``monthly_<entity>`` and ``yearly_<entity>`` (with a
    ``period`` column naming the extract), ``live_<entity>``.
    """
    names = []
    for name in ENTITIES:
        path = daily_path(root, name)
        if _exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(f"daily_{name}")
            names.append(f"daily_{name}")
        for scope in ("monthly", "yearly"):
            epath = f"{root.rstrip('/')}/{scope}/{name}/parquet"
            if _exists(spark, epath):
                (spark.read.option("recursiveFileLookup", "false").parquet(f"{epath}/*")
                 .withColumn("period", F.regexp_extract(F.input_file_name(), rf"/parquet/([0-9]+)/", 1))
                 .createOrReplaceTempView(f"{scope}_{name}"))
                names.append(f"{scope}_{name}")
        lpath = f"{root.rstrip('/')}/live/{name}"
        if _exists(spark, lpath):
            spark.read.parquet(lpath).createOrReplaceTempView(f"live_{name}")
            names.append(f"live_{name}")
    return names
