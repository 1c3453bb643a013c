"""Session settings and storage locations.

Jobs never choose machine-local folders. A store root is passed explicitly,
or derived from the session: ``spark.activity_lake.root`` when set, else the
shared checkpoint folder (``spark.checkpoint.dir``), else the SQL warehouse.
"""

from __future__ import annotations

import hashlib
import os
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Version of the store and checkpoint layout under a derived lake root. A new
# layout gets a new folder, so stores and stream checkpoints written by an
# older layout are never mixed with newer ones.
LAYOUT_VERSION = "layout5"

# Settings a job relies on; applied only where the session leaves them unset.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Fill in the recommended adaptive-execution settings left unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, using the configured shared folder.

    Falls back to a folder under the lake base only when nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = checkpoint_dir(spark) or _join(_base(spark), "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def _base(spark: SparkSession) -> str:
    explicit = spark.conf.get("spark.activity_lake.root", None)
    if explicit:
        return explicit
    ck = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if ck:
        return _join(ck, "activity_lake")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise ValueError("on a cluster, set spark.activity_lake.root or spark.checkpoint.dir to a folder that all machines share")
    return _join(warehouse, "activity_lake")


def _join(a: str, b: str) -> str:
    return a.rstrip("/") + "/" + b


def lake_root(spark: SparkSession, tables_dir: str) -> str:
    """Store root for the dataset at ``tables_dir``.

    The same input always maps to the same root, so a rerun replaces what an
    earlier run wrote instead of adding to it, and two datasets never mix.
    """
    norm = os.path.normpath(str(tables_dir))
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    tag = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm))
    return _join(_base(spark), f"{LAYOUT_VERSION}/{tag}-{digest}")


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield spark
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
