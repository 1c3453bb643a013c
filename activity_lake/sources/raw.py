"""Raw source records: Parquet, JSON Lines or CSV, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_lake.entities import RAW_SCHEMAS

from activity_lake.sources.extracts import CSV_READ_OPTIONS


def read_raw(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
             mode: str = "PERMISSIVE", infer: bool = False) -> DataFrame:
    """Read one source (business, checkin, review, tip, ...) from ``path``.

    The schema is declared, so no inference pass runs and a value of the wrong
    type reads as NULL; ``mode='FAILFAST'`` raises on it instead and
    ``infer=True`` restores inference for JSON and CSV.
    """
    schema = RAW_SCHEMAS[name]
    reader = spark.read
    if not infer or fmt == "parquet":
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", mode).json(path)
    if fmt == "csv":
        # CSV holds only flat values: nested columns read as NULL. Header names
        # are checked against the schema, so a reordered file fails loudly.
        flat = T.StructType([f for f in schema.fields
                             if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))])
        reader = spark.read if infer else spark.read.schema(flat)
        df = (reader.options(**CSV_READ_OPTIONS).option("header", "true").option("enforceSchema", "false")
              .option("mode", mode).option("inferSchema", str(infer).lower()).csv(path))
        if infer:
            return df
        return df.select(*[F.col(f.name) if f.name in flat.fieldNames()
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unknown format {fmt!r}; expected parquet, json or csv")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return read_raw(spark, name, f"{tables_dir.rstrip('/')}/{name}.parquet")
