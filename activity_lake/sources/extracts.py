"""Monthly and yearly extracts, and ad hoc CSV exports.

Layout: ``<root>/<monthly|yearly>/<entity>/<parquet|csv>/<YYYYMM|YYYY>/``. Each
entity and period has its own folder, so extracts never collide and a period
read never picks up another period or the daily store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.entities import Entity, entity
from activity_lake.functions.periods import Period, period

# CSV options under which quotes, separators, newlines, padding, empty strings
# and NULL round-trip. The writer puts NULL as an empty unquoted field and ''
# as a quoted pair "". On read, Spark hands an unquoted empty field over as
# the configured nullValue and a quoted one as '', so a nullValue that no text
# holds (a lone NUL character) keeps '' apart from NULL.
CSV_NULL_ON_READ = "\u0000"
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "multiLine": "true",
    "nullValue": CSV_NULL_ON_READ,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Extracts end records with a newline. Left to itself the reader takes the first
# line break it meets, which may be a carriage return inside a text.
EXTRACT_LINES = {"lineSep": "\n"}
FORMATS = ("parquet", "csv")


def extract_path(root: str, name: str | Entity, when: str | Period, fmt: str) -> str:
    p = period(when)
    if p.kind not in ("month", "year"):
        raise ValueError(f"extracts cover a month or a year, not {p.kind!r}")
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    scope = "monthly" if p.kind == "month" else "yearly"
    return f"{root.rstrip('/')}/{scope}/{entity(name).name}/{fmt}/{p.key}"


def write_extract(df: DataFrame, root: str, name: str | Entity, when: str | Period,
                  fmt: str = "parquet", num_files: int | None = None) -> str:
    """Replace the extract of one entity and period; returns its folder.

    ``date`` is written as ISO text. Parquet file counts follow the data
    (adaptive rebalancing) unless ``num_files`` is given. CSV has no header.
    """
    e = entity(name)
    path = extract_path(root, e, when, fmt)
    out = df.select(*[F.col("date").cast("string").alias("date") if c == "date" else F.col(c)
                      for c in e.columns])
    out = out.repartition(num_files) if num_files else out.hint("rebalance")
    writer = out.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.options(**CSV_WRITE_OPTIONS, **EXTRACT_LINES).option("header", "false").csv(path)
    return path


def read_extract(spark: SparkSession, root: str, name: str | Entity, when: str | Period,
                 fmt: str = "parquet") -> DataFrame:
    """Read one stored extract back with its declared column types."""
    e = entity(name)
    path = extract_path(root, e, when, fmt)
    reader = spark.read.schema(e.extract_schema)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.options(**CSV_READ_OPTIONS, **EXTRACT_LINES).option("header", "false").csv(path)


def export_csv(df: DataFrame, path: str, header: bool = True, num_files: int | None = 1,
               replace: bool = False) -> str:
    """Write an ad hoc result as CSV for spreadsheet users (no row-index column).

    One file by default; only the final write runs as one task, the plan
    above it keeps its parallelism. An existing folder at ``path`` is an
    error unless ``replace`` is set.
    """
    out = df.repartition(num_files) if num_files else df
    (out.write.mode("overwrite" if replace else "errorifexists").options(**CSV_WRITE_OPTIONS)
        .option("header", str(header).lower()).csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read a CSV export back with explicit column types."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS, **EXTRACT_LINES)
            .option("header", str(header).lower()).csv(path))
