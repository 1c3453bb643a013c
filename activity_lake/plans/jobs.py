"""Ready-to-run batch jobs over a folder of source tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``business.parquet``, ``checkin.parquet``, ``review.parquet`` and ``tip.parquet``,
and returns a DataFrame. Jobs that write keep their stores under
``config.lake_root(spark, tables_dir)`` unless a ``root`` is passed. Periods
default to the ones the monthly and yearly reports use; pass others freely.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_lake.config import lake_root, tune
from activity_lake.entities import ENTITIES, entity
from activity_lake.functions.periods import period
from activity_lake.operators.enrich import business_dimension, counted_events, enrich, ordered, split_categories, timed_events
from activity_lake.functions.lists import split_list
from activity_lake.plans.pipelines import backfill, build_extract, load_daily, load_missing
from activity_lake.sources.extracts import export_csv, read_csv_export, read_extract
from activity_lake.sources.map_layout import view_costs, write_map_layout
from activity_lake.sources.raw import read_table

DAILY_MONTH = "2017-01"
EXTRACT_MONTH = "2017-12"
EXTRACT_YEAR = "2017"


def _root(spark: SparkSession, tables_dir: str, root: str | None) -> str:
    tune(spark)
    return root or lake_root(spark, tables_dir)


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _daily(spark, tables_dir, name, month, root):
    r = _root(spark, tables_dir, root)
    return load_daily(spark, r, name, _raw(spark, tables_dir, name),
                      _raw(spark, tables_dir, "business"), month)


def daily_checkins(spark: SparkSession, tables_dir: str, month: str = DAILY_MONTH,
                   root: str | None = None) -> DataFrame:
    """Daily load of a month of check-ins; returns the stored month."""
    return _daily(spark, tables_dir, "checkin", month, root)


def daily_reviews(spark: SparkSession, tables_dir: str, month: str = DAILY_MONTH,
                  root: str | None = None) -> DataFrame:
    """Daily load of a month of reviews; returns the stored month."""
    return _daily(spark, tables_dir, "review", month, root)


def daily_tips(spark: SparkSession, tables_dir: str, month: str = DAILY_MONTH,
               root: str | None = None) -> DataFrame:
    """Daily load of a month of tips; returns the stored month."""
    return _daily(spark, tables_dir, "tip", month, root)


def extract_job(spark: SparkSession, tables_dir: str, name: str, when: str,
                fmt: str = "parquet", num_files: int | None = None,
                root: str | None = None) -> DataFrame:
    """Build a period's extract from the daily store, after loading the months that it lacks or whose sources have changed."""
    r = _root(spark, tables_dir, root)
    load_missing(spark, r, name, _raw(spark, tables_dir, name), _raw(spark, tables_dir, "business"), when)
    return build_extract(spark, r, name, when, fmt, num_files)


def monthly_checkins(spark: SparkSession, tables_dir: str, month: str = EXTRACT_MONTH) -> DataFrame:
    """Monthly check-in extract (Parquet), one row per visit and category."""
    return extract_job(spark, tables_dir, "checkin", month)


def monthly_reviews(spark: SparkSession, tables_dir: str, month: str = EXTRACT_MONTH) -> DataFrame:
    """Monthly review extract (Parquet), one row per review and category."""
    return extract_job(spark, tables_dir, "review", month)


def monthly_tips(spark: SparkSession, tables_dir: str, month: str = EXTRACT_MONTH) -> DataFrame:
    """Monthly tip extract (Parquet), one row per tip and category."""
    return extract_job(spark, tables_dir, "tip", month)


def yearly_checkins(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR) -> DataFrame:
    """Yearly check-in extract (Parquet), one row per visit and category."""
    return extract_job(spark, tables_dir, "checkin", year)


def yearly_reviews(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR) -> DataFrame:
    """Yearly review extract (Parquet), one row per review and category."""
    return extract_job(spark, tables_dir, "review", year)


def yearly_tips(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR) -> DataFrame:
    """Yearly tip extract (Parquet), one row per tip and category."""
    return extract_job(spark, tables_dir, "tip", year)


def map_extract(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR, root: str | None = None) -> DataFrame:
    """A year's review extract laid out for maps; per degree box and month, its rows and the share of the store to read."""
    store = f"{_root(spark, tables_dir, root)}/map/review/{year}"
    rows = extract_job(spark, tables_dir, "review", year, root=root)
    write_map_layout(spark, rows, store)
    return view_costs(spark, store, rows.schema)


def monthly_checkins_csv(spark: SparkSession, tables_dir: str, month: str = EXTRACT_MONTH) -> DataFrame:
    """Monthly check-in extract as one headerless CSV file, read back typed."""
    return extract_job(spark, tables_dir, "checkin", month, fmt="csv", num_files=1)


def yearly_reviews_csv(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR) -> DataFrame:
    """Yearly review extract as headerless CSV, read back typed; free text round-trips."""
    return extract_job(spark, tables_dir, "review", year, fmt="csv")


def backfill_daily_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every day of every entity's history; rows stored per entity and day."""
    r = _root(spark, tables_dir, root)
    raws = {name: _raw(spark, tables_dir, name) for name in ENTITIES}
    return backfill(spark, r, raws, _raw(spark, tables_dir, "business"))


def read_monthly_review_extract(spark: SparkSession, tables_dir: str,
                                month: str = EXTRACT_MONTH) -> DataFrame:
    """Read the stored monthly review extract back (building it first if absent)."""
    r = _root(spark, tables_dir, None)
    try:
        df = read_extract(spark, r, "review", month)
        df.schema  # resolves the path; raises when the extract was never built
        return df
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        extract_job(spark, tables_dir, "review", month)
        return read_extract(spark, r, "review", month)


# ---------------------------------------------------------------- summaries

def active_days(spark: SparkSession, tables_dir: str, month: str = DAILY_MONTH) -> DataFrame:
    """Distinct days of a month with at least one event, per entity."""
    p = period(month)
    parts = [timed_events(name, _raw(spark, tables_dir, name), p)
             .select(F.lit(name).alias("entity"), "date") for name in ENTITIES]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.distinct()


def row_counts(spark: SparkSession, tables_dir: str, month: str = EXTRACT_MONTH,
               year: str = EXTRACT_YEAR) -> DataFrame:
    """Enriched and category-split row counts per entity for a month and a year.

    Events are counted per business before the join; split rows are summed list
    lengths, so nothing is exploded to be counted.
    """
    pm, py = period(month), period(year)
    business = _raw(spark, tables_dir, "business")
    items = F.when(F.col("categories").isNotNull(), F.size(split_list("categories"))).otherwise(0)
    keys = {"in_month": pm.contains("date"), "in_year": py.contains("date")}
    parts = []
    for name in ENTITIES:
        counted = counted_events(name, _raw(spark, tables_dir, name), business, ["categories"], keys=keys)
        total = lambda kept, n: F.coalesce(F.sum(F.when(F.col(kept), n)), F.lit(0)).cast("long")
        n = F.col("visits")
        agg = counted.where("in_month OR in_year").agg(
            total("in_month", n).alias("em"), total("in_month", n * items).alias("sm"),
            total("in_year", n).alias("ey"), total("in_year", n * items).alias("sy"))
        parts.append(agg.select(F.inline(F.array(
            F.struct(F.lit(name).alias("entity"), F.lit(pm.label).alias("period"),
                     F.col("em").alias("enriched_rows"), F.col("sm").alias("split_rows")),
            F.struct(F.lit(name).alias("entity"), F.lit(py.label).alias("period"),
                     F.col("ey").alias("enriched_rows"), F.col("sy").alias("split_rows"))))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def describe_checkins(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR) -> DataFrame:
    """Count, mean, sample deviation, min and max of listed stars and review counts,
    over a year's enriched check-ins (so weighted by visits)."""
    columns = ["avg_stars", "total_review_count"]
    ev = counted_events("checkin", _raw(spark, tables_dir, "checkin"), _raw(spark, tables_dir, "business"),
                        columns, year)
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        w = F.when(x.isNotNull(), F.col("visits"))
        n, total, squares = F.coalesce(F.sum(w), F.lit(0)), F.sum(w * x), F.sum(w * x * x)
        variance = F.greatest(F.lit(0.0), squares - total * total / n) / (n - 1)
        stats += [n.alias(f"{c}_n"), F.when(n > 0, total / n).alias(f"{c}_mean"),
                  F.when(n > 1, F.sqrt(variance)).alias(f"{c}_sd"), F.min(x).alias(f"{c}_min"),
                  F.max(x).alias(f"{c}_max")]
    agg = ev.agg(*stats)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("n"),
                     F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_sd").alias("stddev"),
                     F.col(f"{c}_min").alias("min"), F.col(f"{c}_max").alias("max"))
            for c in columns]
    return agg.select(F.inline(F.array(*rows)))


def preview_checkins(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR,
                     n: int = 20) -> DataFrame:
    """First ``n`` rows of the yearly check-in extract in standard order, numbered.

    ``orderBy`` + ``limit`` plans as a distributed top-k, not a global sort.
    """
    extract = extract_job(spark, tables_dir, "checkin", year)
    top = ordered(extract).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ("date", "hour", "name", "categories")])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *extract.columns)


def export_city_counts_csv(spark: SparkSession, tables_dir: str, year: str = EXTRACT_YEAR,
                           root: str | None = None) -> DataFrame:
    """Yearly check-ins per city, exported as one CSV file with a header; read back."""
    r = _root(spark, tables_dir, root)
    ev = counted_events("checkin", _raw(spark, tables_dir, "checkin"), _raw(spark, tables_dir, "business"),
                        ["city"], year)
    counts = ev.groupBy("city").agg(F.sum("visits").alias("checkins"))
    path = export_csv(counts, f"{r}/exports/city_counts/{period(year).key}", replace=True)
    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("checkins", T.LongType())])
    return read_csv_export(spark, path, schema)


def extract_rows(spark: SparkSession, tables_dir: str, name: str, when: str) -> DataFrame:
    """Split rows of a period computed straight from the sources (no store)."""
    e = entity(name)
    ev = enrich(e, _raw(spark, tables_dir, name), _raw(spark, tables_dir, "business"), period(when))
    return split_categories(ev)


# ---------------------------------------------------------------- transforms over the whole history

def business_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business columns every event carries (listed stars and review count renamed)."""
    return business_dimension(_raw(spark, tables_dir, "business"))


def _enriched_all(spark, tables_dir, name):
    return enrich(name, _raw(spark, tables_dir, name), _raw(spark, tables_dir, "business"))


def enrich_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check-in visit enriched with its business, whatever its date."""
    return _enriched_all(spark, tables_dir, "checkin")


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review enriched with its business, whatever its date."""
    return _enriched_all(spark, tables_dir, "review")


def enrich_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tip enriched with its business, whatever its date."""
    return _enriched_all(spark, tables_dir, "tip")


def split_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched check-in visit once per category item."""
    return split_categories(_enriched_all(spark, tables_dir, "checkin"))


def split_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched review once per category item."""
    return split_categories(_enriched_all(spark, tables_dir, "review"))


def split_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched tip once per category item."""
    return split_categories(_enriched_all(spark, tables_dir, "tip"))
