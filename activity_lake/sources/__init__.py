"""Reading raw records and reading or writing the daily store and extracts."""

from activity_lake.sources.daily_store import read_period, write_daily
from activity_lake.sources.extracts import export_csv, read_extract, write_extract
from activity_lake.sources.raw import read_raw, read_table

__all__ = ["read_raw", "read_table", "write_daily", "read_period", "write_extract",
           "read_extract", "export_csv"]
