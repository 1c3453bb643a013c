"""Column expressions shared by the jobs: time parsing, packed lists, periods, text."""

from activity_lake.functions.lists import explode_list, split_list
from activity_lake.functions.periods import Period, period
from activity_lake.functions.times import event_day, event_hour, event_time, is_bare_day

__all__ = [
    "Period", "period", "split_list", "explode_list", "event_day", "event_hour",
    "event_time", "is_bare_day",
]
